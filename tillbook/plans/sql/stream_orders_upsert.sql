SELECT * EXCLUDE (change_id, op, received_at), change_id, op = 'delete' AS is_deleted FROM $_latest_changes
