SELECT export_id, file_name, line_no, problem, column_name, line_text FROM $_csv_records WHERE problem IS NOT NULL
