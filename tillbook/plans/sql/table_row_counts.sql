SELECT table_name, row_count AS rows FROM $key_high_water
