SELECT source_file, line_no, line FROM ee_parsed WHERE NOT (lone_id OR full_row)
