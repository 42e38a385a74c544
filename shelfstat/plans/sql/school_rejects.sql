SELECT source_file, line_no, section, school_code FROM school_resolved WHERE state_code IS NULL
