SELECT source_file, line_no, is_heading, section FROM school_tagged
