SELECT file, line_no, value FROM flow_lines
