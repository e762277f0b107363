SELECT DISTINCT value FROM draw_lines
