SELECT file_path, line_no, reason, raw_line FROM $parsed_lines WHERE reason IS NOT NULL
