SELECT * EXCLUDE (reason, raw_line) FROM $parsed_lines WHERE reason IS NULL
