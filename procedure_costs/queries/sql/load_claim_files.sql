SELECT * EXCLUDE (reason, line_text) FROM {{parts/parsed_lines}} WHERE reason IS NULL
