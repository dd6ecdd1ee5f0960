SELECT src_order, file_name, reason, line_text FROM {{parts/parsed_lines}} WHERE reason IS NOT NULL
