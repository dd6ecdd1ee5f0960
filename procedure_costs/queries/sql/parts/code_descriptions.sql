SELECT src_order, split_part(line_text, chr(9), 1) AS hcpcs_cd, split_part(line_text, chr(9), 2) AS description
FROM code_lines
WHERE contains(line_text, chr(9))
