-- uses: judged_lines
SELECT feed, file_name, line_no, reason, line_text FROM judged_lines WHERE NOT loads
