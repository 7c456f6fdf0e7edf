-- uses: download_lines
SELECT fetch_id, line_no, symbol, reason, line FROM download_lines WHERE reason IS NOT NULL
