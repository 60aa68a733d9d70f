-- The harvested lines after cleanup, numbered by their position in the file.
-- uses: clean_detail_files with harvest_attractions as detail_lines
SELECT site_id, state_code,
    row_number() OVER (PARTITION BY site_id, state_code ORDER BY line_no) AS line_no, line
FROM clean_detail_files
