-- uses: geocode_detail_files with cleaned_harvest as detail_lines
SELECT * RENAME (line_no AS record_no) FROM geocode_detail_files
