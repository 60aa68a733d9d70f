-- The lines of appended_state_lines after cleanup.
-- uses: clean_detail_files with appended_state_lines as detail_lines
SELECT site_id, state_code, line_no, line FROM clean_detail_files
