-- uses: current_entries
SELECT site_id, state_code, line_no, entry FROM current_entries
