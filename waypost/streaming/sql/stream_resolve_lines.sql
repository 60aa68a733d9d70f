-- uses: record_outcomes with clean_detail_files as detail_records
SELECT * EXCLUDE (line) FROM record_outcomes
