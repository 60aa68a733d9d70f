-- uses: record_outcomes with cleaned_records as detail_records
SELECT * FROM record_outcomes
