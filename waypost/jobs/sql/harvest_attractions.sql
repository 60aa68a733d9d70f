-- uses: harvested_records
SELECT site_id, state_code, line_no, '"' || url || '"|"' || name || '"|"' || address || '"' AS line
FROM harvested_records
