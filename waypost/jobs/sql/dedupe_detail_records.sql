SELECT *, count(*) OVER copy AS copies
FROM detail_records
WINDOW copy AS (PARTITION BY site_id, state_code, url, if(url <> '', NULL, line_no))
QUALIFY row_number() OVER (copy ORDER BY harvested_at DESC, line_no DESC) = 1
