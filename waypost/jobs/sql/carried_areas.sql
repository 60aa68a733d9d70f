-- Every located record with the last county and state seen in its file, and their lines.
-- uses: latest_answers
SELECT * REPLACE (coalesce(name, '') AS name), coalesce(url, '') AS link,
    last_value(county IGNORE NULLS) OVER file AS last_county,
    last_value(state IGNORE NULLS) OVER file AS last_state,
    max(line_no) FILTER (county IS NOT NULL) OVER file AS county_line,
    max(line_no) FILTER (state IS NOT NULL) OVER file AS state_line
FROM detail_records JOIN latest_answers USING (address)
WHERE address <> '' AND located
WINDOW file AS (PARTITION BY site_id, state_code ORDER BY line_no)
