-- uses: extract_details, clean_detail_files
WITH wanted AS (
    SELECT site_id, state_code, line_no AS entry_no,
        '"' || url || '"|"' || name || '"|"' || address || '"' AS line,
        replace(string_split(replace(line, '::', '|'), '|')[1], '"', '') AS first_field,
        trim(regexp_replace(first_field, '[ \t\n]+', ' ', 'g'), ' ') AS cleaned_url
    FROM extract_details
), done AS (
    SELECT site_id, state_code, url AS cleaned_url FROM clean_detail_files
), ends AS (
    SELECT site_id, state_code, max(line_no) AS last_no FROM detail_lines GROUP BY ALL
)
SELECT site_id, state_code,
    coalesce(last_no, 0) + row_number() OVER (PARTITION BY site_id, state_code ORDER BY entry_no)
        AS line_no,
    entry_no, line
FROM wanted
ANTI JOIN done USING (site_id, state_code, cleaned_url)
LEFT JOIN ends USING (site_id, state_code)
