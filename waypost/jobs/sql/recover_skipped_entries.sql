-- uses: snapshot_lines, current_entries, stream_page_records
WITH links AS (
    SELECT site_id, state_code, line_no,
        base_url || unnest(regexp_extract_all(line, '(?i)href *= *["'']([^"'']*)', 1)) AS url
    FROM snapshot_lines WHERE is_current AND regexp_matches(line, '(?i)<li[ \t>]')
)
SELECT site_id, state_code, min(line_no) AS line_no,
    trim(regexp_replace(replace(links.url, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS url,
    name, address
FROM links
JOIN stream_page_records USING (url)
ANTI JOIN current_entries USING (site_id, state_code, url)
WHERE address <> '' GROUP BY site_id, state_code, links.url, name, address
