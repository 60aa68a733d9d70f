-- uses: current_entries, follow_redirects, stream_page_records
SELECT site_id, state_code, line_no, e.url AS listed_url,
    trim(regexp_replace(replace(final_url, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS url,
    hops, name, address
FROM current_entries e
JOIN follow_redirects r ON r.url = e.url AND outcome = 'page'
JOIN stream_page_records p ON p.url = final_url
WHERE name <> '' OR address <> ''
