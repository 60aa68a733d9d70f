-- uses: extract_page_facts, stream_page_records, resolved_answers
WITH labelled AS (
    SELECT url,
        trim(regexp_replace(replace(arg_min(value, fact_no), '"', ''), '[ \t\n]+', ' ', 'g'), ' ')
            AS address
    FROM extract_page_facts WHERE label = 'Address' GROUP BY url
)
SELECT url AS link, name, p.address AS harvested, l.address,
    CASE WHEN complete THEN 'place' ELSE 'not_found' END AS outcome,
    formatted_address, lat, lng, types, county, state
FROM labelled l
JOIN stream_page_records p USING (url)
LEFT JOIN resolved_answers a ON a.address = l.address
WHERE l.address NOT IN ('', p.address)
