-- Every record with its outcome and, for places, the answer's values.
-- uses: resolved_answers
SELECT r.* EXCLUDE (url, name, address),
    CASE
        WHEN coalesce(r.address, '') = '' THEN 'invalid_address'
        WHEN complete THEN 'place'
        ELSE 'not_found'
    END AS outcome,
    coalesce(r.address, '') AS address, coalesce(name, '') AS name,
    formatted_address, lat, lng, types, county, state, coalesce(url, '') AS link
FROM detail_records r LEFT JOIN resolved_answers a ON a.address = nullif(r.address, '')
