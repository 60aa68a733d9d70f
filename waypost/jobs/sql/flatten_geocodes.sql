-- uses: latest_answers, resolved_answers
SELECT address, a.lookup_id, a.requested_at, coalesce(a.status, 'no_answer') AS status,
    r.formatted_address, r.lat, r.lng, r.types, r.county, r.state
FROM (SELECT DISTINCT address FROM geocode_responses)
LEFT JOIN latest_answers a USING (address)
LEFT JOIN resolved_answers r USING (address)
