-- uses: flatten_geocodes
SELECT address, coalesce(status, 'never_asked') AS reason, count(*) AS records,
    min(harvested_at) AS waiting_since,
    (SELECT count(DISTINCT lookup_id) FROM geocode_responses g WHERE g.address = r.address)
        AS attempts
FROM detail_records r LEFT JOIN flatten_geocodes USING (address)
WHERE address <> '' AND reason IN ('never_asked', 'no_answer', 'unreadable')
GROUP BY r.address, status
