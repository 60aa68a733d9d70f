-- uses: resolved_answers, lookup_candidates
SELECT address, count(*)::INTEGER AS rivals, max(metres) AS spread_m,
    first(position ORDER BY metres DESC, position)::INTEGER AS farthest,
    (SELECT count(*) FROM detail_records r WHERE r.address = m.address) AS records
FROM (
    SELECT address, position,
        round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(c.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(c.lat))
            * pow(sin(radians(c.lng - a.lng) / 2), 2)
        ))))::BIGINT AS metres
    FROM resolved_answers a JOIN lookup_candidates c USING (lookup_id)
    WHERE position > 1 AND c.lat IS NOT NULL AND c.lng IS NOT NULL
) m
GROUP BY address HAVING spread_m > 10000
