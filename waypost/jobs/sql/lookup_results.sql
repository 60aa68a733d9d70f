-- Every lookup once, with its status and first candidate.
-- uses: lookup_arrays, lookup_candidates
SELECT l.lookup_id, address, requested_at, c.* EXCLUDE (lookup_id, position),
    CASE
        WHEN response IS NULL THEN 'no_answer'
        WHEN items IS NULL THEN 'unreadable'
        WHEN len(items) = 0 THEN 'empty'
        WHEN complete THEN 'resolved'
        ELSE 'incomplete'
    END AS status
FROM lookup_arrays l LEFT JOIN lookup_candidates c ON c.lookup_id = l.lookup_id AND position = 1
