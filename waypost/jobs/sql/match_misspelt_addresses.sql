-- uses: unasked_addresses, address_keys, resolved_answers
-- DuckDB counts edits in bytes, so the accented letters of a pair first become spare capitals.
SELECT address, matched_address, edits, lat, lng
FROM (
    SELECT u.address, a.address AS matched_address, requested_at, lookup_id, lat, lng,
        coalesce(array_to_string(
            list_distinct(regexp_extract_all(u.key || a.key, '[^ 0-9a-z]')), ''), '') AS accented,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS spare,
        levenshtein(translate(u.key, accented, spare), translate(a.key, accented, spare))::INTEGER
            AS edits
    FROM unasked_addresses u
    JOIN (FROM resolved_answers JOIN address_keys USING (address)) a USING (digits)
)
WHERE edits <= 2
QUALIFY row_number() OVER (
    PARTITION BY address ORDER BY edits, requested_at DESC, lookup_id DESC) = 1
