-- uses: unasked_addresses, address_keys, resolved_answers
SELECT u.address, a.address AS matched_address, lat, lng, county, state, records
FROM unasked_addresses u
JOIN (FROM resolved_answers JOIN address_keys USING (address)) a USING (key)
QUALIFY row_number() OVER (PARTITION BY u.address ORDER BY requested_at DESC, lookup_id DESC) = 1
