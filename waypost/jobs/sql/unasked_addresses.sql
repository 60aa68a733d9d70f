-- The addresses of records that were never looked up.
-- uses: address_keys
SELECT address, key, digits, count(*) AS records
FROM detail_records JOIN address_keys USING (address) ANTI JOIN geocode_responses USING (address)
WHERE key <> '' GROUP BY ALL
