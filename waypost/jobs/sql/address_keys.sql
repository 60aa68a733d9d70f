-- Every address with its key: lower-cased words and numbers between single spaces.
SELECT address, trim(regexp_replace(lower(address), '[^\p{L}0-9]+', ' ', 'g'), ' ') AS key,
    regexp_replace(key, '[^0-9]', '', 'g') AS digits
FROM (SELECT address FROM detail_records UNION SELECT address FROM geocode_responses)
