-- The records that become places, with all that their answers say.
-- uses: resolved_answers
SELECT * REPLACE (coalesce(name, '') AS name), coalesce(url, '') AS link
FROM detail_records JOIN resolved_answers USING (address)
WHERE address <> ''
