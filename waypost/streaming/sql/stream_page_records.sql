-- uses: page_fields
SELECT url, fetch_id, fetched_at, fields[1] AS name, fields[2] AS address
FROM (
    SELECT *, list_transform([string_split(name, 'a>:')[-1], address], lambda field:
        trim(regexp_replace(replace(field, '"', ''), '[ \t\n]+', ' ', 'g'), ' ')) AS fields
    FROM page_fields
)
