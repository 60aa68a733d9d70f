-- The harvested records with cleaned fields, which are not split again.
-- uses: harvested_records
SELECT site_id, state_code, line_no, fields[1] AS url, fields[2] AS name, fields[3] AS address
FROM (
    SELECT *, list_transform([url, string_split(name, 'a>:')[-1], address], lambda field:
        trim(regexp_replace(replace(field, '"', ''), '[ \t\n]+', ' ', 'g'), ' ')) AS fields
    FROM harvested_records
)
