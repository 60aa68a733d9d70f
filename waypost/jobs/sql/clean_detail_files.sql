SELECT site_id, state_code, line_no, fields[1] AS url, fields[2] AS name, fields[3] AS address,
    '"' || array_to_string(fields, '"|"') || '"' AS line
FROM (
    SELECT *, string_split(replace(line, '::', '|'), '|') AS parts,
        CASE WHEN len(parts) = 1 THEN [line, line, line] ELSE parts || [''] END AS raw,
        list_transform([raw[1], string_split(raw[2], 'a>:')[-1], raw[3]], lambda field:
            trim(regexp_replace(replace(field, '"', ''), '[ \t\n]+', ' ', 'g'), ' ')) AS fields
    FROM detail_lines
)
