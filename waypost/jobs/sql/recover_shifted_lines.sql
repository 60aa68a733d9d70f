-- uses: resolved_answers
WITH readings AS (
    SELECT site_id, state_code, line_no, field_no, list_transform(
        [parts[1], string_split(array_to_string(list_transform(range(2, field_no),
            lambda i: if(i > 2, separators[i - 1], '') || parts[i]), ''), 'a>:')[-1],
            parts[field_no]],
        lambda field: trim(regexp_replace(replace(field, '"', ''), '[ \t\n]+', ' ', 'g'), ' ')
    ) AS fields
    FROM (
        SELECT *, unnest(generate_series(3, len(parts))) AS field_no
        FROM (
            SELECT *, string_split(replace(line, '::', '|'), '|') AS parts,
                regexp_extract_all(line, '::|[|]') AS separators
            FROM detail_lines
        )
    )
)
SELECT site_id, state_code, line_no, address, fields[2] AS name,
    formatted_address, lat, lng, types, county, state, fields[1] AS link
FROM readings JOIN resolved_answers ON address = nullif(fields[3], '')
QUALIFY field_no > 3 AND field_no = min(field_no) OVER (PARTITION BY site_id, state_code, line_no)
