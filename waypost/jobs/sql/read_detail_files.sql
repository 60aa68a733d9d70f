SELECT site_id, state_code, line_no,
    coalesce(fields[1], '') AS url, coalesce(fields[2], '') AS name,
    coalesce(fields[3], '') AS address, if(body = '', 0, len(fields))::INTEGER AS field_count
FROM (
    SELECT *, regexp_replace(line, '\r$', '') AS body,
        list_transform(
            regexp_extract_all('|' || body, '\|((?:"(?:[^"]|"")*"?)?[^|]*)', 1),
            lambda field: replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')) AS fields
    FROM detail_lines
)
