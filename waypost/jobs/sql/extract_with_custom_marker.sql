WITH named AS (
    SELECT page_id, string_split(coalesce(html, ''), chr(10)) AS lines,
        coalesce(array_to_string(regexp_extract_all(html, '<h1>([^\n]+)</h1', 1), ' '), '')
            AS found,
        string_split(trim(regexp_replace(found, '[ \t\n]+', ' ', 'g'), ' '), '</a>')[-1] AS name
    FROM pages
), marked AS (
    SELECT page_id, line_no,
        string_split(replace(string_split(line, '<strong>')[-1], ':</strong>', ''), '</a>')[1]
            AS entry
    FROM (
        SELECT page_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM named
    )
    WHERE contains(line, '<li><a href=')
)
SELECT page_id, coalesce(line_no, 0) AS line_no, name, entry,
    string_split(string_split(entry, '<a href="')[-1], '">')[1] AS link
FROM named LEFT JOIN marked USING (page_id)
