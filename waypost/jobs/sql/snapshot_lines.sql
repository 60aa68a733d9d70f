-- Every line of every listing download; marked lines have an entry and a URL.
-- uses: listing_snapshots
SELECT *,
    CASE WHEN contains(line, '<li><span> <a href=') THEN
        string_split(replace(string_split(line, '<strong>')[-1], ':</strong>', ''), '</a>')[1]
    END AS entry,
    base_url || string_split(string_split(entry, '<a href="')[-1], '">')[1] AS url
FROM (
    SELECT * EXCLUDE (html, lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT *, string_split(coalesce(html, ''), chr(10)) AS lines FROM listing_snapshots)
)
