-- The uncleaned name and address on every successful download.
-- uses: ok_fetches
SELECT url, site_id, fetch_id, fetched_at,
    string_split(trim(regexp_replace(headings, '[ \t\n]+', ' ', 'g'), ' '), '</a>')[-1] AS name,
    regexp_replace(rtrim(addresses, chr(10)), '[ \t\n]+', ' ', 'g') AS address
FROM (
    SELECT *,
        coalesce(array_to_string(regexp_extract_all(html, '<h1>([^\n]+)</h1', 1), ' '), '')
            AS headings,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(html, 'Address:([^\n]+)</a></dd><dt>', 1),
            lambda span: string_split(span, '>')[-1]), chr(10)), '') AS addresses
    FROM ok_fetches
)
