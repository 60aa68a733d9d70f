-- uses: snapshot_lines, ok_fetches
SELECT site_id, state_code, count(entry) AS entries,
    count(*) FILTER (entry IS NULL
        AND contains(lower(regexp_replace(line, '[ \t]', '', 'g')), '<li><span><ahref='))
        AS near_misses,
    count(entry) FILTER (len(string_split(line, '<strong>')) > 2) AS crowded,
    count(entry) FILTER (NOT contains(entry, '<a href="')) AS lost_links,
    count(entry) FILTER (url NOT IN (SELECT url FROM ok_fetches)) AS unfetched
FROM snapshot_lines WHERE is_current GROUP BY site_id, state_code
