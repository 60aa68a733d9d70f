-- uses: latest_pages
SELECT url, fact_no::INTEGER AS fact_no,
    regexp_replace(label, ':$', '') AS label,
    trim(regexp_replace(regexp_replace(value, '<[^>]*>', '', 'g'), '[ \t]+', ' ', 'g'), ' ')
        AS value
FROM (
    SELECT url, generate_subscripts(labels, 1) AS fact_no, unnest(labels) AS label,
        unnest(texts) AS value
    FROM (
        SELECT url, '<dt>([^<\n]*)</dt><dd>([^\n]*?)</dd>' AS pattern,
            regexp_extract_all(html, pattern, 1) AS labels,
            regexp_extract_all(html, pattern, 2) AS texts
        FROM latest_pages
    )
)
