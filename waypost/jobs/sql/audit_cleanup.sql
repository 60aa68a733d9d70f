-- uses: clean_detail_files
-- A cleaned line can only change again if deleting quotes left a separator or a town prefix.
SELECT state_code, count(*) AS lines,
    count(*) FILTER (c.line <> d.line) AS changed,
    count(*) FILTER (contains(d.line, '::')) AS legacy,
    count(*) FILTER (len(string_split(replace(d.line, '::', '|'), '|')) < 3) AS too_few,
    count(*) FILTER (len(string_split(replace(d.line, '::', '|'), '|')) > 3) AS too_many,
    count(*) FILTER (address = '') AS no_address,
    count(*) FILTER (contains(c.line, '::') OR contains(name, 'a>:')) AS unstable
FROM detail_lines d JOIN clean_detail_files c USING (site_id, state_code, line_no)
GROUP BY state_code
