-- Each state's stored lines and then its harvested ones, as a single file.
-- uses: harvest_attractions
SELECT 0::BIGINT AS site_id, state_code,
    row_number() OVER (PARTITION BY state_code ORDER BY run, site, number, piece_no) AS line_no,
    piece AS line
FROM (
    SELECT run, site_id AS site, state_code, line_no AS number,
        generate_subscripts(string_split(line, chr(10)), 1) AS piece_no,
        unnest(string_split(line, chr(10))) AS piece
    FROM (
        SELECT 1 AS run, * FROM main.detail_lines
        UNION ALL BY NAME SELECT 2 AS run, * FROM harvest_attractions
    )
)
