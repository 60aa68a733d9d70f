SELECT state_code,
    row_number() OVER (PARTITION BY state_code ORDER BY site_id, line_no, piece_no) AS position,
    piece AS line
FROM (
    SELECT *, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece
    FROM (SELECT *, string_split(line, chr(10)) AS pieces FROM detail_lines)
)
