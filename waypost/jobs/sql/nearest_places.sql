-- uses: close_pairs
SELECT place_id,
    row_number() OVER (PARTITION BY place_id ORDER BY distance_m, other_id)::INTEGER
        AS neighbour_rank,
    other_id AS neighbour_id, distance_m
FROM close_pairs WHERE other_id <> place_id
QUALIFY neighbour_rank <= 5
