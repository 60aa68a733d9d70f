-- The entries of each listing's latest download.
-- uses: snapshot_lines
SELECT * FROM snapshot_lines WHERE is_current AND entry IS NOT NULL
