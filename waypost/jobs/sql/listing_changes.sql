-- uses: snapshot_lines, listing_snapshots
WITH links AS (
    SELECT site_id, state_code, snapshot_no, url FROM snapshot_lines WHERE entry IS NOT NULL
), earlier AS (
    SELECT site_id, state_code, snapshot_no + 1 AS snapshot_no, url FROM links
), changes AS (
    SELECT *, 'added' AS change FROM (FROM links EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM links)
)
SELECT site_id, state_code, fetch_id, url, fetched_at, change
FROM changes JOIN listing_snapshots USING (site_id, state_code, snapshot_no)
WHERE snapshot_no > 1
