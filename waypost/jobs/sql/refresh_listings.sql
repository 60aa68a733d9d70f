-- uses: listing_snapshots, extract_listings
WITH recent AS (
    SELECT * FROM listing_snapshots
    WHERE is_current AND fetched_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
)
SELECT site_id, state_code, line_no, entry, false AS refreshed
FROM saved_listings ANTI JOIN recent USING (site_id, state_code)
UNION ALL
SELECT *, true FROM extract_listings SEMI JOIN recent USING (site_id, state_code)
