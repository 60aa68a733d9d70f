-- Each address's latest lookup that got a response.
-- uses: lookup_results
SELECT * FROM lookup_results WHERE status <> 'no_answer'
QUALIFY row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, lookup_id DESC) = 1
