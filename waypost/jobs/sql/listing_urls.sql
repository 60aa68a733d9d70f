-- Where each site would list each state.
SELECT site_id, base_url, state.state_code, state.state_no,
    base_url || '/location/' || lower(state.state_code) || '/all' AS listing_url
FROM (SELECT *, unnest((SELECT list(state_codes) FROM state_codes)) AS state FROM guide_sites)
