-- uses: lookup_results
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour_start,
    count(*) AS lookups,
    count(*) FILTER (status = 'no_answer') AS no_answer,
    count(*) FILTER (status = 'unreadable') AS unreadable,
    count(*) FILTER (status = 'empty') AS empty,
    count(*) FILTER (status = 'incomplete') AS incomplete,
    count(*) FILTER (status = 'resolved') AS resolved,
    2 * (no_answer + unreadable) > lookups AS outage
FROM lookup_results GROUP BY hour_start
