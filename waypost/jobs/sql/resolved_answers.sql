-- The latest answers whose first candidate is complete.
-- uses: latest_answers
SELECT * FROM latest_answers WHERE status = 'resolved'
