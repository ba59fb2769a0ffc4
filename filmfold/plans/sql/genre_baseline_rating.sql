-- The mean truncated rating of the distinct records with all of a proposal's genre tokens.
-- uses: token_matches
SELECT
    request_id,
    count(avg_rating) AS n_records,
    coalesce(avg(trunc(avg_rating)), 0) AS baseline_rating
FROM proposals
LEFT JOIN (
    SELECT DISTINCT request_id, title, year_raw, genres, avg_rating FROM token_matches WHERE in_g
) USING (request_id)
GROUP BY request_id
