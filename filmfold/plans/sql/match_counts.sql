-- The movies that share each proposal's characters, words, genres, and all three.
-- uses: token_matches
SELECT
    request_id,
    count(*) FILTER (in_a) AS n_chars,
    count(*) FILTER (in_b) AS n_words,
    count(*) FILTER (in_g) AS n_genres,
    count(*) FILTER (in_a AND in_b AND in_g) AS n_all
FROM proposals
LEFT JOIN (
    SELECT
        request_id, in_g,
        list_bool_and(by_chars) AND (has_space OR len(by_chars) = 1) AS in_a,
        list_bool_and(by_words) AS in_b
    FROM token_matches
) USING (request_id)
GROUP BY request_id
