-- The distinct records with all of a proposal's title tokens and genre tokens.
-- uses: token_matches
SELECT request_id, min(movie_id) AS first_movie_id, title, year_raw, genres, avg_rating
FROM token_matches
WHERE in_g AND list_bool_and(by_words)
GROUP BY ALL
