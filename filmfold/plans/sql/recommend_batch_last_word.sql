-- The k best movies per usable request when only the last word counts.
-- uses: recommend_batch
SELECT own.*, usual.rank IS NOT NULL AS also_recommended
FROM (
    SELECT
        request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY last_word_score, movie_id) AS rank,
        movie_id,
        last_word_score AS score
    FROM request_scores
    QUALIFY rank <= k
) AS own
LEFT JOIN recommend_batch AS usual USING (request_id, movie_id)
