-- Every movie's score for every request with a year and a rating, under both word rules.
-- uses: catalog_build, recommend_request_check
SELECT
    request_id, k, movie.*,
    5 * abs(movie.year::BIGINT - wish.year) + 10 * abs(trunc(avg_rating)::BIGINT - rating)
        - if(contains(genres, genre), 25, 0) AS wordless,
    wordless - 15 * len([word FOR word IN words IF contains(title, word)]) AS score,
    wordless - if(contains(title, words[-1]), 15 * len(words), 0) AS last_word_score
FROM recommend_request_check AS wish, catalog_build AS movie
WHERE wordless IS NOT NULL
