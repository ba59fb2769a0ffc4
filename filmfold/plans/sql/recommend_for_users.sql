-- For each taste profile, the ten closest movies on which its user has not voted.
-- uses: user_taste_profiles
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score, rating_count DESC, movie_id) AS rank,
    movie_id, score
FROM (
    SELECT
        user_id, movie_id, rating_count,
        5 * abs(movie.year::BIGINT - wish.year) + 10 * abs(trunc(avg_rating)::BIGINT - rating)
            - if(contains(genres, genre), 25, 0) AS score
    FROM user_taste_profiles AS wish, catalog_build AS movie
    WHERE movie.year IS NOT NULL
)
ANTI JOIN valid_votes USING (user_id, movie_id)
QUALIFY rank <= 10
