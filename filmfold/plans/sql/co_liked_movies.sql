-- For each movie, the ten others with the highest cosine, given three shared fans.
-- uses: likes
SELECT
    own.movie_id,
    row_number() OVER (PARTITION BY own.movie_id
                       ORDER BY count(*) * count(*) / other.n_likers DESC, other.movie_id) AS rank,
    other.movie_id AS other_id,
    count(*) AS n_both,
    count(*) / sqrt(own.n_likers * other.n_likers) AS cosine
FROM likes AS own JOIN likes AS other USING (user_id)
WHERE own.movie_id <> other.movie_id
GROUP BY own.movie_id, other.movie_id, own.n_likers, other.n_likers
HAVING count(*) >= 3
QUALIFY rank <= 10
