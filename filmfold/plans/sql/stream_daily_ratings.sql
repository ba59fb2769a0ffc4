-- Each movie's on-time and late votes per day.
-- uses: valid_votes
SELECT
    movie_id,
    rated_at::DATE AS day,
    count(*) FILTER (NOT late) AS n_votes,
    avg(rating) FILTER (NOT late) AS avg_rating,
    count(*) FILTER (late) AS n_late
FROM valid_votes
GROUP BY ALL
