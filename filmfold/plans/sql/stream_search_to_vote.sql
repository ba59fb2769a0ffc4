-- Searches and the on-time votes that their users cast within 30 minutes on a movie they found.
-- uses: catalog_build, valid_votes
SELECT
    search_id, vote_id, movie_id, rating,
    (epoch_us(rated_at) - epoch_us(searched_at)) // 1000000 AS seconds_after
FROM (SELECT DISTINCT * FROM search_log WHERE search_text <> '')
JOIN valid_votes USING (user_id)
JOIN catalog_build USING (movie_id)
WHERE NOT late
  AND rated_at BETWEEN searched_at AND searched_at + INTERVAL 30 MINUTE
  AND contains(title, lower(search_text))
