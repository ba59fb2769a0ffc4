-- Ratings and votes by title word, for the words of at least five movies.
-- uses: catalog_build
SELECT
    word,
    count(*) AS n_movies,
    avg(avg_rating) AS mean_rating,
    avg(rating_count) AS mean_votes,
    avg(avg_rating) / (SELECT nullif(avg(avg_rating), 0) FROM catalog_build) AS rating_lift
FROM (SELECT *, unnest(list_distinct(string_split(title, ' '))) AS word FROM catalog_build)
WHERE word <> ''
GROUP BY word
HAVING count(*) >= 5
