-- The twenty highest damped ratings per genre.
-- uses: catalog_labels
SELECT
    genre,
    row_number() OVER (PARTITION BY genre ORDER BY damped_rating DESC, movie_id) AS rank,
    movie_id, title, rating_count, damped_rating
FROM (
    SELECT
        *,
        unnest(labels) AS genre,
        (rating_sum + 25 * (SELECT sum(rating_sum) / sum(rating_count) FROM catalog_labels))
            / (rating_count + 25) AS damped_rating
    FROM catalog_labels
)
QUALIFY rank <= 20
