-- The catalog by genre and decade, with subtotals in which each movie counts once.
-- uses: catalog_labels
SELECT
    genre,
    coalesce(own_decade, 'ALL') AS decade,
    count(*) AS n_movies,
    sum(rating_count)::BIGINT AS n_votes,
    avg(avg_rating) AS mean_rating,
    sum(rating_sum) / sum(rating_count) AS vote_mean
FROM (
    SELECT
        *,
        unnest(if(len(labels) = 0, ['NONE'], labels) || ['ALL']) AS genre,
        coalesce((floor(year / 10)::BIGINT * 10)::VARCHAR, 'UNKNOWN') AS own_decade
    FROM catalog_labels
)
GROUP BY genre, ROLLUP (own_decade)
