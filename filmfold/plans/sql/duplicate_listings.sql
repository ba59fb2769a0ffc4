-- Chains of movies with equal year, genres and digits whose titles are at most one edit apart.
-- uses: catalog_labels
WITH RECURSIVE linked AS (
    SELECT a.movie_id, b.movie_id AS other_id
    FROM catalog_build AS a JOIN catalog_build AS b USING (year, genres)
    WHERE regexp_replace(a.title, '[^0-9]', '', 'g') = regexp_replace(b.title, '[^0-9]', '', 'g')
      AND list_bool_or([
          left(a.title, i) = left(b.title, i)
          AND (a.title[i + 2:] IN (b.title[i + 1:], b.title[i + 2:])
               OR a.title[i + 1:] = b.title[i + 2:])
          FOR i IN range(length(a.title) + 1)])
),
reached AS (
    SELECT * FROM linked
    UNION
    SELECT reached.movie_id, linked.other_id
    FROM reached JOIN linked ON linked.movie_id = reached.other_id
)
SELECT
    reached.movie_id,
    first(other_id ORDER BY rating_count DESC, other_id) AS keeper_id,
    count(*) AS n_listings,
    sum(rating_count)::BIGINT AS pooled_count,
    sum(rating_sum) / sum(rating_count) AS pooled_rating
FROM reached JOIN catalog_labels ON catalog_labels.movie_id = other_id
GROUP BY reached.movie_id
HAVING count(*) > 1
