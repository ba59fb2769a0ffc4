-- The catalog with each movie's distinct genre labels and the sum of its votes.
-- uses: catalog_build
SELECT
    catalog_build.*,
    rating_sum,
    list_distinct([trim(piece, ' ') FOR piece IN string_split(genres, '|')
                   IF trim(piece, ' ') <> '']) AS labels
FROM catalog_build JOIN rating_stats USING (movie_id)
