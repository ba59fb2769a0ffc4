-- The logged queries that no catalog title contains.
-- uses: catalog_build, logged_queries
SELECT
    *,
    if(EXISTS (FROM movies_ingest WHERE contains(title, query)), 'excluded', 'unknown') AS cause
FROM logged_queries
WHERE NOT EXISTS (FROM catalog_build WHERE contains(title, query))
