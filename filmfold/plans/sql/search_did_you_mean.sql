-- The nearest title within two edits of each missed query. DuckDB's levenshtein counts bytes, so
-- each character first becomes one byte: its place among the query's distinct characters.
-- uses: search_misses
WITH compared AS (
    SELECT
        query, movie_id, title, rating_count,
        levenshtein(
            array_to_string([chr(instr(alphabet, c)::INTEGER + 1) FOR c IN split(query, '')], ''),
            array_to_string([chr(instr(alphabet, c)::INTEGER + 1) FOR c IN split(title, '')], '')
        )::INTEGER AS distance
    FROM (
        SELECT query, array_to_string(list_distinct(split(query, '')), '') AS alphabet
        FROM search_misses
        WHERE length(query) >= 5
    )
    JOIN catalog_build ON length(title) BETWEEN length(query) - 2 AND length(query) + 2
)
SELECT query, movie_id, title, distance
FROM compared
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY query ORDER BY distance, rating_count DESC, movie_id) = 1
