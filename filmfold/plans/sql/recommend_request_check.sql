-- The recommendation forms with typed fields and their first problem.
WITH numbers AS (
    SELECT
        *,
        [CASE WHEN regexp_full_match(typed, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND abs(TRY_CAST(typed AS DOUBLE)) < 1e9
              THEN trunc(TRY_CAST(typed AS DOUBLE))::INTEGER END
         FOR typed IN [year_text, rating_text]] AS number
    FROM recommend_requests
)
SELECT
    request_id,
    number[1] AS year,
    number[2] AS rating,
    if(regexp_full_match(k_text, ' *[+-]?[0-9]+ *'), TRY_CAST(k_text AS INTEGER), NULL) AS k,
    lower(coalesce(genre, '')) AS genre,
    regexp_extract_all(lower(coalesce(words, '')), '[^\pZ\t-\r\x1C-\x1F\x{85}]+') AS words,
    CASE WHEN year IS NULL THEN 'bad_year'
         WHEN rating IS NULL THEN 'bad_rating'
         WHEN k IS NULL THEN 'bad_k' END AS problem
FROM numbers
