-- The distinct lines that cannot be parsed, with the first reason that applies.
SELECT
    source, raw_line,
    CASE WHEN raw_line = '' THEN 'blank'
         WHEN len(field) < 3 THEN 'too_few_fields'
         WHEN source = 'movies' AND NOT contains(field[2], '(') THEN 'no_parenthesis'
         WHEN source = 'ratings' AND (NOT regexp_full_match(field[3], ' *[+-]?[0-9]+ *')
                                      OR TRY_CAST(field[3] AS INTEGER) IS NULL) THEN 'bad_vote'
    END AS reason,
    count(*) AS n_lines
FROM (
    SELECT 'movies' AS source, raw_line, string_split(raw_line, '::') AS field FROM movie_lines
    UNION ALL
    SELECT 'ratings', raw_line, string_split(raw_line, '::') FROM rating_lines
)
WHERE reason IS NOT NULL
GROUP BY ALL
