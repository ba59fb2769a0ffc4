-- The listings in the well-formed movie lines.
SELECT
    movie_id, title, year_raw,
    CASE WHEN regexp_full_match(year_raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND abs(TRY_CAST(year_raw AS DOUBLE)) < 1e9
         THEN trunc(TRY_CAST(year_raw AS DOUBLE))::INTEGER END AS year,
    genres
FROM (
    SELECT
        field[1] AS movie_id,
        lower(split_part(field[2], ' (', 1)) AS title,
        left(split_part(field[2], '(', 2), -1) AS year_raw,
        lower(field[3]) AS genres
    FROM (SELECT string_split(raw_line, '::') AS field FROM movie_lines)
    WHERE len(field) >= 3 AND contains(field[2], '(')
)
