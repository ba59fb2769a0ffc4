-- The unique listings after each movie's last usable edit.
-- uses: unique_movies
WITH deciding AS (
    SELECT edit_id, edit_kind, field, left(split_part(field[2], '(', 2), -1) AS year_raw
    FROM (SELECT *, string_split(raw_line, '::') AS field FROM movie_edits)
    WHERE (edit_kind = 'delete' AND raw_line IS NOT NULL)
       OR (edit_kind = 'upsert' AND len(field) >= 3 AND contains(field[2], '('))
    QUALIFY row_number() OVER (PARTITION BY field[1] ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *, NULL::BIGINT AS edit_id
FROM unique_movies
WHERE movie_id NOT IN (SELECT field[1] FROM deciding)
UNION ALL
SELECT
    field[1], lower(split_part(field[2], ' (', 1)), year_raw,
    CASE WHEN regexp_full_match(year_raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND abs(TRY_CAST(year_raw AS DOUBLE)) < 1e9
         THEN trunc(TRY_CAST(year_raw AS DOUBLE))::INTEGER END,
    lower(field[3]), edit_id
FROM deciding
WHERE edit_kind = 'upsert'
