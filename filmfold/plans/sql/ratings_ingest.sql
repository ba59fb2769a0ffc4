-- The votes in the well-formed rating lines.
SELECT
    field[1] AS user_id,
    field[2] AS movie_id,
    TRY_CAST(field[3] AS INTEGER) AS rating,
    CASE WHEN regexp_full_match(field[4], '[0-9]{1,10}') THEN field[4]::BIGINT END AS unix_time
FROM (SELECT string_split(raw_line, '::') AS field FROM rating_lines)
WHERE regexp_full_match(field[3], ' *[+-]?[0-9]+ *') AND rating IS NOT NULL
