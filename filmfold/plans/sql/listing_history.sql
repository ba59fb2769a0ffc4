-- The periods in which each movie was listed with the same texts, with the votes cast in each.
-- uses: unique_movies, valid_votes
WITH states AS (
    SELECT movie_id, NULL::TIMESTAMP AS valid_from, [title, year_raw, genres] AS listing
    FROM unique_movies
    UNION ALL
    SELECT field[1], edited_at, if(edit_kind = 'upsert', [
        lower(split_part(field[2], ' (', 1)), left(split_part(field[2], '(', 2), -1), lower(field[3])
    ], NULL)
    FROM (SELECT *, string_split(raw_line, '::') AS field FROM movie_edits)
    WHERE (edit_kind = 'delete' AND raw_line IS NOT NULL)
       OR (edit_kind = 'upsert' AND len(field) >= 3 AND contains(field[2], '('))
    QUALIFY row_number() OVER (PARTITION BY field[1], edited_at ORDER BY edit_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY listing IS DISTINCT FROM
        lag(listing) OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *, count(listing) OVER in_time AS version, lead(valid_from) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
    QUALIFY listing IS NOT NULL
)
SELECT
    periods.movie_id, version, listing[1] AS title, listing[2] AS year_raw, listing[3] AS genres,
    valid_from, valid_to, count(rating) AS n_votes, avg(rating) AS avg_rating
FROM periods LEFT JOIN valid_votes
  ON periods.movie_id = valid_votes.movie_id
 AND rated_at >= coalesce(valid_from, '-infinity') AND rated_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
