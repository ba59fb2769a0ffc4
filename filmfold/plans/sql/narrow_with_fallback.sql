-- The records with all characters of 'old night', narrowed by both words and then by 'drama'.
-- uses: distinct_records
WITH after_words AS (
    SELECT *, contains(title, 'old') AND contains(title, 'night') AS has_words
    FROM distinct_records
    WHERE list_has_all(string_split(title, ''), string_split('old night', ''))
    QUALIFY has_words OR NOT bool_or(has_words) OVER ()
)
SELECT title, year_raw, genres, avg_rating
FROM after_words
QUALIFY contains(genres, 'drama') OR NOT bool_or(contains(genres, 'drama')) OVER ()
