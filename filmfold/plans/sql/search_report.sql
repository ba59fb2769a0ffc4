-- The labelled reports for the search text 'OLD'.
-- uses: catalog_build
SELECT
    movie_id,
    if(count(*) OVER () = 1, 'Movie Found!', 'Multiple Movies Found') AS message,
    concat_ws(chr(10), 'Title: ' || title, 'Year: ' || year_raw, 'Genre(s): ' || genres,
              'Rating (1-10): ' || avg_rating) AS report
FROM catalog_build
WHERE contains(title, 'old')
