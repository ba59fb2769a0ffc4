-- The distinct non-empty texts of the search log, in lower case.
SELECT
    lower(search_text) AS query,
    count(DISTINCT search_id) AS n_searches,
    count(DISTINCT user_id) AS n_users
FROM search_log
WHERE search_text <> ''
GROUP BY ALL
