-- The prediction requests, split into tokens.
SELECT
    request_id,
    string_split(lower(coalesce(title, '')), ' ') AS tokens,
    string_split(lower(coalesce(genres, '')), ' ') AS genre_tokens
FROM predict_requests
