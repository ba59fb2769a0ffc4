-- For every proposal and movie, which tokens the title has, as words and by their characters.
-- uses: evidence_movies, proposals
SELECT
    request_id, evidence_movies.*,
    [contains(title, token) FOR token IN tokens] AS by_words,
    [list_bool_and([contains(title, c) FOR c IN string_split(token, '')])
     FOR token IN tokens] AS by_chars,
    contains(title, ' ') AS has_space,
    list_bool_and([contains(genres, token) FOR token IN genre_tokens]) AS in_g
FROM proposals, evidence_movies
