-- The movies that each subset matches, by characters and by words.
-- uses: token_matches, token_subsets
SELECT
    request_id, mask,
    len(chosen)::INTEGER AS size,
    array_to_string(list_select(tokens, chosen), ' ') AS phrase,
    coalesce(sum(n) FILTER (list_bool_and(list_select(by_chars, chosen))
                            AND (has_space OR len(chosen) = 1)), 0)::BIGINT AS chars_support,
    coalesce(sum(n) FILTER (list_bool_and(list_select(by_words, chosen))), 0)::BIGINT
        AS words_support
FROM token_subsets
LEFT JOIN (
    SELECT request_id, by_words, by_chars, has_space, count(*) AS n FROM token_matches GROUP BY ALL
) USING (request_id)
GROUP BY request_id, mask, chosen, tokens
