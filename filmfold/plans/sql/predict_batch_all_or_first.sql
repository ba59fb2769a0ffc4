-- Predictions for which either all tokens or only the first are matched.
-- uses: token_matches
WITH supports AS (
    SELECT
        request_id, i,
        count(*) FILTER (by_chars[i]) AS chars,
        count(*) FILTER (by_words[i]) AS words,
        count(*) FILTER (by_chars[1] AND by_chars[2] AND has_space) AS pair_chars,
        count(*) FILTER (by_words[1] AND by_words[2]) AS pair_words
    FROM (SELECT *, generate_subscripts(by_words, 1) AS i FROM token_matches)
    GROUP BY ALL
),
winners AS (
    SELECT
        request_id,
        max(chars) > arg_min(chars, i) OR max(pair_chars) > 0 AS all_for_a,
        max(words) > arg_min(words, i) OR max(pair_words) > 0 AS all_for_b
    FROM supports
    GROUP BY request_id
),
after_b AS (
    SELECT DISTINCT
        request_id, title, year_raw, genres, avg_rating, in_g,
        if(all_for_b, list_bool_and(by_words), by_words[1]) AS in_b
    FROM token_matches JOIN winners USING (request_id)
    WHERE if(all_for_a, list_bool_and(by_chars) AND has_space, by_chars[1])
    QUALIFY in_b OR NOT bool_or(in_b) OVER (PARTITION BY request_id)
),
evidence AS (
    SELECT *, 'A' || if(in_b, 'B', '') || if(in_g, 'G', '') AS sets
    FROM after_b
    QUALIFY in_g OR NOT bool_or(in_g) OVER (PARTITION BY request_id)
)
SELECT
    request_id,
    coalesce(any_value(sets), 'none') AS basis,
    count(sets) AS n_records,
    coalesce(avg(trunc(avg_rating)), 0) AS predicted_rating,
    printf('%.2f', predicted_rating) AS formatted
FROM proposals LEFT JOIN evidence USING (request_id)
GROUP BY request_id
