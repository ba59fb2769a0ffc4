-- Per proposal, the movies left after narrowing set A by B and then by G, unless none would be.
-- uses: best_subsets
WITH winners AS (
    SELECT
        request_id,
        any_value(chosen) FILTER (mode = 'chars') AS for_a,
        any_value(chosen) FILTER (mode = 'words') AS for_b
    FROM best_subsets JOIN token_subsets USING (request_id, mask)
    GROUP BY request_id
),
after_b AS (
    SELECT *, list_bool_and(list_select(by_words, for_b)) AS in_b
    FROM token_matches JOIN winners USING (request_id)
    WHERE list_bool_and(list_select(by_chars, for_a)) AND (has_space OR len(for_a) = 1)
    QUALIFY in_b OR NOT bool_or(in_b) OVER (PARTITION BY request_id)
)
SELECT *, 'A' || if(in_b, 'B', '') || if(in_g, 'G', '') AS basis
FROM after_b
QUALIFY in_g OR NOT bool_or(in_g) OVER (PARTITION BY request_id)
