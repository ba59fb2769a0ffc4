-- The mean truncated rating of each proposal's evidence.
-- uses: predict_evidence
SELECT
    request_id,
    if(len(tokens) > 12, 'too_long', coalesce(any_value(basis), 'none')) AS basis,
    if(len(tokens) > 12, NULL, count(whole_rating)) AS n_records,
    if(n_records = 0, 0, sum(whole_rating)::DOUBLE / n_records) AS predicted_rating,
    printf('%.2f', predicted_rating) AS formatted
FROM proposals LEFT JOIN predict_evidence USING (request_id)
GROUP BY request_id, tokens
