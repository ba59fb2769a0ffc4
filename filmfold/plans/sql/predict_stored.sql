-- Each unrounded prediction as a result row.
-- uses: predict_batch
SELECT
    request_id,
    predicted_rating::VARCHAR AS title, title AS year, title AS genre, title AS rating
FROM predict_batch
WHERE basis <> 'too_long'
