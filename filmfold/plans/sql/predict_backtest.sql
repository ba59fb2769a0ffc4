-- The errors made in predicting the new releases from the older movies.
-- uses: new_releases as predict_requests, older_movies as evidence_movies, predict_batch
SELECT
    request_id AS movie_id, basis, predicted_rating, avg_rating,
    abs(predicted_rating - avg_rating) AS abs_error,
    abs(avg_rating - (SELECT avg(trunc(avg_rating)) FROM evidence_movies)) AS baseline_error
FROM predict_requests JOIN predict_batch USING (request_id)
