-- The prediction for the title 'last night train' and the genre 'drama'.
-- uses: example_proposals as predict_requests, predict_batch
SELECT * EXCLUDE (request_id) FROM predict_batch WHERE request_id = 'last night train'
