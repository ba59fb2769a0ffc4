-- Streamed proposals get the same predictions as a batch of them.
-- uses: predict_batch
SELECT * FROM predict_batch
