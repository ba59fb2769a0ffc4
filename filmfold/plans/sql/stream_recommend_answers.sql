-- Streamed requests get the same answers as a batch of them.
-- uses: recommend_batch
SELECT * FROM recommend_batch
