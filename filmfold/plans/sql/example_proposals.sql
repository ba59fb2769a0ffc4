-- The proposals that the single-request queries ask about by default.
SELECT title AS request_id, title, 'drama' AS genres
FROM (VALUES ('last night train'), ('night train')) AS examples(title)
