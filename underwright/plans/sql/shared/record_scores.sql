-- The records of valid requests with their production scores.
WITH vectors AS (SELECT * FROM @record_vectors WHERE status = 'ok')
SELECT request_id, record_no, sent_at, v, score FROM vectors JOIN @production_scores USING (id)
