-- The same with their production scores.
WITH vectors AS @reference_vectors
SELECT * FROM vectors JOIN @production_scores USING (id)
