-- The score of each row of vectors(id, v) under the production model.
SELECT id, 1 / (1 + exp(-sum(@leaf_value))) AS score FROM vectors, @trees WHERE model_version = '1.0.0' GROUP BY id
