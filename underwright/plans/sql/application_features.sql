SELECT * FROM @feature_table
