-- The same for the model's eight numeric features.
SELECT * FROM @staged_numbers WHERE list_contains(@feature_names[1:8], variable)
