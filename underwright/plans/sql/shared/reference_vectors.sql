-- The model rows with their features as a list.
SELECT row_id AS id, bp, list_value(*COLUMNS(* EXCLUDE (row_id, bp))) AS v FROM model_rows
