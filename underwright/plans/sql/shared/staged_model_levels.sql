-- The same for the model's three categories, with null as Missing.
SELECT
    * REPLACE (coalesce(modality, 'Missing') AS modality),
    list_position(['mclfchab1', 'mclfcsitfam', 'csp_tit'], variable) AS place
FROM @staged_levels
WHERE variable <> 'mdprcprodcom'
