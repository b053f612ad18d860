-- The usable lines that have a full dossier key.
SELECT
    field[1]::BIGINT AS tdprnfoy, field[2]::BIGINT AS tdprncont, field[3]::BIGINT AS tdprncarte,
    field[4]::BIGINT AS tdprndt, line_id, extracted_on, field[8] AS tdprcposa, field[5]::INT AS tdprdcreat,
    field[36]::DOUBLE AS hmin_r1_min, field[43]::INT AS nb_obs
FROM @parsed_lines
WHERE list_count(field[1:4]) = 4
