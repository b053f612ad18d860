WITH numbers AS (SELECT *, 0 AS batch FROM @staged_model_numbers WHERE variable NOT IN ('ressource', 'charge'))
SELECT
    variable, count(*) FILTER (implausible) AS n_implausible,
    if(variable IN ('ancien_banc_tit', 'ratio_ress_rav'), NULL, max(replacement)) AS replacement,
    count(*) - count(x) AS n_missing, max(fill_value) AS fill_value
FROM @cleaned
GROUP BY variable
