-- The rows of numbers(batch, variable, x) with clean, their value after the rules and fills of their batch.
WITH corrected AS (
    SELECT
        *,
        @is_implausible AS implausible,
        if(variable = 'ancien_prof_tit', 999999, median(x) OVER (PARTITION BY batch, variable)) AS replacement,
        if(implausible, replacement, x) AS corrected
    FROM numbers
)
SELECT
    *,
    if(@is_filled, median(corrected) OVER (PARTITION BY batch, variable), NULL) AS fill_value,
    coalesce(corrected, fill_value) AS clean
FROM corrected
