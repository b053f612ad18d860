-- The distinct quantiles at 0, 1/q, ... 1 of each variable in series(variable, x, q), at exact positions.
WITH ordered AS (SELECT variable, q, list(x ORDER BY x) AS xs FROM series WHERE x IS NOT NULL GROUP BY ALL),
neighbours AS (
    SELECT variable, xs[place // q + 1] AS low, xs[(place + q - 1) // q + 1] AS high, place % q / q AS weight
    FROM (SELECT *, unnest(range(q + 1)) * (len(xs) - 1) AS place FROM ordered)
)
SELECT variable, list_sort(list_distinct(list(if(low = high, low, low + (high - low) * weight)))) AS edges
FROM neighbours GROUP BY variable
