WITH cards AS (SELECT horizon_activ AS delay FROM @derived),
curve AS (
    SELECT
        h, count(*) FILTER (delay = h) AS n_at, count(*) FILTER (delay <= h) AS n_cumulative,
        n_cumulative / count(delay) AS rate_active, n_cumulative / count(*) AS rate_all
    FROM cards, (SELECT unnest(generate_series(least(0, min(delay)), max(delay))) AS h FROM cards)
    GROUP BY h
)
SELECT *, h = (SELECT min(h) FROM curve WHERE rate_active >= 0.75) AS reaches_threshold FROM curve
