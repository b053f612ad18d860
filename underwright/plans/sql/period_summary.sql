SELECT
    period_name, min(gen_demande) AS first_month, max(gen_demande) AS last_month,
    count(DISTINCT gen_demande) AS n_months,
    count(app_id) AS n_total, count(*) FILTER (in_default) AS n_bad, n_bad / nullif(n_total, 0) AS risk_rate
FROM (VALUES
    ('DF1', DATE '2014-05-01', DATE '2015-12-01'),
    ('DF2', DATE '2014-05-01', DATE '2015-04-01'),
    ('DF3', DATE '2015-01-01', DATE '2015-12-01'),
    ('DF4', DATE '2016-01-01', DATE '2016-12-01')
) AS periods(period_name, first_day, last_day)
LEFT JOIN @derived ON eligible AND gen_demande BETWEEN first_day AND last_day
GROUP BY period_name
