WITH shares AS (
    SELECT
        variable, row_number() OVER ascending AS value_no, x,
        count(*) FILTER (bp = 1) AS nb_good, count(*) FILTER (bp = 0) AS nb_bad,
        sum(nb_good) OVER ascending / nullif(sum(nb_good) OVER own, 0) AS cum_good,
        sum(nb_bad) OVER ascending / nullif(sum(nb_bad) OVER own, 0) AS cum_bad,
        nb_bad / nullif(sum(nb_bad) OVER own, 0) AS freq_bad
    FROM @staged_numbers
    WHERE variable IN ('age_tit', 'ratio_ress_rav') AND x IS NOT NULL
    GROUP BY variable, x
    WINDOW own AS (PARTITION BY variable), ascending AS (PARTITION BY variable ORDER BY x)
),
parts AS (
    SELECT *, (cum_bad - cum_good + lag(cum_bad - cum_good, 1, 0) OVER (PARTITION BY variable ORDER BY x)) * freq_bad
        AS part
    FROM shares
),
signed AS (SELECT *, if(sum(part) OVER (PARTITION BY variable) < 0, -part, part) AS p_gini FROM parts)
SELECT * EXCLUDE (freq_bad, part), sum(p_gini) OVER (PARTITION BY variable ORDER BY x) AS gini FROM signed
