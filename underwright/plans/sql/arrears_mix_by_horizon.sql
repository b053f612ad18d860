SELECT
    h, criterion, count(*) FILTER (holds AND gen_active IS NOT NULL) AS n_bad,
    100 * n_bad / nullif(sum(n_bad) OVER (PARTITION BY h), 0) AS pct
FROM @defaults
WHERE NOT starts_with(criterion, 'CTX_')
GROUP BY h, criterion
