SELECT
    gen_demande, coalesce(entite, 'none') AS entite, count(*) AS n_requests,
    count(*) FILTER (decision = 'ACP') AS n_acp,
    count(*) FILTER (decision = 'SS') AS n_ss, count(*) FILTER (decision = 'REF') AS n_ref,
    count(*) - count(decision) AS n_undecided, n_acp / nullif(count(decision), 0) AS accept_rate
FROM @derived
WHERE gen_demande IS NOT NULL
GROUP BY 1, 2
