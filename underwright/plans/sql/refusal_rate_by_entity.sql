SELECT
    gen_demande, entite, count(*) FILTER (decision = 'ACP') AS n_acp, count(*) FILTER (decision = 'SS') AS n_ss,
    count(*) FILTER (decision = 'REF') AS n_ref, n_ref / count(*) AS refusal_rate
FROM @derived
WHERE gen_demande IS NOT NULL AND decision IS NOT NULL AND entite IS NOT NULL
GROUP BY gen_demande, entite
