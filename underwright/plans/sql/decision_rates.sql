WITH counts AS (
    SELECT
        gen_demande, count(*) FILTER (decision = 'ACP') AS n_acp, count(*) FILTER (decision = 'SS') AS n_ss,
        count(*) FILTER (decision = 'REF') AS n_ref, if(count(DISTINCT decision) = 3, count(*), NULL) AS n
    FROM @derived
    WHERE gen_demande IS NOT NULL AND decision IS NOT NULL AND entite IS NOT NULL
    GROUP BY gen_demande
)
SELECT * EXCLUDE (n), n_acp / n AS rate_acp, n_ss / n AS rate_ss, n_ref / n AS rate_ref FROM counts
