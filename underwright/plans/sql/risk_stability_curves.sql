SELECT *
FROM (
    SELECT criterion, gen_demande, 'h' || h AS horizon, holds::INT AS bad
    FROM @defaults
    WHERE gen_demande IS NOT NULL AND criterion BETWEEN 'CTX_R1' AND 'CTX_R4'
)
PIVOT (avg(bad) FOR horizon IN (
    'h1', 'h2', 'h3', 'h4', 'h5', 'h6', 'h7', 'h8', 'h9', 'h10', 'h11', 'h12',
    'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23', 'h24'
))
