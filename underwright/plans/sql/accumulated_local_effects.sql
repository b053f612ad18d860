WITH series AS (
    SELECT id, v, variable, list_position(@feature_names, variable) AS slot, nullif(v[slot], 'nan') AS x, 20 AS q
    FROM @reference_vectors, (VALUES ('age_tit'), ('ancien_banc_tit'), ('ratio_ress_rav')) AS studied(variable)
),
limits AS @quantile_edges,
bands AS @bands,
vectors AS (
    SELECT
        {'row_id': s.id, 'variable': s.variable, 'band_no': band_no, 'side': side} AS id,
        v[:slot - 1] || [if(side = 1, upper_edge, lower_edge)] || v[slot + 1:] AS v
    FROM series AS s
    JOIN bands AS b ON s.variable = b.variable AND x <= upper_edge AND (x > lower_edge OR band_no = 1),
    (VALUES (1), (-1)) AS sides(side)
),
effects AS (
    SELECT id.variable, id.band_no, count(*) // 2 AS n, sum(id.side * score) / n AS effect
    FROM @production_scores GROUP BY 1, 2
),
curve AS (
    SELECT
        variable AS feature, band_no AS bin_no, (lower_edge + upper_edge) / 2 AS x, coalesce(n, 0) AS n_rows,
        sum(coalesce(effect, 0)) OVER (PARTITION BY variable ORDER BY band_no) AS height
    FROM bands LEFT JOIN effects USING (variable, band_no)
)
SELECT * EXCLUDE (height), height - sum(height * n_rows) OVER own / sum(n_rows) OVER own AS ale
FROM curve
WINDOW own AS (PARTITION BY feature)
