WITH nodes AS (
    SELECT model_version, unnest(features) AS feature, unnest(left_children) AS child, unnest(gains) AS gain,
        unnest(covers) AS cover
    FROM model_trees
),
totals AS (
    SELECT
        model_version, feature, count(child) AS n_splits, coalesce(sum(gain), 0) AS total_gain,
        coalesce(sum(cover), 0) AS total_cover, coalesce(avg(gain), 0) AS mean_gain,
        coalesce(avg(cover), 0) AS mean_cover
    FROM (SELECT DISTINCT model_version, unnest(@feature_names) AS feature FROM model_trees)
    LEFT JOIN (SELECT * FROM nodes WHERE child <> -1) USING (model_version, feature)
    GROUP BY model_version, feature
)
SELECT
    *, coalesce(mean_gain / nullif(sum(mean_gain) OVER own, 0), 0) AS gain_share,
    row_number() OVER (own ORDER BY n_splits DESC, feature) AS rank_splits,
    row_number() OVER (own ORDER BY mean_gain DESC, feature) AS rank_gain,
    row_number() OVER (own ORDER BY mean_cover DESC, feature) AS rank_cover,
    row_number() OVER (own ORDER BY total_gain DESC, feature) AS rank_total_gain,
    row_number() OVER (own ORDER BY total_cover DESC, feature) AS rank_total_cover
FROM totals
WINDOW own AS (PARTITION BY model_version)
