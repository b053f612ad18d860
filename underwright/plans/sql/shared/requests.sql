-- Each request once, with its records and status.
WITH arrays AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL) END
        AS items
    FROM (SELECT DISTINCT * FROM score_requests)
),
shaped AS (
    SELECT *, if(len([r FOR r IN items IF json_type(r) IS DISTINCT FROM 'OBJECT']) = 0, items, NULL) AS records
    FROM arrays
),
checked AS (
    SELECT
        *,
        flatten([json_keys(r) FOR r IN records]) AS named,
        flatten([[json_type(r, name) FOR name IN @feature_names] FOR r IN records]) AS kinds
    FROM shaped
)
SELECT
    *,
    CASE
        WHEN records IS NULL THEN 'malformed'
        WHEN len(records) = 0 THEN 'empty'
        WHEN NOT list_has_all(named, @feature_names) THEN 'missing_features'
        WHEN list_has_any(kinds, ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'bad_value'
        ELSE 'ok'
    END AS status
FROM checked
