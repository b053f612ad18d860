SELECT
    request_id, status, len(records) AS n_records,
    CASE WHEN status = 'missing_features'
        THEN array_to_string(list_sort([name FOR name IN @feature_names IF NOT list_contains(named, name)]), ',')
    END AS absent_features
FROM @requests
