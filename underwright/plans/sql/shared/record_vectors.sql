-- The records of all well-formed requests, with their features as a list.
SELECT *, [request_id, record_no] AS id, [TRY_CAST(record ->> name AS DOUBLE) FOR name IN @feature_names] AS v
FROM (
    SELECT request_id, sent_at, status, unnest(records) AS record, unnest(range(len(records))) AS record_no
    FROM @requests
)
