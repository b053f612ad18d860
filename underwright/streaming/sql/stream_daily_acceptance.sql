SELECT
    coalesce(sent.sent_at, received_at)::DATE AS request_day,
    count(DISTINCT request_id) AS n_requests, count(*) FILTER (status <> 'ok') AS n_invalid, count(score) AS n_records,
    count(*) FILTER (score >= 0.915) AS n_accepted, n_accepted / nullif(n_records, 0) AS accept_rate,
    avg(score) AS mean_score
FROM @requests AS sent LEFT JOIN @record_scores USING (request_id)
GROUP BY request_day
