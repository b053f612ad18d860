-- Delivered lines with their status and, if that is ok, their fields as text.
WITH split AS (
    SELECT
        line_id, extracted_on,
        regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){42}') AS well_shaped,
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM extract_lines
    WHERE line_no <> 1
)
SELECT
    line_id, extracted_on,
    CASE
        WHEN well_shaped IS NOT TRUE THEN 'bad_shape'
        WHEN list_contains(list_transform(fields, lambda f, i: f IS NULL OR CASE
            WHEN i IN (8, 9, 15, 16, 17, 18, 28, 31, 32, 34, 35) THEN true
            WHEN i IN (1, 2, 3, 4, 29, 30) THEN regexp_full_match(f, '-?[0-9]+') AND TRY_CAST(f AS BIGINT) IS NOT NULL
            WHEN i IN (5, 6, 7, 10, 11, 12, 43) THEN regexp_full_match(f, '-?[0-9]+') AND TRY_CAST(f AS INT) IS NOT NULL
            ELSE regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(f AS DOUBLE)) IS TRUE
        END), false) THEN 'bad_value'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', fields, NULL) AS field
FROM split
