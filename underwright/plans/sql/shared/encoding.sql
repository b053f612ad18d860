-- What each modality in levels(variable, modality) is encoded as, and its indicator.
SELECT
    *, if(encoded_as > min(encoded_as) OVER (PARTITION BY variable), variable || '_' || encoded_as, NULL) AS indicator
FROM (
    SELECT variable, modality,
        if(20 * count(*) < sum(count(*)) OVER (PARTITION BY variable), 'others', modality) AS encoded_as
    FROM levels GROUP BY variable, modality
)
