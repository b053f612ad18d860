-- The label of each occupation code.
SELECT label, unnest(codes) AS code
FROM (VALUES
    ('liberal_profession', [20, 29]),
    ('Farmer', [1]),
    ('Trader', [10, 11]),
    ('Artisan', [15]),
    ('Stallholder', [19]),
    ('worker', [25, 63, 64, 66, 68, 71, 72, 73, 80, 81, 86]),
    ('Managerial position', [28, 30, 31, 40, 41, 48, 55]),
    ('Employee', [50, 51, 60, 70]),
    ('Military', [74]),
    ('Retired', [90, 91]),
    ('Unemployed', [89, 92, 94, 98]),
    ('Temporary contract', [93, 96]),
    ('Security', [85]),
    ('Agricultural worker', [2]),
    ('Executive', [97, 99])
) AS labels(label, codes)
