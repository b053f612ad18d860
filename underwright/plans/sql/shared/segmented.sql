-- Every application once for the whole portfolio and once for its entity.
SELECT * FROM (SELECT *, unnest(['ALL', entite]) AS segment FROM @derived) WHERE segment IS NOT NULL
