-- The bands between the sorted edges in limits(variable, edges).
SELECT variable, band_no, edges[band_no] AS lower_edge, edges[band_no + 1] AS upper_edge
FROM (SELECT *, unnest(range(1, len(edges))) AS band_no FROM limits)
