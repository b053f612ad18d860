-- The value of the leaf that the feature list v reaches in a tree of at most five levels.
conditions[list_reduce([1, 0, 0, 0, 0, 0], lambda node, step: CASE
    WHEN left_children[node] = -1 THEN node
    WHEN coalesce(nullif(v[slots[node]], 'nan') < conditions[node], default_left[node]) THEN left_children[node] + 1
    ELSE right_children[node] + 1
END)]
