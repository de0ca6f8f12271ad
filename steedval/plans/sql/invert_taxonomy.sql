-- Member breed to the group of smallest priority listing it, with the number of groups.
WITH m AS (SELECT group_name, priority, unnest(members) AS breed FROM breed_taxonomy)
SELECT breed, arg_min(group_name, priority) AS group_name, CAST(count(DISTINCT group_name) AS INTEGER) AS n_groups
FROM m WHERE breed IS NOT NULL GROUP BY breed
