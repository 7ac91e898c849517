-- distribution_by_type: spread of the target and of fc per coupling type.
WITH lt AS (
  SELECT t.type, t.scalar_coupling_constant, c.fc FROM train t
  LEFT JOIN scalar_coupling_contributions c
    ON c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
   AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
),
v AS (
  SELECT type, 'scalar_coupling_constant' AS measure, scalar_coupling_constant AS x FROM lt
  UNION ALL SELECT type, 'fc', fc FROM lt
)
SELECT type, measure, count(x) AS count, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY type, measure
