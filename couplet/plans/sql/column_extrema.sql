-- column_extrema: min and max of every numeric column of loaded train.
WITH lt AS (
  SELECT t.id, t.atom_index_0, t.atom_index_1, t.scalar_coupling_constant,
         c.fc, c.sd, c.pso, c.dso, s0.x AS x_0, s0.y AS y_0, s0.z AS z_0,
         s1.x AS x_1, s1.y AS y_1, s1.z AS z_1
  FROM train t
  LEFT JOIN scalar_coupling_contributions c
    ON c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
   AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
),
v AS (
  SELECT 1 AS pos, 'id' AS column_name, CAST(id AS DOUBLE) AS x FROM lt
  UNION ALL SELECT 2, 'atom_index_0', CAST(atom_index_0 AS DOUBLE) FROM lt
  UNION ALL SELECT 3, 'atom_index_1', CAST(atom_index_1 AS DOUBLE) FROM lt
  UNION ALL SELECT 4, 'scalar_coupling_constant', scalar_coupling_constant FROM lt
  UNION ALL SELECT 5, 'fc', fc FROM lt UNION ALL SELECT 6, 'sd', sd FROM lt
  UNION ALL SELECT 7, 'pso', pso FROM lt UNION ALL SELECT 8, 'dso', dso FROM lt
  UNION ALL SELECT 9, 'x_0', x_0 FROM lt UNION ALL SELECT 10, 'y_0', y_0 FROM lt
  UNION ALL SELECT 11, 'z_0', z_0 FROM lt UNION ALL SELECT 12, 'x_1', x_1 FROM lt
  UNION ALL SELECT 13, 'y_1', y_1 FROM lt UNION ALL SELECT 14, 'z_1', z_1 FROM lt
)
SELECT column_name, min(x) FILTER (WHERE NOT isnan(x)) AS min_value,
       max(x) FILTER (WHERE NOT isnan(x)) AS max_value
FROM v GROUP BY pos, column_name ORDER BY pos
