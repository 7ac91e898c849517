-- axis_squared_distance: squared coordinate differences per axis.
WITH pairs AS (
  SELECT 'train' AS split, id, molecule_name, atom_index_0, atom_index_1 FROM train
  UNION ALL
  SELECT 'test' AS split, id, molecule_name, atom_index_0, atom_index_1 FROM test
)
SELECT p.split, p.id,
       (s0.x - s1.x) * (s0.x - s1.x) AS dist_x,
       (s0.y - s1.y) * (s0.y - s1.y) AS dist_y,
       (s0.z - s1.z) * (s0.z - s1.z) AS dist_z
FROM pairs p
LEFT JOIN structures s0 ON s0.molecule_name = p.molecule_name AND s0.atom_index = p.atom_index_0
LEFT JOIN structures s1 ON s1.molecule_name = p.molecule_name AND s1.atom_index = p.atom_index_1
