-- join_endpoints: train and test pairs with both atoms' element and coordinates.
WITH pairs AS (
  SELECT 'train' AS split, id, molecule_name, atom_index_0, atom_index_1, type FROM train
  UNION ALL
  SELECT 'test' AS split, id, molecule_name, atom_index_0, atom_index_1, type FROM test
)
SELECT p.split, p.id, p.molecule_name, p.atom_index_0, p.atom_index_1, p.type,
       s0.atom AS atom_0, s0.x AS x_0, s0.y AS y_0, s0.z AS z_0,
       s1.atom AS atom_1, s1.x AS x_1, s1.y AS y_1, s1.z AS z_1
FROM pairs p
LEFT JOIN structures s0 ON s0.molecule_name = p.molecule_name AND s0.atom_index = p.atom_index_0
LEFT JOIN structures s1 ON s1.molecule_name = p.molecule_name AND s1.atom_index = p.atom_index_1
