-- load_test_pairs: test pairs with both atoms attached.
SELECT t.id, t.molecule_name, t.atom_index_0, t.atom_index_1, t.type,
       s0.atom AS atom_0, s0.x AS x_0, s0.y AS y_0, s0.z AS z_0,
       s1.atom AS atom_1, s1.x AS x_1, s1.y AS y_1, s1.z AS z_1
FROM test t
LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
