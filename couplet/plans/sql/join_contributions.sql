-- join_contributions: train pairs left-joined to their four target components.
SELECT t.id, t.molecule_name, t.atom_index_0, t.atom_index_1, t.type, t.scalar_coupling_constant,
       c.fc, c.sd, c.pso, c.dso
FROM train t
LEFT JOIN scalar_coupling_contributions c
  ON c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
 AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type
