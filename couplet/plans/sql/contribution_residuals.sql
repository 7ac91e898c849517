-- contribution_residuals: target minus the sum of its four parts, per train id.
WITH t AS (SELECT DISTINCT * FROM train),
c AS (SELECT DISTINCT * FROM scalar_coupling_contributions)
SELECT t.id, t.type, t.scalar_coupling_constant - (c.fc + c.sd + c.pso + c.dso) AS residual
FROM t JOIN c
  ON c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
 AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type
