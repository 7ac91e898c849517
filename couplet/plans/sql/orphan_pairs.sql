-- orphan_pairs: distinct train and test pairs with an endpoint missing from structures.
WITH pairs AS (
  SELECT DISTINCT 'train' AS split, id, molecule_name, atom_index_0, atom_index_1 FROM train
  UNION ALL
  SELECT DISTINCT 'test' AS split, id, molecule_name, atom_index_0, atom_index_1 FROM test
),
atoms AS (SELECT DISTINCT molecule_name, atom_index FROM structures),
flagged AS (
  SELECT p.*,
         NOT EXISTS (SELECT 1 FROM atoms a WHERE a.molecule_name = p.molecule_name
                     AND a.atom_index = p.atom_index_0) AS missing_0,
         NOT EXISTS (SELECT 1 FROM atoms a WHERE a.molecule_name = p.molecule_name
                     AND a.atom_index = p.atom_index_1) AS missing_1
  FROM pairs p
)
SELECT split, id, molecule_name, atom_index_0, atom_index_1, missing_0, missing_1
FROM flagged WHERE missing_0 OR missing_1
