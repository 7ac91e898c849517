-- profile_splits: rows, width and distinct molecules of loaded train and test.
WITH lt AS (
  SELECT t.molecule_name FROM train t
  LEFT JOIN scalar_coupling_contributions c
    ON c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
   AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
),
ls AS (
  SELECT t.molecule_name FROM test t
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
)
SELECT 'train' AS split, count(*) AS rows, CAST(18 AS INTEGER) AS columns,
       count(DISTINCT molecule_name) AS molecules FROM lt
UNION ALL
SELECT 'test', count(*), CAST(13 AS INTEGER), count(DISTINCT molecule_name) FROM ls
