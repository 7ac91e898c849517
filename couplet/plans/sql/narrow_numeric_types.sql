-- narrow_numeric_types: range and smallest strictly enclosing integer type per column.
WITH lt AS (
  SELECT t.id, t.atom_index_0, t.atom_index_1 FROM train t
  LEFT JOIN scalar_coupling_contributions c
    ON c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
   AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
),
ls AS (
  SELECT t.id, t.atom_index_0, t.atom_index_1 FROM test t
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
),
r AS (
  SELECT 'train' AS split, 'id' AS column_name, 'long' AS old_type, min(id) AS lo, max(id) AS hi FROM lt
  UNION ALL SELECT 'train', 'atom_index_0', 'int', min(atom_index_0), max(atom_index_0) FROM lt
  UNION ALL SELECT 'train', 'atom_index_1', 'int', min(atom_index_1), max(atom_index_1) FROM lt
  UNION ALL SELECT 'test', 'id', 'long', min(id), max(id) FROM ls
  UNION ALL SELECT 'test', 'atom_index_0', 'int', min(atom_index_0), max(atom_index_0) FROM ls
  UNION ALL SELECT 'test', 'atom_index_1', 'int', min(atom_index_1), max(atom_index_1) FROM ls
)
SELECT split, column_name, CAST(lo AS BIGINT) AS min_value, CAST(hi AS BIGINT) AS max_value,
       old_type,
       CASE WHEN lo IS NULL THEN old_type
            WHEN lo > -128 AND hi < 127 THEN 'byte'
            WHEN lo > -32768 AND hi < 32767 THEN 'short'
            WHEN lo > -2147483648 AND hi < 2147483647 THEN 'int'
            ELSE 'long' END AS new_type
FROM r
