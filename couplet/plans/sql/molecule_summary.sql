-- molecule_summary: per molecule atoms, hydrogens, pair counts and mean pair distance.
WITH pairs AS (
  SELECT DISTINCT 1 AS is_train, id, molecule_name, atom_index_0, atom_index_1 FROM train
  UNION ALL
  SELECT DISTINCT 0 AS is_train, id, molecule_name, atom_index_0, atom_index_1 FROM test
),
dists AS (
  SELECT p.is_train, p.id, p.molecule_name,
         avg(sqrt((s0.x - s1.x) * (s0.x - s1.x) + (s0.y - s1.y) * (s0.y - s1.y)
                  + (s0.z - s1.z) * (s0.z - s1.z))) AS dist
  FROM pairs p
  LEFT JOIN structures s0 ON s0.molecule_name = p.molecule_name AND s0.atom_index = p.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = p.molecule_name AND s1.atom_index = p.atom_index_1
  GROUP BY p.is_train, p.id, p.molecule_name
),
per_mol AS (
  SELECT molecule_name, sum(is_train) AS train_pairs, sum(1 - is_train) AS test_pairs,
         avg(dist) AS mean_dist
  FROM dists GROUP BY molecule_name
),
atoms AS (
  SELECT molecule_name, count(DISTINCT atom_index) AS atoms,
         count(DISTINCT CASE WHEN atom = 'H' THEN atom_index END) AS hydrogens
  FROM structures GROUP BY molecule_name
)
SELECT coalesce(a.molecule_name, p.molecule_name) AS molecule_name,
       CAST(coalesce(a.atoms, 0) AS BIGINT) AS atoms,
       CAST(coalesce(a.hydrogens, 0) AS BIGINT) AS hydrogens,
       CAST(coalesce(p.train_pairs, 0) AS BIGINT) AS train_pairs,
       CAST(coalesce(p.test_pairs, 0) AS BIGINT) AS test_pairs,
       p.mean_dist
FROM atoms a FULL OUTER JOIN per_mol p ON a.molecule_name = p.molecule_name
