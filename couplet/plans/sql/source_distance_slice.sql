-- source_distance_slice: each train pair's distance against the pairs sharing its first atom.
WITH pairs AS (
  SELECT t.id, t.molecule_name, t.atom_index_0, t.atom_index_1,
         sqrt((s0.x - s1.x) * (s0.x - s1.x) + (s0.y - s1.y) * (s0.y - s1.y)
              + (s0.z - s1.z) * (s0.z - s1.z)) AS dist
  FROM train t
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
),
stats AS (
  SELECT *,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN avg(dist) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_dist_mean,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN max(dist) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_dist_max,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN min(dist) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_dist_min,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN stddev_samp(dist) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_dist_std
  FROM pairs
)
SELECT id, molecule_name, atom_index_0, atom_index_1, dist,
  molecule_atom_index_0_dist_mean,
  molecule_atom_index_0_dist_mean - dist AS molecule_atom_index_0_dist_mean_diff,
  molecule_atom_index_0_dist_mean / nullif(dist, 0) AS molecule_atom_index_0_dist_mean_div,
  molecule_atom_index_0_dist_max,
  molecule_atom_index_0_dist_max - dist AS molecule_atom_index_0_dist_max_diff,
  molecule_atom_index_0_dist_max / nullif(dist, 0) AS molecule_atom_index_0_dist_max_div,
  molecule_atom_index_0_dist_min,
  molecule_atom_index_0_dist_min - dist AS molecule_atom_index_0_dist_min_diff,
  molecule_atom_index_0_dist_min / nullif(dist, 0) AS molecule_atom_index_0_dist_min_div,
  molecule_atom_index_0_dist_std,
  molecule_atom_index_0_dist_std - dist AS molecule_atom_index_0_dist_std_diff,
  molecule_atom_index_0_dist_std / nullif(dist, 0) AS molecule_atom_index_0_dist_std_div
FROM stats
