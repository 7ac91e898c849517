-- element_distance_stats: group statistics of train pairs, stated with window functions.
WITH loaded AS (
  SELECT t.id, t.molecule_name, t.atom_index_0, t.atom_index_1, t.type,
         t.scalar_coupling_constant, c.fc, c.sd, c.pso, c.dso,
         s0.atom AS atom_0, s0.x AS x_0, s0.y AS y_0, s0.z AS z_0,
         s1.atom AS atom_1, s1.x AS x_1, s1.y AS y_1, s1.z AS z_1
  FROM train t
  LEFT JOIN scalar_coupling_contributions c
    ON c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
   AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
),
geo AS (
  SELECT *,
         sqrt((x_0 - x_1) * (x_0 - x_1) + (y_0 - y_1) * (y_0 - y_1) + (z_0 - z_1) * (z_0 - z_1)) AS dist,
         substr(type, 1, 1) AS type_0
  FROM loaded
),
stats AS (
  SELECT *,
    CASE WHEN molecule_name IS NOT NULL AND atom_1 IS NOT NULL THEN avg(dist) OVER (PARTITION BY molecule_name, atom_1) END AS molecule_atom_1_dist_mean,
    CASE WHEN molecule_name IS NOT NULL AND atom_1 IS NOT NULL THEN min(dist) OVER (PARTITION BY molecule_name, atom_1) END AS molecule_atom_1_dist_min,
    CASE WHEN molecule_name IS NOT NULL AND atom_1 IS NOT NULL THEN stddev_samp(dist) OVER (PARTITION BY molecule_name, atom_1) END AS molecule_atom_1_dist_std
  FROM geo
)
SELECT id, molecule_name, atom_index_0, atom_index_1, type, dist,
  molecule_atom_1_dist_mean,
  molecule_atom_1_dist_min,
  molecule_atom_1_dist_min - dist AS molecule_atom_1_dist_min_diff,
  molecule_atom_1_dist_min / nullif(dist, 0) AS molecule_atom_1_dist_min_div,
  molecule_atom_1_dist_std,
  molecule_atom_1_dist_std - dist AS molecule_atom_1_dist_std_diff
FROM stats
