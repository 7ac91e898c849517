-- pair_features_test: loaded test pairs with geometry and all 53 group statistics.
WITH loaded AS (
  SELECT t.id, t.molecule_name, t.atom_index_0, t.atom_index_1, t.type,
         s0.atom AS atom_0, s0.x AS x_0, s0.y AS y_0, s0.z AS z_0,
         s1.atom AS atom_1, s1.x AS x_1, s1.y AS y_1, s1.z AS z_1
  FROM test t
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
    CASE WHEN molecule_name IS NOT NULL THEN count(*) OVER (PARTITION BY molecule_name) END AS molecule_couples,
    CASE WHEN molecule_name IS NOT NULL THEN avg(dist) OVER (PARTITION BY molecule_name) END AS molecule_dist_mean,
    CASE WHEN molecule_name IS NOT NULL THEN min(dist) OVER (PARTITION BY molecule_name) END AS molecule_dist_min,
    CASE WHEN molecule_name IS NOT NULL THEN max(dist) OVER (PARTITION BY molecule_name) END AS molecule_dist_max,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN count(*) OVER (PARTITION BY molecule_name, atom_index_0) END AS atom_0_couples_count,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_1 IS NOT NULL THEN count(*) OVER (PARTITION BY molecule_name, atom_index_1) END AS atom_1_couples_count,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN stddev_samp(x_1) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_x_1_std,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN avg(y_1) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_y_1_mean,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN max(y_1) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_y_1_max,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN stddev_samp(y_1) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_y_1_std,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN stddev_samp(z_1) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_z_1_std,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN avg(dist) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_dist_mean,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN max(dist) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_dist_max,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN min(dist) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_dist_min,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_0 IS NOT NULL THEN stddev_samp(dist) OVER (PARTITION BY molecule_name, atom_index_0) END AS molecule_atom_index_0_dist_std,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_1 IS NOT NULL THEN avg(dist) OVER (PARTITION BY molecule_name, atom_index_1) END AS molecule_atom_index_1_dist_mean,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_1 IS NOT NULL THEN max(dist) OVER (PARTITION BY molecule_name, atom_index_1) END AS molecule_atom_index_1_dist_max,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_1 IS NOT NULL THEN min(dist) OVER (PARTITION BY molecule_name, atom_index_1) END AS molecule_atom_index_1_dist_min,
    CASE WHEN molecule_name IS NOT NULL AND atom_index_1 IS NOT NULL THEN stddev_samp(dist) OVER (PARTITION BY molecule_name, atom_index_1) END AS molecule_atom_index_1_dist_std,
    CASE WHEN molecule_name IS NOT NULL AND atom_1 IS NOT NULL THEN avg(dist) OVER (PARTITION BY molecule_name, atom_1) END AS molecule_atom_1_dist_mean,
    CASE WHEN molecule_name IS NOT NULL AND atom_1 IS NOT NULL THEN min(dist) OVER (PARTITION BY molecule_name, atom_1) END AS molecule_atom_1_dist_min,
    CASE WHEN molecule_name IS NOT NULL AND atom_1 IS NOT NULL THEN stddev_samp(dist) OVER (PARTITION BY molecule_name, atom_1) END AS molecule_atom_1_dist_std,
    CASE WHEN molecule_name IS NOT NULL AND type_0 IS NOT NULL THEN stddev_samp(dist) OVER (PARTITION BY molecule_name, type_0) END AS molecule_type_0_dist_std,
    CASE WHEN molecule_name IS NOT NULL AND type IS NOT NULL THEN avg(dist) OVER (PARTITION BY molecule_name, type) END AS molecule_type_dist_mean,
    CASE WHEN molecule_name IS NOT NULL AND type IS NOT NULL THEN max(dist) OVER (PARTITION BY molecule_name, type) END AS molecule_type_dist_max,
    CASE WHEN molecule_name IS NOT NULL AND type IS NOT NULL THEN min(dist) OVER (PARTITION BY molecule_name, type) END AS molecule_type_dist_min,
    CASE WHEN molecule_name IS NOT NULL AND type IS NOT NULL THEN stddev_samp(dist) OVER (PARTITION BY molecule_name, type) END AS molecule_type_dist_std
  FROM geo
)
SELECT id, molecule_name, atom_index_0, atom_index_1, type, atom_0, x_0, y_0, z_0, atom_1, x_1, y_1, z_1, dist, (x_0 - x_1) * (x_0 - x_1) AS dist_x, (y_0 - y_1) * (y_0 - y_1) AS dist_y, (z_0 - z_1) * (z_0 - z_1) AS dist_z, type_0,
  molecule_couples,
  molecule_dist_mean,
  molecule_dist_min,
  molecule_dist_max,
  atom_0_couples_count,
  atom_1_couples_count,
  molecule_atom_index_0_x_1_std,
  molecule_atom_index_0_y_1_mean,
  molecule_atom_index_0_y_1_mean - y_1 AS molecule_atom_index_0_y_1_mean_diff,
  molecule_atom_index_0_y_1_mean / nullif(y_1, 0) AS molecule_atom_index_0_y_1_mean_div,
  molecule_atom_index_0_y_1_max,
  molecule_atom_index_0_y_1_max - y_1 AS molecule_atom_index_0_y_1_max_diff,
  molecule_atom_index_0_y_1_std,
  molecule_atom_index_0_z_1_std,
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
  molecule_atom_index_0_dist_std / nullif(dist, 0) AS molecule_atom_index_0_dist_std_div,
  molecule_atom_index_1_dist_mean,
  molecule_atom_index_1_dist_mean - dist AS molecule_atom_index_1_dist_mean_diff,
  molecule_atom_index_1_dist_mean / nullif(dist, 0) AS molecule_atom_index_1_dist_mean_div,
  molecule_atom_index_1_dist_max,
  molecule_atom_index_1_dist_max - dist AS molecule_atom_index_1_dist_max_diff,
  molecule_atom_index_1_dist_max / nullif(dist, 0) AS molecule_atom_index_1_dist_max_div,
  molecule_atom_index_1_dist_min,
  molecule_atom_index_1_dist_min - dist AS molecule_atom_index_1_dist_min_diff,
  molecule_atom_index_1_dist_min / nullif(dist, 0) AS molecule_atom_index_1_dist_min_div,
  molecule_atom_index_1_dist_std,
  molecule_atom_index_1_dist_std - dist AS molecule_atom_index_1_dist_std_diff,
  molecule_atom_index_1_dist_std / nullif(dist, 0) AS molecule_atom_index_1_dist_std_div,
  molecule_atom_1_dist_mean,
  molecule_atom_1_dist_min,
  molecule_atom_1_dist_min - dist AS molecule_atom_1_dist_min_diff,
  molecule_atom_1_dist_min / nullif(dist, 0) AS molecule_atom_1_dist_min_div,
  molecule_atom_1_dist_std,
  molecule_atom_1_dist_std - dist AS molecule_atom_1_dist_std_diff,
  molecule_type_0_dist_std,
  molecule_type_0_dist_std - dist AS molecule_type_0_dist_std_diff,
  molecule_type_dist_mean,
  molecule_type_dist_mean - dist AS molecule_type_dist_mean_diff,
  molecule_type_dist_mean / nullif(dist, 0) AS molecule_type_dist_mean_div,
  molecule_type_dist_max,
  molecule_type_dist_min,
  molecule_type_dist_std,
  molecule_type_dist_std - dist AS molecule_type_dist_std_diff
FROM stats
