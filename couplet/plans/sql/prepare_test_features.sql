-- prepare_test_features: the 51 test inputs with train type codes and train fill values.
WITH feats_tr AS (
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
SELECT id, molecule_name, atom_index_0, atom_index_1, type, scalar_coupling_constant, fc, sd, pso, dso, atom_0, x_0, y_0, z_0, atom_1, x_1, y_1, z_1, dist, (x_0 - x_1) * (x_0 - x_1) AS dist_x, (y_0 - y_1) * (y_0 - y_1) AS dist_y, (z_0 - z_1) * (z_0 - z_1) AS dist_z, type_0,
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
),
feats_te AS (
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
),
vocab AS (
  SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS code
  FROM (SELECT type FROM train WHERE type IS NOT NULL UNION SELECT type FROM test WHERE type IS NOT NULL)
),
coded_tr AS (SELECT f.* REPLACE (v.code AS type) FROM feats_tr f LEFT JOIN vocab v ON v.type = f.type),
coded_te AS (SELECT f.* REPLACE (v.code AS type) FROM feats_te f LEFT JOIN vocab v ON v.type = f.type),
fills AS (
  SELECT
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min AS DOUBLE) END) AS m_0,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max AS DOUBLE) END) AS m_1,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min AS DOUBLE) END) AS m_2,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean AS DOUBLE) END) AS m_3,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std AS DOUBLE) END) AS m_4,
    max(CASE WHEN isfinite(CAST(dist AS DOUBLE)) THEN CAST(dist AS DOUBLE) END) AS m_5,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std AS DOUBLE) END) AS m_6,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max AS DOUBLE) END) AS m_7,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean AS DOUBLE) END) AS m_8,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE) END) AS m_9,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max_div AS DOUBLE) END) AS m_10,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE) END) AS m_11,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std_div AS DOUBLE) END) AS m_12,
    max(CASE WHEN isfinite(CAST(atom_0_couples_count AS DOUBLE)) THEN CAST(atom_0_couples_count AS DOUBLE) END) AS m_13,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min_div AS DOUBLE) END) AS m_14,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE) END) AS m_15,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE) END) AS m_16,
    max(CASE WHEN isfinite(CAST(atom_1_couples_count AS DOUBLE)) THEN CAST(atom_1_couples_count AS DOUBLE) END) AS m_17,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE) END) AS m_18,
    max(CASE WHEN isfinite(CAST(molecule_couples AS DOUBLE)) THEN CAST(molecule_couples AS DOUBLE) END) AS m_19,
    max(CASE WHEN isfinite(CAST(atom_index_1 AS DOUBLE)) THEN CAST(atom_index_1 AS DOUBLE) END) AS m_20,
    max(CASE WHEN isfinite(CAST(molecule_dist_mean AS DOUBLE)) THEN CAST(molecule_dist_mean AS DOUBLE) END) AS m_21,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE) END) AS m_22,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_std AS DOUBLE) END) AS m_23,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE) END) AS m_24,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std_div AS DOUBLE) END) AS m_25,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE) END) AS m_26,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE) END) AS m_27,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min_div AS DOUBLE) END) AS m_28,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max_div AS DOUBLE) END) AS m_29,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_z_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_z_1_std AS DOUBLE) END) AS m_30,
    max(CASE WHEN isfinite(CAST(y_0 AS DOUBLE)) THEN CAST(y_0 AS DOUBLE) END) AS m_31,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_std_diff AS DOUBLE)) THEN CAST(molecule_type_dist_std_diff AS DOUBLE) END) AS m_32,
    max(CASE WHEN isfinite(CAST(molecule_atom_1_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_1_dist_min_diff AS DOUBLE) END) AS m_33,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_x_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_x_1_std AS DOUBLE) END) AS m_34,
    max(CASE WHEN isfinite(CAST(molecule_dist_min AS DOUBLE)) THEN CAST(molecule_dist_min AS DOUBLE) END) AS m_35,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE) END) AS m_36,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE) END) AS m_37,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_min AS DOUBLE)) THEN CAST(molecule_type_dist_min AS DOUBLE) END) AS m_38,
    max(CASE WHEN isfinite(CAST(molecule_atom_1_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_1_dist_min_div AS DOUBLE) END) AS m_39,
    max(CASE WHEN isfinite(CAST(atom_index_0 AS DOUBLE)) THEN CAST(atom_index_0 AS DOUBLE) END) AS m_40,
    max(CASE WHEN isfinite(CAST(molecule_dist_max AS DOUBLE)) THEN CAST(molecule_dist_max AS DOUBLE) END) AS m_41,
    max(CASE WHEN isfinite(CAST(molecule_atom_1_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_1_dist_std_diff AS DOUBLE) END) AS m_42,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_max AS DOUBLE)) THEN CAST(molecule_type_dist_max AS DOUBLE) END) AS m_43,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE) END) AS m_44,
    max(CASE WHEN isfinite(CAST(molecule_type_0_dist_std_diff AS DOUBLE)) THEN CAST(molecule_type_0_dist_std_diff AS DOUBLE) END) AS m_45,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_type_dist_mean_diff AS DOUBLE) END) AS m_46,
    max(CASE WHEN isfinite(CAST(molecule_atom_1_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_1_dist_mean AS DOUBLE) END) AS m_47,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE) END) AS m_48,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_mean_div AS DOUBLE)) THEN CAST(molecule_type_dist_mean_div AS DOUBLE) END) AS m_49,
    max(CASE WHEN isfinite(CAST(type AS DOUBLE)) THEN CAST(type AS DOUBLE) END) AS m_50
  FROM coded_tr
)
SELECT id,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min AS DOUBLE) END, m_0) AS molecule_atom_index_0_dist_min,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max AS DOUBLE) END, m_1) AS molecule_atom_index_0_dist_max,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min AS DOUBLE) END, m_2) AS molecule_atom_index_1_dist_min,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean AS DOUBLE) END, m_3) AS molecule_atom_index_0_dist_mean,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std AS DOUBLE) END, m_4) AS molecule_atom_index_0_dist_std,
  coalesce(CASE WHEN isfinite(CAST(dist AS DOUBLE)) THEN CAST(dist AS DOUBLE) END, m_5) AS dist,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std AS DOUBLE) END, m_6) AS molecule_atom_index_1_dist_std,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max AS DOUBLE) END, m_7) AS molecule_atom_index_1_dist_max,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean AS DOUBLE) END, m_8) AS molecule_atom_index_1_dist_mean,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE) END, m_9) AS molecule_atom_index_0_dist_max_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max_div AS DOUBLE) END, m_10) AS molecule_atom_index_0_dist_max_div,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE) END, m_11) AS molecule_atom_index_0_dist_std_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std_div AS DOUBLE) END, m_12) AS molecule_atom_index_0_dist_std_div,
  CAST(coalesce(atom_0_couples_count, CAST(m_13 AS BIGINT)) AS BIGINT) AS atom_0_couples_count,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min_div AS DOUBLE) END, m_14) AS molecule_atom_index_0_dist_min_div,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE) END, m_15) AS molecule_atom_index_1_dist_std_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE) END, m_16) AS molecule_atom_index_0_dist_mean_div,
  CAST(coalesce(atom_1_couples_count, CAST(m_17 AS BIGINT)) AS BIGINT) AS atom_1_couples_count,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE) END, m_18) AS molecule_atom_index_0_dist_mean_diff,
  CAST(coalesce(molecule_couples, CAST(m_19 AS BIGINT)) AS BIGINT) AS molecule_couples,
  CAST(coalesce(atom_index_1, CAST(m_20 AS INTEGER)) AS INTEGER) AS atom_index_1,
  coalesce(CASE WHEN isfinite(CAST(molecule_dist_mean AS DOUBLE)) THEN CAST(molecule_dist_mean AS DOUBLE) END, m_21) AS molecule_dist_mean,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE) END, m_22) AS molecule_atom_index_1_dist_max_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_std AS DOUBLE) END, m_23) AS molecule_atom_index_0_y_1_std,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE) END, m_24) AS molecule_atom_index_1_dist_mean_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std_div AS DOUBLE) END, m_25) AS molecule_atom_index_1_dist_std_div,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE) END, m_26) AS molecule_atom_index_1_dist_mean_div,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE) END, m_27) AS molecule_atom_index_1_dist_min_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min_div AS DOUBLE) END, m_28) AS molecule_atom_index_1_dist_min_div,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max_div AS DOUBLE) END, m_29) AS molecule_atom_index_1_dist_max_div,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_z_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_z_1_std AS DOUBLE) END, m_30) AS molecule_atom_index_0_z_1_std,
  coalesce(CASE WHEN isfinite(CAST(y_0 AS DOUBLE)) THEN CAST(y_0 AS DOUBLE) END, m_31) AS y_0,
  coalesce(CASE WHEN isfinite(CAST(molecule_type_dist_std_diff AS DOUBLE)) THEN CAST(molecule_type_dist_std_diff AS DOUBLE) END, m_32) AS molecule_type_dist_std_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_1_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_1_dist_min_diff AS DOUBLE) END, m_33) AS molecule_atom_1_dist_min_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_x_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_x_1_std AS DOUBLE) END, m_34) AS molecule_atom_index_0_x_1_std,
  coalesce(CASE WHEN isfinite(CAST(molecule_dist_min AS DOUBLE)) THEN CAST(molecule_dist_min AS DOUBLE) END, m_35) AS molecule_dist_min,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE) END, m_36) AS molecule_atom_index_0_dist_min_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE) END, m_37) AS molecule_atom_index_0_y_1_mean_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_type_dist_min AS DOUBLE)) THEN CAST(molecule_type_dist_min AS DOUBLE) END, m_38) AS molecule_type_dist_min,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_1_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_1_dist_min_div AS DOUBLE) END, m_39) AS molecule_atom_1_dist_min_div,
  CAST(coalesce(atom_index_0, CAST(m_40 AS INTEGER)) AS INTEGER) AS atom_index_0,
  coalesce(CASE WHEN isfinite(CAST(molecule_dist_max AS DOUBLE)) THEN CAST(molecule_dist_max AS DOUBLE) END, m_41) AS molecule_dist_max,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_1_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_1_dist_std_diff AS DOUBLE) END, m_42) AS molecule_atom_1_dist_std_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_type_dist_max AS DOUBLE)) THEN CAST(molecule_type_dist_max AS DOUBLE) END, m_43) AS molecule_type_dist_max,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE) END, m_44) AS molecule_atom_index_0_y_1_max_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_type_0_dist_std_diff AS DOUBLE)) THEN CAST(molecule_type_0_dist_std_diff AS DOUBLE) END, m_45) AS molecule_type_0_dist_std_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_type_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_type_dist_mean_diff AS DOUBLE) END, m_46) AS molecule_type_dist_mean_diff,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_1_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_1_dist_mean AS DOUBLE) END, m_47) AS molecule_atom_1_dist_mean,
  coalesce(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE) END, m_48) AS molecule_atom_index_0_y_1_mean_div,
  coalesce(CASE WHEN isfinite(CAST(molecule_type_dist_mean_div AS DOUBLE)) THEN CAST(molecule_type_dist_mean_div AS DOUBLE) END, m_49) AS molecule_type_dist_mean_div,
  CAST(coalesce(type, CAST(m_50 AS INTEGER)) AS INTEGER) AS type
FROM coded_te CROSS JOIN fills
