-- impute_and_scale: train and test inputs, median-filled and standardised with train values.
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
),
prep_tr AS (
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
FROM coded_tr CROSS JOIN fills
),
prep_te AS (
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
),
names(column_name, pos) AS (VALUES ('molecule_atom_index_0_dist_min', 0), ('molecule_atom_index_0_dist_max', 1), ('molecule_atom_index_1_dist_min', 2), ('molecule_atom_index_0_dist_mean', 3), ('molecule_atom_index_0_dist_std', 4), ('dist', 5), ('molecule_atom_index_1_dist_std', 6), ('molecule_atom_index_1_dist_max', 7), ('molecule_atom_index_1_dist_mean', 8), ('molecule_atom_index_0_dist_max_diff', 9), ('molecule_atom_index_0_dist_max_div', 10), ('molecule_atom_index_0_dist_std_diff', 11), ('molecule_atom_index_0_dist_std_div', 12), ('atom_0_couples_count', 13), ('molecule_atom_index_0_dist_min_div', 14), ('molecule_atom_index_1_dist_std_diff', 15), ('molecule_atom_index_0_dist_mean_div', 16), ('atom_1_couples_count', 17), ('molecule_atom_index_0_dist_mean_diff', 18), ('molecule_couples', 19), ('atom_index_1', 20), ('molecule_dist_mean', 21), ('molecule_atom_index_1_dist_max_diff', 22), ('molecule_atom_index_0_y_1_std', 23), ('molecule_atom_index_1_dist_mean_diff', 24), ('molecule_atom_index_1_dist_std_div', 25), ('molecule_atom_index_1_dist_mean_div', 26), ('molecule_atom_index_1_dist_min_diff', 27), ('molecule_atom_index_1_dist_min_div', 28), ('molecule_atom_index_1_dist_max_div', 29), ('molecule_atom_index_0_z_1_std', 30), ('y_0', 31), ('molecule_type_dist_std_diff', 32), ('molecule_atom_1_dist_min_diff', 33), ('molecule_atom_index_0_x_1_std', 34), ('molecule_dist_min', 35), ('molecule_atom_index_0_dist_min_diff', 36), ('molecule_atom_index_0_y_1_mean_diff', 37), ('molecule_type_dist_min', 38), ('molecule_atom_1_dist_min_div', 39), ('atom_index_0', 40), ('molecule_dist_max', 41), ('molecule_atom_1_dist_std_diff', 42), ('molecule_type_dist_max', 43), ('molecule_atom_index_0_y_1_max_diff', 44), ('molecule_type_0_dist_std_diff', 45), ('molecule_type_dist_mean_diff', 46), ('molecule_atom_1_dist_mean', 47), ('molecule_atom_index_0_y_1_mean_div', 48), ('molecule_type_dist_mean_div', 49), ('type', 50)),
dbl_tr AS (SELECT CAST(molecule_atom_index_0_dist_min AS DOUBLE) AS molecule_atom_index_0_dist_min, CAST(molecule_atom_index_0_dist_max AS DOUBLE) AS molecule_atom_index_0_dist_max, CAST(molecule_atom_index_1_dist_min AS DOUBLE) AS molecule_atom_index_1_dist_min, CAST(molecule_atom_index_0_dist_mean AS DOUBLE) AS molecule_atom_index_0_dist_mean, CAST(molecule_atom_index_0_dist_std AS DOUBLE) AS molecule_atom_index_0_dist_std, CAST(dist AS DOUBLE) AS dist, CAST(molecule_atom_index_1_dist_std AS DOUBLE) AS molecule_atom_index_1_dist_std, CAST(molecule_atom_index_1_dist_max AS DOUBLE) AS molecule_atom_index_1_dist_max, CAST(molecule_atom_index_1_dist_mean AS DOUBLE) AS molecule_atom_index_1_dist_mean, CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE) AS molecule_atom_index_0_dist_max_diff, CAST(molecule_atom_index_0_dist_max_div AS DOUBLE) AS molecule_atom_index_0_dist_max_div, CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE) AS molecule_atom_index_0_dist_std_diff, CAST(molecule_atom_index_0_dist_std_div AS DOUBLE) AS molecule_atom_index_0_dist_std_div, CAST(atom_0_couples_count AS DOUBLE) AS atom_0_couples_count, CAST(molecule_atom_index_0_dist_min_div AS DOUBLE) AS molecule_atom_index_0_dist_min_div, CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE) AS molecule_atom_index_1_dist_std_diff, CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE) AS molecule_atom_index_0_dist_mean_div, CAST(atom_1_couples_count AS DOUBLE) AS atom_1_couples_count, CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE) AS molecule_atom_index_0_dist_mean_diff, CAST(molecule_couples AS DOUBLE) AS molecule_couples, CAST(atom_index_1 AS DOUBLE) AS atom_index_1, CAST(molecule_dist_mean AS DOUBLE) AS molecule_dist_mean, CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE) AS molecule_atom_index_1_dist_max_diff, CAST(molecule_atom_index_0_y_1_std AS DOUBLE) AS molecule_atom_index_0_y_1_std, CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE) AS molecule_atom_index_1_dist_mean_diff, CAST(molecule_atom_index_1_dist_std_div AS DOUBLE) AS molecule_atom_index_1_dist_std_div, CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE) AS molecule_atom_index_1_dist_mean_div, CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE) AS molecule_atom_index_1_dist_min_diff, CAST(molecule_atom_index_1_dist_min_div AS DOUBLE) AS molecule_atom_index_1_dist_min_div, CAST(molecule_atom_index_1_dist_max_div AS DOUBLE) AS molecule_atom_index_1_dist_max_div, CAST(molecule_atom_index_0_z_1_std AS DOUBLE) AS molecule_atom_index_0_z_1_std, CAST(y_0 AS DOUBLE) AS y_0, CAST(molecule_type_dist_std_diff AS DOUBLE) AS molecule_type_dist_std_diff, CAST(molecule_atom_1_dist_min_diff AS DOUBLE) AS molecule_atom_1_dist_min_diff, CAST(molecule_atom_index_0_x_1_std AS DOUBLE) AS molecule_atom_index_0_x_1_std, CAST(molecule_dist_min AS DOUBLE) AS molecule_dist_min, CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE) AS molecule_atom_index_0_dist_min_diff, CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE) AS molecule_atom_index_0_y_1_mean_diff, CAST(molecule_type_dist_min AS DOUBLE) AS molecule_type_dist_min, CAST(molecule_atom_1_dist_min_div AS DOUBLE) AS molecule_atom_1_dist_min_div, CAST(atom_index_0 AS DOUBLE) AS atom_index_0, CAST(molecule_dist_max AS DOUBLE) AS molecule_dist_max, CAST(molecule_atom_1_dist_std_diff AS DOUBLE) AS molecule_atom_1_dist_std_diff, CAST(molecule_type_dist_max AS DOUBLE) AS molecule_type_dist_max, CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE) AS molecule_atom_index_0_y_1_max_diff, CAST(molecule_type_0_dist_std_diff AS DOUBLE) AS molecule_type_0_dist_std_diff, CAST(molecule_type_dist_mean_diff AS DOUBLE) AS molecule_type_dist_mean_diff, CAST(molecule_atom_1_dist_mean AS DOUBLE) AS molecule_atom_1_dist_mean, CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE) AS molecule_atom_index_0_y_1_mean_div, CAST(molecule_type_dist_mean_div AS DOUBLE) AS molecule_type_dist_mean_div, CAST(type AS DOUBLE) AS type FROM prep_tr),
long_tr AS (
  SELECT column_name, value FROM dbl_tr
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (molecule_atom_index_0_dist_min, molecule_atom_index_0_dist_max, molecule_atom_index_1_dist_min, molecule_atom_index_0_dist_mean, molecule_atom_index_0_dist_std, dist, molecule_atom_index_1_dist_std, molecule_atom_index_1_dist_max, molecule_atom_index_1_dist_mean, molecule_atom_index_0_dist_max_diff, molecule_atom_index_0_dist_max_div, molecule_atom_index_0_dist_std_diff, molecule_atom_index_0_dist_std_div, atom_0_couples_count, molecule_atom_index_0_dist_min_div, molecule_atom_index_1_dist_std_diff, molecule_atom_index_0_dist_mean_div, atom_1_couples_count, molecule_atom_index_0_dist_mean_diff, molecule_couples, atom_index_1, molecule_dist_mean, molecule_atom_index_1_dist_max_diff, molecule_atom_index_0_y_1_std, molecule_atom_index_1_dist_mean_diff, molecule_atom_index_1_dist_std_div, molecule_atom_index_1_dist_mean_div, molecule_atom_index_1_dist_min_diff, molecule_atom_index_1_dist_min_div, molecule_atom_index_1_dist_max_div, molecule_atom_index_0_z_1_std, y_0, molecule_type_dist_std_diff, molecule_atom_1_dist_min_diff, molecule_atom_index_0_x_1_std, molecule_dist_min, molecule_atom_index_0_dist_min_diff, molecule_atom_index_0_y_1_mean_diff, molecule_type_dist_min, molecule_atom_1_dist_min_div, atom_index_0, molecule_dist_max, molecule_atom_1_dist_std_diff, molecule_type_dist_max, molecule_atom_index_0_y_1_max_diff, molecule_type_0_dist_std_diff, molecule_type_dist_mean_diff, molecule_atom_1_dist_mean, molecule_atom_index_0_y_1_mean_div, molecule_type_dist_mean_div, type))
),
med AS (SELECT column_name, coalesce(quantile_cont(value, 0.5), 0.0) AS m FROM long_tr GROUP BY column_name),
mom AS (
  SELECT l.column_name, avg(coalesce(l.value, med.m)) AS mean, stddev_pop(coalesce(l.value, med.m)) AS sd
  FROM long_tr l JOIN med USING (column_name) GROUP BY l.column_name
),
par AS (SELECT n.pos, med.m, coalesce(mom.mean, 0.0) AS mean,
               CASE WHEN mom.sd IS NULL OR mom.sd = 0 THEN 1.0 ELSE mom.sd END AS scale
        FROM names n JOIN med USING (column_name) JOIN mom USING (column_name)),
p AS (
  SELECT
    max(CASE WHEN pos = 0 THEN m END) AS med_0, max(CASE WHEN pos = 0 THEN mean END) AS mean_0, max(CASE WHEN pos = 0 THEN scale END) AS scale_0,
    max(CASE WHEN pos = 1 THEN m END) AS med_1, max(CASE WHEN pos = 1 THEN mean END) AS mean_1, max(CASE WHEN pos = 1 THEN scale END) AS scale_1,
    max(CASE WHEN pos = 2 THEN m END) AS med_2, max(CASE WHEN pos = 2 THEN mean END) AS mean_2, max(CASE WHEN pos = 2 THEN scale END) AS scale_2,
    max(CASE WHEN pos = 3 THEN m END) AS med_3, max(CASE WHEN pos = 3 THEN mean END) AS mean_3, max(CASE WHEN pos = 3 THEN scale END) AS scale_3,
    max(CASE WHEN pos = 4 THEN m END) AS med_4, max(CASE WHEN pos = 4 THEN mean END) AS mean_4, max(CASE WHEN pos = 4 THEN scale END) AS scale_4,
    max(CASE WHEN pos = 5 THEN m END) AS med_5, max(CASE WHEN pos = 5 THEN mean END) AS mean_5, max(CASE WHEN pos = 5 THEN scale END) AS scale_5,
    max(CASE WHEN pos = 6 THEN m END) AS med_6, max(CASE WHEN pos = 6 THEN mean END) AS mean_6, max(CASE WHEN pos = 6 THEN scale END) AS scale_6,
    max(CASE WHEN pos = 7 THEN m END) AS med_7, max(CASE WHEN pos = 7 THEN mean END) AS mean_7, max(CASE WHEN pos = 7 THEN scale END) AS scale_7,
    max(CASE WHEN pos = 8 THEN m END) AS med_8, max(CASE WHEN pos = 8 THEN mean END) AS mean_8, max(CASE WHEN pos = 8 THEN scale END) AS scale_8,
    max(CASE WHEN pos = 9 THEN m END) AS med_9, max(CASE WHEN pos = 9 THEN mean END) AS mean_9, max(CASE WHEN pos = 9 THEN scale END) AS scale_9,
    max(CASE WHEN pos = 10 THEN m END) AS med_10, max(CASE WHEN pos = 10 THEN mean END) AS mean_10, max(CASE WHEN pos = 10 THEN scale END) AS scale_10,
    max(CASE WHEN pos = 11 THEN m END) AS med_11, max(CASE WHEN pos = 11 THEN mean END) AS mean_11, max(CASE WHEN pos = 11 THEN scale END) AS scale_11,
    max(CASE WHEN pos = 12 THEN m END) AS med_12, max(CASE WHEN pos = 12 THEN mean END) AS mean_12, max(CASE WHEN pos = 12 THEN scale END) AS scale_12,
    max(CASE WHEN pos = 13 THEN m END) AS med_13, max(CASE WHEN pos = 13 THEN mean END) AS mean_13, max(CASE WHEN pos = 13 THEN scale END) AS scale_13,
    max(CASE WHEN pos = 14 THEN m END) AS med_14, max(CASE WHEN pos = 14 THEN mean END) AS mean_14, max(CASE WHEN pos = 14 THEN scale END) AS scale_14,
    max(CASE WHEN pos = 15 THEN m END) AS med_15, max(CASE WHEN pos = 15 THEN mean END) AS mean_15, max(CASE WHEN pos = 15 THEN scale END) AS scale_15,
    max(CASE WHEN pos = 16 THEN m END) AS med_16, max(CASE WHEN pos = 16 THEN mean END) AS mean_16, max(CASE WHEN pos = 16 THEN scale END) AS scale_16,
    max(CASE WHEN pos = 17 THEN m END) AS med_17, max(CASE WHEN pos = 17 THEN mean END) AS mean_17, max(CASE WHEN pos = 17 THEN scale END) AS scale_17,
    max(CASE WHEN pos = 18 THEN m END) AS med_18, max(CASE WHEN pos = 18 THEN mean END) AS mean_18, max(CASE WHEN pos = 18 THEN scale END) AS scale_18,
    max(CASE WHEN pos = 19 THEN m END) AS med_19, max(CASE WHEN pos = 19 THEN mean END) AS mean_19, max(CASE WHEN pos = 19 THEN scale END) AS scale_19,
    max(CASE WHEN pos = 20 THEN m END) AS med_20, max(CASE WHEN pos = 20 THEN mean END) AS mean_20, max(CASE WHEN pos = 20 THEN scale END) AS scale_20,
    max(CASE WHEN pos = 21 THEN m END) AS med_21, max(CASE WHEN pos = 21 THEN mean END) AS mean_21, max(CASE WHEN pos = 21 THEN scale END) AS scale_21,
    max(CASE WHEN pos = 22 THEN m END) AS med_22, max(CASE WHEN pos = 22 THEN mean END) AS mean_22, max(CASE WHEN pos = 22 THEN scale END) AS scale_22,
    max(CASE WHEN pos = 23 THEN m END) AS med_23, max(CASE WHEN pos = 23 THEN mean END) AS mean_23, max(CASE WHEN pos = 23 THEN scale END) AS scale_23,
    max(CASE WHEN pos = 24 THEN m END) AS med_24, max(CASE WHEN pos = 24 THEN mean END) AS mean_24, max(CASE WHEN pos = 24 THEN scale END) AS scale_24,
    max(CASE WHEN pos = 25 THEN m END) AS med_25, max(CASE WHEN pos = 25 THEN mean END) AS mean_25, max(CASE WHEN pos = 25 THEN scale END) AS scale_25,
    max(CASE WHEN pos = 26 THEN m END) AS med_26, max(CASE WHEN pos = 26 THEN mean END) AS mean_26, max(CASE WHEN pos = 26 THEN scale END) AS scale_26,
    max(CASE WHEN pos = 27 THEN m END) AS med_27, max(CASE WHEN pos = 27 THEN mean END) AS mean_27, max(CASE WHEN pos = 27 THEN scale END) AS scale_27,
    max(CASE WHEN pos = 28 THEN m END) AS med_28, max(CASE WHEN pos = 28 THEN mean END) AS mean_28, max(CASE WHEN pos = 28 THEN scale END) AS scale_28,
    max(CASE WHEN pos = 29 THEN m END) AS med_29, max(CASE WHEN pos = 29 THEN mean END) AS mean_29, max(CASE WHEN pos = 29 THEN scale END) AS scale_29,
    max(CASE WHEN pos = 30 THEN m END) AS med_30, max(CASE WHEN pos = 30 THEN mean END) AS mean_30, max(CASE WHEN pos = 30 THEN scale END) AS scale_30,
    max(CASE WHEN pos = 31 THEN m END) AS med_31, max(CASE WHEN pos = 31 THEN mean END) AS mean_31, max(CASE WHEN pos = 31 THEN scale END) AS scale_31,
    max(CASE WHEN pos = 32 THEN m END) AS med_32, max(CASE WHEN pos = 32 THEN mean END) AS mean_32, max(CASE WHEN pos = 32 THEN scale END) AS scale_32,
    max(CASE WHEN pos = 33 THEN m END) AS med_33, max(CASE WHEN pos = 33 THEN mean END) AS mean_33, max(CASE WHEN pos = 33 THEN scale END) AS scale_33,
    max(CASE WHEN pos = 34 THEN m END) AS med_34, max(CASE WHEN pos = 34 THEN mean END) AS mean_34, max(CASE WHEN pos = 34 THEN scale END) AS scale_34,
    max(CASE WHEN pos = 35 THEN m END) AS med_35, max(CASE WHEN pos = 35 THEN mean END) AS mean_35, max(CASE WHEN pos = 35 THEN scale END) AS scale_35,
    max(CASE WHEN pos = 36 THEN m END) AS med_36, max(CASE WHEN pos = 36 THEN mean END) AS mean_36, max(CASE WHEN pos = 36 THEN scale END) AS scale_36,
    max(CASE WHEN pos = 37 THEN m END) AS med_37, max(CASE WHEN pos = 37 THEN mean END) AS mean_37, max(CASE WHEN pos = 37 THEN scale END) AS scale_37,
    max(CASE WHEN pos = 38 THEN m END) AS med_38, max(CASE WHEN pos = 38 THEN mean END) AS mean_38, max(CASE WHEN pos = 38 THEN scale END) AS scale_38,
    max(CASE WHEN pos = 39 THEN m END) AS med_39, max(CASE WHEN pos = 39 THEN mean END) AS mean_39, max(CASE WHEN pos = 39 THEN scale END) AS scale_39,
    max(CASE WHEN pos = 40 THEN m END) AS med_40, max(CASE WHEN pos = 40 THEN mean END) AS mean_40, max(CASE WHEN pos = 40 THEN scale END) AS scale_40,
    max(CASE WHEN pos = 41 THEN m END) AS med_41, max(CASE WHEN pos = 41 THEN mean END) AS mean_41, max(CASE WHEN pos = 41 THEN scale END) AS scale_41,
    max(CASE WHEN pos = 42 THEN m END) AS med_42, max(CASE WHEN pos = 42 THEN mean END) AS mean_42, max(CASE WHEN pos = 42 THEN scale END) AS scale_42,
    max(CASE WHEN pos = 43 THEN m END) AS med_43, max(CASE WHEN pos = 43 THEN mean END) AS mean_43, max(CASE WHEN pos = 43 THEN scale END) AS scale_43,
    max(CASE WHEN pos = 44 THEN m END) AS med_44, max(CASE WHEN pos = 44 THEN mean END) AS mean_44, max(CASE WHEN pos = 44 THEN scale END) AS scale_44,
    max(CASE WHEN pos = 45 THEN m END) AS med_45, max(CASE WHEN pos = 45 THEN mean END) AS mean_45, max(CASE WHEN pos = 45 THEN scale END) AS scale_45,
    max(CASE WHEN pos = 46 THEN m END) AS med_46, max(CASE WHEN pos = 46 THEN mean END) AS mean_46, max(CASE WHEN pos = 46 THEN scale END) AS scale_46,
    max(CASE WHEN pos = 47 THEN m END) AS med_47, max(CASE WHEN pos = 47 THEN mean END) AS mean_47, max(CASE WHEN pos = 47 THEN scale END) AS scale_47,
    max(CASE WHEN pos = 48 THEN m END) AS med_48, max(CASE WHEN pos = 48 THEN mean END) AS mean_48, max(CASE WHEN pos = 48 THEN scale END) AS scale_48,
    max(CASE WHEN pos = 49 THEN m END) AS med_49, max(CASE WHEN pos = 49 THEN mean END) AS mean_49, max(CASE WHEN pos = 49 THEN scale END) AS scale_49,
    max(CASE WHEN pos = 50 THEN m END) AS med_50, max(CASE WHEN pos = 50 THEN mean END) AS mean_50, max(CASE WHEN pos = 50 THEN scale END) AS scale_50
  FROM par
)
SELECT 'train' AS split, id,
  (coalesce(CAST(molecule_atom_index_0_dist_min AS DOUBLE), med_0) - mean_0) / scale_0 AS molecule_atom_index_0_dist_min,
  (coalesce(CAST(molecule_atom_index_0_dist_max AS DOUBLE), med_1) - mean_1) / scale_1 AS molecule_atom_index_0_dist_max,
  (coalesce(CAST(molecule_atom_index_1_dist_min AS DOUBLE), med_2) - mean_2) / scale_2 AS molecule_atom_index_1_dist_min,
  (coalesce(CAST(molecule_atom_index_0_dist_mean AS DOUBLE), med_3) - mean_3) / scale_3 AS molecule_atom_index_0_dist_mean,
  (coalesce(CAST(molecule_atom_index_0_dist_std AS DOUBLE), med_4) - mean_4) / scale_4 AS molecule_atom_index_0_dist_std,
  (coalesce(CAST(dist AS DOUBLE), med_5) - mean_5) / scale_5 AS dist,
  (coalesce(CAST(molecule_atom_index_1_dist_std AS DOUBLE), med_6) - mean_6) / scale_6 AS molecule_atom_index_1_dist_std,
  (coalesce(CAST(molecule_atom_index_1_dist_max AS DOUBLE), med_7) - mean_7) / scale_7 AS molecule_atom_index_1_dist_max,
  (coalesce(CAST(molecule_atom_index_1_dist_mean AS DOUBLE), med_8) - mean_8) / scale_8 AS molecule_atom_index_1_dist_mean,
  (coalesce(CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE), med_9) - mean_9) / scale_9 AS molecule_atom_index_0_dist_max_diff,
  (coalesce(CAST(molecule_atom_index_0_dist_max_div AS DOUBLE), med_10) - mean_10) / scale_10 AS molecule_atom_index_0_dist_max_div,
  (coalesce(CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE), med_11) - mean_11) / scale_11 AS molecule_atom_index_0_dist_std_diff,
  (coalesce(CAST(molecule_atom_index_0_dist_std_div AS DOUBLE), med_12) - mean_12) / scale_12 AS molecule_atom_index_0_dist_std_div,
  (coalesce(CAST(atom_0_couples_count AS DOUBLE), med_13) - mean_13) / scale_13 AS atom_0_couples_count,
  (coalesce(CAST(molecule_atom_index_0_dist_min_div AS DOUBLE), med_14) - mean_14) / scale_14 AS molecule_atom_index_0_dist_min_div,
  (coalesce(CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE), med_15) - mean_15) / scale_15 AS molecule_atom_index_1_dist_std_diff,
  (coalesce(CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE), med_16) - mean_16) / scale_16 AS molecule_atom_index_0_dist_mean_div,
  (coalesce(CAST(atom_1_couples_count AS DOUBLE), med_17) - mean_17) / scale_17 AS atom_1_couples_count,
  (coalesce(CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE), med_18) - mean_18) / scale_18 AS molecule_atom_index_0_dist_mean_diff,
  (coalesce(CAST(molecule_couples AS DOUBLE), med_19) - mean_19) / scale_19 AS molecule_couples,
  (coalesce(CAST(atom_index_1 AS DOUBLE), med_20) - mean_20) / scale_20 AS atom_index_1,
  (coalesce(CAST(molecule_dist_mean AS DOUBLE), med_21) - mean_21) / scale_21 AS molecule_dist_mean,
  (coalesce(CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE), med_22) - mean_22) / scale_22 AS molecule_atom_index_1_dist_max_diff,
  (coalesce(CAST(molecule_atom_index_0_y_1_std AS DOUBLE), med_23) - mean_23) / scale_23 AS molecule_atom_index_0_y_1_std,
  (coalesce(CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE), med_24) - mean_24) / scale_24 AS molecule_atom_index_1_dist_mean_diff,
  (coalesce(CAST(molecule_atom_index_1_dist_std_div AS DOUBLE), med_25) - mean_25) / scale_25 AS molecule_atom_index_1_dist_std_div,
  (coalesce(CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE), med_26) - mean_26) / scale_26 AS molecule_atom_index_1_dist_mean_div,
  (coalesce(CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE), med_27) - mean_27) / scale_27 AS molecule_atom_index_1_dist_min_diff,
  (coalesce(CAST(molecule_atom_index_1_dist_min_div AS DOUBLE), med_28) - mean_28) / scale_28 AS molecule_atom_index_1_dist_min_div,
  (coalesce(CAST(molecule_atom_index_1_dist_max_div AS DOUBLE), med_29) - mean_29) / scale_29 AS molecule_atom_index_1_dist_max_div,
  (coalesce(CAST(molecule_atom_index_0_z_1_std AS DOUBLE), med_30) - mean_30) / scale_30 AS molecule_atom_index_0_z_1_std,
  (coalesce(CAST(y_0 AS DOUBLE), med_31) - mean_31) / scale_31 AS y_0,
  (coalesce(CAST(molecule_type_dist_std_diff AS DOUBLE), med_32) - mean_32) / scale_32 AS molecule_type_dist_std_diff,
  (coalesce(CAST(molecule_atom_1_dist_min_diff AS DOUBLE), med_33) - mean_33) / scale_33 AS molecule_atom_1_dist_min_diff,
  (coalesce(CAST(molecule_atom_index_0_x_1_std AS DOUBLE), med_34) - mean_34) / scale_34 AS molecule_atom_index_0_x_1_std,
  (coalesce(CAST(molecule_dist_min AS DOUBLE), med_35) - mean_35) / scale_35 AS molecule_dist_min,
  (coalesce(CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE), med_36) - mean_36) / scale_36 AS molecule_atom_index_0_dist_min_diff,
  (coalesce(CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE), med_37) - mean_37) / scale_37 AS molecule_atom_index_0_y_1_mean_diff,
  (coalesce(CAST(molecule_type_dist_min AS DOUBLE), med_38) - mean_38) / scale_38 AS molecule_type_dist_min,
  (coalesce(CAST(molecule_atom_1_dist_min_div AS DOUBLE), med_39) - mean_39) / scale_39 AS molecule_atom_1_dist_min_div,
  (coalesce(CAST(atom_index_0 AS DOUBLE), med_40) - mean_40) / scale_40 AS atom_index_0,
  (coalesce(CAST(molecule_dist_max AS DOUBLE), med_41) - mean_41) / scale_41 AS molecule_dist_max,
  (coalesce(CAST(molecule_atom_1_dist_std_diff AS DOUBLE), med_42) - mean_42) / scale_42 AS molecule_atom_1_dist_std_diff,
  (coalesce(CAST(molecule_type_dist_max AS DOUBLE), med_43) - mean_43) / scale_43 AS molecule_type_dist_max,
  (coalesce(CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE), med_44) - mean_44) / scale_44 AS molecule_atom_index_0_y_1_max_diff,
  (coalesce(CAST(molecule_type_0_dist_std_diff AS DOUBLE), med_45) - mean_45) / scale_45 AS molecule_type_0_dist_std_diff,
  (coalesce(CAST(molecule_type_dist_mean_diff AS DOUBLE), med_46) - mean_46) / scale_46 AS molecule_type_dist_mean_diff,
  (coalesce(CAST(molecule_atom_1_dist_mean AS DOUBLE), med_47) - mean_47) / scale_47 AS molecule_atom_1_dist_mean,
  (coalesce(CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE), med_48) - mean_48) / scale_48 AS molecule_atom_index_0_y_1_mean_div,
  (coalesce(CAST(molecule_type_dist_mean_div AS DOUBLE), med_49) - mean_49) / scale_49 AS molecule_type_dist_mean_div,
  (coalesce(CAST(type AS DOUBLE), med_50) - mean_50) / scale_50 AS type
FROM prep_tr CROSS JOIN p
UNION ALL
SELECT 'test' AS split, id,
  (coalesce(CAST(molecule_atom_index_0_dist_min AS DOUBLE), med_0) - mean_0) / scale_0 AS molecule_atom_index_0_dist_min,
  (coalesce(CAST(molecule_atom_index_0_dist_max AS DOUBLE), med_1) - mean_1) / scale_1 AS molecule_atom_index_0_dist_max,
  (coalesce(CAST(molecule_atom_index_1_dist_min AS DOUBLE), med_2) - mean_2) / scale_2 AS molecule_atom_index_1_dist_min,
  (coalesce(CAST(molecule_atom_index_0_dist_mean AS DOUBLE), med_3) - mean_3) / scale_3 AS molecule_atom_index_0_dist_mean,
  (coalesce(CAST(molecule_atom_index_0_dist_std AS DOUBLE), med_4) - mean_4) / scale_4 AS molecule_atom_index_0_dist_std,
  (coalesce(CAST(dist AS DOUBLE), med_5) - mean_5) / scale_5 AS dist,
  (coalesce(CAST(molecule_atom_index_1_dist_std AS DOUBLE), med_6) - mean_6) / scale_6 AS molecule_atom_index_1_dist_std,
  (coalesce(CAST(molecule_atom_index_1_dist_max AS DOUBLE), med_7) - mean_7) / scale_7 AS molecule_atom_index_1_dist_max,
  (coalesce(CAST(molecule_atom_index_1_dist_mean AS DOUBLE), med_8) - mean_8) / scale_8 AS molecule_atom_index_1_dist_mean,
  (coalesce(CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE), med_9) - mean_9) / scale_9 AS molecule_atom_index_0_dist_max_diff,
  (coalesce(CAST(molecule_atom_index_0_dist_max_div AS DOUBLE), med_10) - mean_10) / scale_10 AS molecule_atom_index_0_dist_max_div,
  (coalesce(CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE), med_11) - mean_11) / scale_11 AS molecule_atom_index_0_dist_std_diff,
  (coalesce(CAST(molecule_atom_index_0_dist_std_div AS DOUBLE), med_12) - mean_12) / scale_12 AS molecule_atom_index_0_dist_std_div,
  (coalesce(CAST(atom_0_couples_count AS DOUBLE), med_13) - mean_13) / scale_13 AS atom_0_couples_count,
  (coalesce(CAST(molecule_atom_index_0_dist_min_div AS DOUBLE), med_14) - mean_14) / scale_14 AS molecule_atom_index_0_dist_min_div,
  (coalesce(CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE), med_15) - mean_15) / scale_15 AS molecule_atom_index_1_dist_std_diff,
  (coalesce(CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE), med_16) - mean_16) / scale_16 AS molecule_atom_index_0_dist_mean_div,
  (coalesce(CAST(atom_1_couples_count AS DOUBLE), med_17) - mean_17) / scale_17 AS atom_1_couples_count,
  (coalesce(CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE), med_18) - mean_18) / scale_18 AS molecule_atom_index_0_dist_mean_diff,
  (coalesce(CAST(molecule_couples AS DOUBLE), med_19) - mean_19) / scale_19 AS molecule_couples,
  (coalesce(CAST(atom_index_1 AS DOUBLE), med_20) - mean_20) / scale_20 AS atom_index_1,
  (coalesce(CAST(molecule_dist_mean AS DOUBLE), med_21) - mean_21) / scale_21 AS molecule_dist_mean,
  (coalesce(CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE), med_22) - mean_22) / scale_22 AS molecule_atom_index_1_dist_max_diff,
  (coalesce(CAST(molecule_atom_index_0_y_1_std AS DOUBLE), med_23) - mean_23) / scale_23 AS molecule_atom_index_0_y_1_std,
  (coalesce(CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE), med_24) - mean_24) / scale_24 AS molecule_atom_index_1_dist_mean_diff,
  (coalesce(CAST(molecule_atom_index_1_dist_std_div AS DOUBLE), med_25) - mean_25) / scale_25 AS molecule_atom_index_1_dist_std_div,
  (coalesce(CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE), med_26) - mean_26) / scale_26 AS molecule_atom_index_1_dist_mean_div,
  (coalesce(CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE), med_27) - mean_27) / scale_27 AS molecule_atom_index_1_dist_min_diff,
  (coalesce(CAST(molecule_atom_index_1_dist_min_div AS DOUBLE), med_28) - mean_28) / scale_28 AS molecule_atom_index_1_dist_min_div,
  (coalesce(CAST(molecule_atom_index_1_dist_max_div AS DOUBLE), med_29) - mean_29) / scale_29 AS molecule_atom_index_1_dist_max_div,
  (coalesce(CAST(molecule_atom_index_0_z_1_std AS DOUBLE), med_30) - mean_30) / scale_30 AS molecule_atom_index_0_z_1_std,
  (coalesce(CAST(y_0 AS DOUBLE), med_31) - mean_31) / scale_31 AS y_0,
  (coalesce(CAST(molecule_type_dist_std_diff AS DOUBLE), med_32) - mean_32) / scale_32 AS molecule_type_dist_std_diff,
  (coalesce(CAST(molecule_atom_1_dist_min_diff AS DOUBLE), med_33) - mean_33) / scale_33 AS molecule_atom_1_dist_min_diff,
  (coalesce(CAST(molecule_atom_index_0_x_1_std AS DOUBLE), med_34) - mean_34) / scale_34 AS molecule_atom_index_0_x_1_std,
  (coalesce(CAST(molecule_dist_min AS DOUBLE), med_35) - mean_35) / scale_35 AS molecule_dist_min,
  (coalesce(CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE), med_36) - mean_36) / scale_36 AS molecule_atom_index_0_dist_min_diff,
  (coalesce(CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE), med_37) - mean_37) / scale_37 AS molecule_atom_index_0_y_1_mean_diff,
  (coalesce(CAST(molecule_type_dist_min AS DOUBLE), med_38) - mean_38) / scale_38 AS molecule_type_dist_min,
  (coalesce(CAST(molecule_atom_1_dist_min_div AS DOUBLE), med_39) - mean_39) / scale_39 AS molecule_atom_1_dist_min_div,
  (coalesce(CAST(atom_index_0 AS DOUBLE), med_40) - mean_40) / scale_40 AS atom_index_0,
  (coalesce(CAST(molecule_dist_max AS DOUBLE), med_41) - mean_41) / scale_41 AS molecule_dist_max,
  (coalesce(CAST(molecule_atom_1_dist_std_diff AS DOUBLE), med_42) - mean_42) / scale_42 AS molecule_atom_1_dist_std_diff,
  (coalesce(CAST(molecule_type_dist_max AS DOUBLE), med_43) - mean_43) / scale_43 AS molecule_type_dist_max,
  (coalesce(CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE), med_44) - mean_44) / scale_44 AS molecule_atom_index_0_y_1_max_diff,
  (coalesce(CAST(molecule_type_0_dist_std_diff AS DOUBLE), med_45) - mean_45) / scale_45 AS molecule_type_0_dist_std_diff,
  (coalesce(CAST(molecule_type_dist_mean_diff AS DOUBLE), med_46) - mean_46) / scale_46 AS molecule_type_dist_mean_diff,
  (coalesce(CAST(molecule_atom_1_dist_mean AS DOUBLE), med_47) - mean_47) / scale_47 AS molecule_atom_1_dist_mean,
  (coalesce(CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE), med_48) - mean_48) / scale_48 AS molecule_atom_index_0_y_1_mean_div,
  (coalesce(CAST(molecule_type_dist_mean_div AS DOUBLE), med_49) - mean_49) / scale_49 AS molecule_type_dist_mean_div,
  (coalesce(CAST(type AS DOUBLE), med_50) - mean_50) / scale_50 AS type
FROM prep_te CROSS JOIN p
