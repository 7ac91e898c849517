-- fill_with_max: largest finite train value of each model input, and whether it has gaps.
WITH feats AS (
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
vocab AS (
  SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS code
  FROM (SELECT type FROM train WHERE type IS NOT NULL UNION SELECT type FROM test WHERE type IS NOT NULL)
),
coded AS (
  SELECT f.* REPLACE (v.code AS type) FROM feats f LEFT JOIN vocab v ON v.type = f.type
),
fills AS (
  SELECT
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min AS DOUBLE) END) AS m_0,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min AS DOUBLE) END IS NULL) AS h_0,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max AS DOUBLE) END) AS m_1,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max AS DOUBLE) END IS NULL) AS h_1,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min AS DOUBLE) END) AS m_2,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min AS DOUBLE) END IS NULL) AS h_2,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean AS DOUBLE) END) AS m_3,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean AS DOUBLE) END IS NULL) AS h_3,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std AS DOUBLE) END) AS m_4,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std AS DOUBLE) END IS NULL) AS h_4,
    max(CASE WHEN isfinite(CAST(dist AS DOUBLE)) THEN CAST(dist AS DOUBLE) END) AS m_5,
    bool_or(CASE WHEN isfinite(CAST(dist AS DOUBLE)) THEN CAST(dist AS DOUBLE) END IS NULL) AS h_5,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std AS DOUBLE) END) AS m_6,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std AS DOUBLE) END IS NULL) AS h_6,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max AS DOUBLE) END) AS m_7,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max AS DOUBLE) END IS NULL) AS h_7,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean AS DOUBLE) END) AS m_8,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean AS DOUBLE) END IS NULL) AS h_8,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE) END) AS m_9,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max_diff AS DOUBLE) END IS NULL) AS h_9,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max_div AS DOUBLE) END) AS m_10,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_max_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_max_div AS DOUBLE) END IS NULL) AS h_10,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE) END) AS m_11,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std_diff AS DOUBLE) END IS NULL) AS h_11,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std_div AS DOUBLE) END) AS m_12,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_std_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_std_div AS DOUBLE) END IS NULL) AS h_12,
    max(CASE WHEN isfinite(CAST(atom_0_couples_count AS DOUBLE)) THEN CAST(atom_0_couples_count AS DOUBLE) END) AS m_13,
    bool_or(CASE WHEN isfinite(CAST(atom_0_couples_count AS DOUBLE)) THEN CAST(atom_0_couples_count AS DOUBLE) END IS NULL) AS h_13,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min_div AS DOUBLE) END) AS m_14,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min_div AS DOUBLE) END IS NULL) AS h_14,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE) END) AS m_15,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std_diff AS DOUBLE) END IS NULL) AS h_15,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE) END) AS m_16,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean_div AS DOUBLE) END IS NULL) AS h_16,
    max(CASE WHEN isfinite(CAST(atom_1_couples_count AS DOUBLE)) THEN CAST(atom_1_couples_count AS DOUBLE) END) AS m_17,
    bool_or(CASE WHEN isfinite(CAST(atom_1_couples_count AS DOUBLE)) THEN CAST(atom_1_couples_count AS DOUBLE) END IS NULL) AS h_17,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE) END) AS m_18,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_mean_diff AS DOUBLE) END IS NULL) AS h_18,
    max(CASE WHEN isfinite(CAST(molecule_couples AS DOUBLE)) THEN CAST(molecule_couples AS DOUBLE) END) AS m_19,
    bool_or(CASE WHEN isfinite(CAST(molecule_couples AS DOUBLE)) THEN CAST(molecule_couples AS DOUBLE) END IS NULL) AS h_19,
    max(CASE WHEN isfinite(CAST(atom_index_1 AS DOUBLE)) THEN CAST(atom_index_1 AS DOUBLE) END) AS m_20,
    bool_or(CASE WHEN isfinite(CAST(atom_index_1 AS DOUBLE)) THEN CAST(atom_index_1 AS DOUBLE) END IS NULL) AS h_20,
    max(CASE WHEN isfinite(CAST(molecule_dist_mean AS DOUBLE)) THEN CAST(molecule_dist_mean AS DOUBLE) END) AS m_21,
    bool_or(CASE WHEN isfinite(CAST(molecule_dist_mean AS DOUBLE)) THEN CAST(molecule_dist_mean AS DOUBLE) END IS NULL) AS h_21,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE) END) AS m_22,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max_diff AS DOUBLE) END IS NULL) AS h_22,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_std AS DOUBLE) END) AS m_23,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_std AS DOUBLE) END IS NULL) AS h_23,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE) END) AS m_24,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean_diff AS DOUBLE) END IS NULL) AS h_24,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std_div AS DOUBLE) END) AS m_25,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_std_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_std_div AS DOUBLE) END IS NULL) AS h_25,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE) END) AS m_26,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_mean_div AS DOUBLE) END IS NULL) AS h_26,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE) END) AS m_27,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min_diff AS DOUBLE) END IS NULL) AS h_27,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min_div AS DOUBLE) END) AS m_28,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_min_div AS DOUBLE) END IS NULL) AS h_28,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max_div AS DOUBLE) END) AS m_29,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_1_dist_max_div AS DOUBLE)) THEN CAST(molecule_atom_index_1_dist_max_div AS DOUBLE) END IS NULL) AS h_29,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_z_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_z_1_std AS DOUBLE) END) AS m_30,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_z_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_z_1_std AS DOUBLE) END IS NULL) AS h_30,
    max(CASE WHEN isfinite(CAST(y_0 AS DOUBLE)) THEN CAST(y_0 AS DOUBLE) END) AS m_31,
    bool_or(CASE WHEN isfinite(CAST(y_0 AS DOUBLE)) THEN CAST(y_0 AS DOUBLE) END IS NULL) AS h_31,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_std_diff AS DOUBLE)) THEN CAST(molecule_type_dist_std_diff AS DOUBLE) END) AS m_32,
    bool_or(CASE WHEN isfinite(CAST(molecule_type_dist_std_diff AS DOUBLE)) THEN CAST(molecule_type_dist_std_diff AS DOUBLE) END IS NULL) AS h_32,
    max(CASE WHEN isfinite(CAST(molecule_atom_1_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_1_dist_min_diff AS DOUBLE) END) AS m_33,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_1_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_1_dist_min_diff AS DOUBLE) END IS NULL) AS h_33,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_x_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_x_1_std AS DOUBLE) END) AS m_34,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_x_1_std AS DOUBLE)) THEN CAST(molecule_atom_index_0_x_1_std AS DOUBLE) END IS NULL) AS h_34,
    max(CASE WHEN isfinite(CAST(molecule_dist_min AS DOUBLE)) THEN CAST(molecule_dist_min AS DOUBLE) END) AS m_35,
    bool_or(CASE WHEN isfinite(CAST(molecule_dist_min AS DOUBLE)) THEN CAST(molecule_dist_min AS DOUBLE) END IS NULL) AS h_35,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE) END) AS m_36,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_dist_min_diff AS DOUBLE) END IS NULL) AS h_36,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE) END) AS m_37,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_mean_diff AS DOUBLE) END IS NULL) AS h_37,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_min AS DOUBLE)) THEN CAST(molecule_type_dist_min AS DOUBLE) END) AS m_38,
    bool_or(CASE WHEN isfinite(CAST(molecule_type_dist_min AS DOUBLE)) THEN CAST(molecule_type_dist_min AS DOUBLE) END IS NULL) AS h_38,
    max(CASE WHEN isfinite(CAST(molecule_atom_1_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_1_dist_min_div AS DOUBLE) END) AS m_39,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_1_dist_min_div AS DOUBLE)) THEN CAST(molecule_atom_1_dist_min_div AS DOUBLE) END IS NULL) AS h_39,
    max(CASE WHEN isfinite(CAST(atom_index_0 AS DOUBLE)) THEN CAST(atom_index_0 AS DOUBLE) END) AS m_40,
    bool_or(CASE WHEN isfinite(CAST(atom_index_0 AS DOUBLE)) THEN CAST(atom_index_0 AS DOUBLE) END IS NULL) AS h_40,
    max(CASE WHEN isfinite(CAST(molecule_dist_max AS DOUBLE)) THEN CAST(molecule_dist_max AS DOUBLE) END) AS m_41,
    bool_or(CASE WHEN isfinite(CAST(molecule_dist_max AS DOUBLE)) THEN CAST(molecule_dist_max AS DOUBLE) END IS NULL) AS h_41,
    max(CASE WHEN isfinite(CAST(molecule_atom_1_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_1_dist_std_diff AS DOUBLE) END) AS m_42,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_1_dist_std_diff AS DOUBLE)) THEN CAST(molecule_atom_1_dist_std_diff AS DOUBLE) END IS NULL) AS h_42,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_max AS DOUBLE)) THEN CAST(molecule_type_dist_max AS DOUBLE) END) AS m_43,
    bool_or(CASE WHEN isfinite(CAST(molecule_type_dist_max AS DOUBLE)) THEN CAST(molecule_type_dist_max AS DOUBLE) END IS NULL) AS h_43,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE) END) AS m_44,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_max_diff AS DOUBLE) END IS NULL) AS h_44,
    max(CASE WHEN isfinite(CAST(molecule_type_0_dist_std_diff AS DOUBLE)) THEN CAST(molecule_type_0_dist_std_diff AS DOUBLE) END) AS m_45,
    bool_or(CASE WHEN isfinite(CAST(molecule_type_0_dist_std_diff AS DOUBLE)) THEN CAST(molecule_type_0_dist_std_diff AS DOUBLE) END IS NULL) AS h_45,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_type_dist_mean_diff AS DOUBLE) END) AS m_46,
    bool_or(CASE WHEN isfinite(CAST(molecule_type_dist_mean_diff AS DOUBLE)) THEN CAST(molecule_type_dist_mean_diff AS DOUBLE) END IS NULL) AS h_46,
    max(CASE WHEN isfinite(CAST(molecule_atom_1_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_1_dist_mean AS DOUBLE) END) AS m_47,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_1_dist_mean AS DOUBLE)) THEN CAST(molecule_atom_1_dist_mean AS DOUBLE) END IS NULL) AS h_47,
    max(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE) END) AS m_48,
    bool_or(CASE WHEN isfinite(CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE)) THEN CAST(molecule_atom_index_0_y_1_mean_div AS DOUBLE) END IS NULL) AS h_48,
    max(CASE WHEN isfinite(CAST(molecule_type_dist_mean_div AS DOUBLE)) THEN CAST(molecule_type_dist_mean_div AS DOUBLE) END) AS m_49,
    bool_or(CASE WHEN isfinite(CAST(molecule_type_dist_mean_div AS DOUBLE)) THEN CAST(molecule_type_dist_mean_div AS DOUBLE) END IS NULL) AS h_49,
    max(CASE WHEN isfinite(CAST(type AS DOUBLE)) THEN CAST(type AS DOUBLE) END) AS m_50,
    bool_or(CASE WHEN isfinite(CAST(type AS DOUBLE)) THEN CAST(type AS DOUBLE) END IS NULL) AS h_50
  FROM coded
)
SELECT 'molecule_atom_index_0_dist_min' AS column_name, m_0 AS fill_value, h_0 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_max' AS column_name, m_1 AS fill_value, h_1 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_min' AS column_name, m_2 AS fill_value, h_2 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_mean' AS column_name, m_3 AS fill_value, h_3 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_std' AS column_name, m_4 AS fill_value, h_4 AS has_missing FROM fills
UNION ALL
SELECT 'dist' AS column_name, m_5 AS fill_value, h_5 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_std' AS column_name, m_6 AS fill_value, h_6 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_max' AS column_name, m_7 AS fill_value, h_7 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_mean' AS column_name, m_8 AS fill_value, h_8 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_max_diff' AS column_name, m_9 AS fill_value, h_9 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_max_div' AS column_name, m_10 AS fill_value, h_10 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_std_diff' AS column_name, m_11 AS fill_value, h_11 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_std_div' AS column_name, m_12 AS fill_value, h_12 AS has_missing FROM fills
UNION ALL
SELECT 'atom_0_couples_count' AS column_name, m_13 AS fill_value, h_13 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_min_div' AS column_name, m_14 AS fill_value, h_14 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_std_diff' AS column_name, m_15 AS fill_value, h_15 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_mean_div' AS column_name, m_16 AS fill_value, h_16 AS has_missing FROM fills
UNION ALL
SELECT 'atom_1_couples_count' AS column_name, m_17 AS fill_value, h_17 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_mean_diff' AS column_name, m_18 AS fill_value, h_18 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_couples' AS column_name, m_19 AS fill_value, h_19 AS has_missing FROM fills
UNION ALL
SELECT 'atom_index_1' AS column_name, m_20 AS fill_value, h_20 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_dist_mean' AS column_name, m_21 AS fill_value, h_21 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_max_diff' AS column_name, m_22 AS fill_value, h_22 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_y_1_std' AS column_name, m_23 AS fill_value, h_23 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_mean_diff' AS column_name, m_24 AS fill_value, h_24 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_std_div' AS column_name, m_25 AS fill_value, h_25 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_mean_div' AS column_name, m_26 AS fill_value, h_26 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_min_diff' AS column_name, m_27 AS fill_value, h_27 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_min_div' AS column_name, m_28 AS fill_value, h_28 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_1_dist_max_div' AS column_name, m_29 AS fill_value, h_29 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_z_1_std' AS column_name, m_30 AS fill_value, h_30 AS has_missing FROM fills
UNION ALL
SELECT 'y_0' AS column_name, m_31 AS fill_value, h_31 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_type_dist_std_diff' AS column_name, m_32 AS fill_value, h_32 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_1_dist_min_diff' AS column_name, m_33 AS fill_value, h_33 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_x_1_std' AS column_name, m_34 AS fill_value, h_34 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_dist_min' AS column_name, m_35 AS fill_value, h_35 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_dist_min_diff' AS column_name, m_36 AS fill_value, h_36 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_y_1_mean_diff' AS column_name, m_37 AS fill_value, h_37 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_type_dist_min' AS column_name, m_38 AS fill_value, h_38 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_1_dist_min_div' AS column_name, m_39 AS fill_value, h_39 AS has_missing FROM fills
UNION ALL
SELECT 'atom_index_0' AS column_name, m_40 AS fill_value, h_40 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_dist_max' AS column_name, m_41 AS fill_value, h_41 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_1_dist_std_diff' AS column_name, m_42 AS fill_value, h_42 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_type_dist_max' AS column_name, m_43 AS fill_value, h_43 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_y_1_max_diff' AS column_name, m_44 AS fill_value, h_44 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_type_0_dist_std_diff' AS column_name, m_45 AS fill_value, h_45 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_type_dist_mean_diff' AS column_name, m_46 AS fill_value, h_46 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_1_dist_mean' AS column_name, m_47 AS fill_value, h_47 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_atom_index_0_y_1_mean_div' AS column_name, m_48 AS fill_value, h_48 AS has_missing FROM fills
UNION ALL
SELECT 'molecule_type_dist_mean_div' AS column_name, m_49 AS fill_value, h_49 AS has_missing FROM fills
UNION ALL
SELECT 'type' AS column_name, m_50 AS fill_value, h_50 AS has_missing FROM fills
