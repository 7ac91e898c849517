-- component_histograms: equal-width histograms of fc, sd, pso and dso, 500 bins.
WITH lt AS (
  SELECT c.fc, c.sd, c.pso, c.dso FROM train t
  LEFT JOIN scalar_coupling_contributions c
    ON c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
   AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type
  LEFT JOIN structures s0 ON s0.molecule_name = t.molecule_name AND s0.atom_index = t.atom_index_0
  LEFT JOIN structures s1 ON s1.molecule_name = t.molecule_name AND s1.atom_index = t.atom_index_1
),
v AS (
  SELECT 'fc' AS component, fc AS x FROM lt UNION ALL SELECT 'sd', sd FROM lt
  UNION ALL SELECT 'pso', pso FROM lt UNION ALL SELECT 'dso', dso FROM lt
),
vv AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
b AS (SELECT component, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 500.0 AS w
      FROM vv GROUP BY component),
binned AS (
  SELECT vv.component, CASE WHEN b.hi = b.lo THEN 0
              ELSE CAST(greatest(0, least(499, floor((vv.x - b.lo) / b.w)
                - CASE WHEN vv.x < b.lo + floor((vv.x - b.lo) / b.w) * b.w THEN 1 ELSE 0 END
                + CASE WHEN vv.x >= b.lo + (floor((vv.x - b.lo) / b.w) + 1) * b.w THEN 1 ELSE 0 END)) AS INTEGER) END AS bin
  FROM vv JOIN b USING (component)
),
counts AS (SELECT component, bin, count(*) AS n FROM binned GROUP BY component, bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(500))
SELECT b.component, g.bin, b.lo + g.bin * b.w AS lower, b.lo + (g.bin + 1) * b.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN grid g LEFT JOIN counts c ON c.component = b.component AND c.bin = g.bin
