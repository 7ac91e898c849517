-- target_histogram: equal-width histogram of the train target, 1000 bins.
WITH v AS (SELECT scalar_coupling_constant AS x FROM train
           WHERE scalar_coupling_constant IS NOT NULL AND NOT isnan(scalar_coupling_constant)),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 1000.0 AS w FROM v),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE CAST(greatest(0, least(999, floor((v.x - b.lo) / b.w)
                - CASE WHEN v.x < b.lo + floor((v.x - b.lo) / b.w) * b.w THEN 1 ELSE 0 END
                + CASE WHEN v.x >= b.lo + (floor((v.x - b.lo) / b.w) + 1) * b.w THEN 1 ELSE 0 END)) AS INTEGER) END AS bin
  FROM v, b
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1000))
SELECT g.bin, b.lo + g.bin * b.w AS lower, b.lo + (g.bin + 1) * b.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin
WHERE b.lo IS NOT NULL
