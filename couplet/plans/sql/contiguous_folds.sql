-- contiguous_folds: three contiguous folds of distinct train ids with a target.
WITH ids AS (SELECT DISTINCT id FROM train WHERE scalar_coupling_constant IS NOT NULL)
SELECT id, CAST(ntile(3) OVER (ORDER BY id) - 1 AS INTEGER) AS fold FROM ids
