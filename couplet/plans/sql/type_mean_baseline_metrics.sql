-- type_mean_baseline_metrics: errors of predicting each target by its type's mean.
WITH rows AS (SELECT DISTINCT id, type, scalar_coupling_constant AS y FROM train
              WHERE scalar_coupling_constant IS NOT NULL),
means AS (SELECT type, avg(y) AS m FROM rows GROUP BY type),
scored AS (SELECT r.type, r.y, m.m FROM rows r JOIN means m USING (type))
SELECT type, count(*) AS rows, avg(y) AS mean_target,
       sqrt(avg((y - m) * (y - m))) AS rmse, avg(abs(y - m)) AS mae
FROM scored GROUP BY type
UNION ALL
SELECT 'ALL', count(*), avg(y), sqrt(avg((y - m) * (y - m))), avg(abs(y - m)) FROM scored
