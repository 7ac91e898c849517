-- type_vocabulary: code of each distinct type of train and test, in byte order.
WITH types AS (
  SELECT type FROM train WHERE type IS NOT NULL
  UNION SELECT type FROM test WHERE type IS NOT NULL
)
SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS code FROM types
