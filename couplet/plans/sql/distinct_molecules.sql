-- distinct_molecules: distinct non-null molecules per split.
SELECT 'train' AS split, count(DISTINCT molecule_name) AS molecules FROM train
UNION ALL
SELECT 'test' AS split, count(DISTINCT molecule_name) AS molecules FROM test
