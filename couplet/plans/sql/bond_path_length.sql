-- Stated for paths of up to thirty bonds, more than any pair of the small tables needs.
WITH RECURSIVE atoms AS (
    SELECT molecule_name AS m, atom_index AS i, any_value(atom) AS e, any_value(x) AS x, any_value(y) AS y,
           any_value(z) AS z
    FROM structures GROUP BY ALL
), links AS (
    SELECT a.m, a.i AS a, b.i AS b
    FROM atoms a JOIN atoms b ON a.m = b.m AND a.i <> b.i
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2)
          <= CASE (a.e = 'H')::INT + (b.e = 'H')::INT WHEN 1 THEN 1.3 WHEN 0 THEN 1.7 END
), pairs AS (
    SELECT DISTINCT 'train' AS split, id, molecule_name AS m, atom_index_0 AS a, atom_index_1 AS b, type FROM train
    UNION ALL
    SELECT DISTINCT 'test', id, molecule_name, atom_index_0, atom_index_1, type FROM test
), reached AS (
    SELECT DISTINCT p.m, p.a AS root, p.a AS node, 0 AS steps
    FROM pairs p JOIN atoms s ON p.m = s.m AND p.a = s.i
    UNION
    SELECT r.m, r.root, l.b, r.steps + 1
    FROM reached r JOIN links l ON r.m = l.m AND r.node = l.a
    WHERE r.steps < 30
), nearest AS (
    SELECT m, root, node, min(steps) AS steps FROM reached GROUP BY ALL
)
SELECT p.split, p.id, TRY_CAST(CASE WHEN p.type[1] BETWEEN '0' AND '9' THEN p.type[1] END AS INT) AS type_bonds,
       n.steps AS bonds
FROM pairs p LEFT JOIN nearest n ON p.m = n.m AND p.a = n.root AND p.b = n.node
