WITH atoms AS (
    SELECT molecule_name, atom_index, any_value(atom) AS atom, any_value(x) AS x, any_value(y) AS y,
           any_value(z) AS z
    FROM structures GROUP BY ALL
), pairs AS (
    SELECT a.molecule_name, a.atom_index, b.atom_index AS neighbour_index, a.atom, b.atom AS neighbour_atom,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) AS dist
    FROM atoms a JOIN atoms b ON a.molecule_name = b.molecule_name AND a.atom_index < b.atom_index
)
SELECT * FROM pairs WHERE dist <= 3
