-- validate_inputs: violation counts of ten key and reference checks.
WITH
t AS (SELECT DISTINCT * FROM train),
pairs AS (
  SELECT DISTINCT id, molecule_name, atom_index_0, atom_index_1 FROM train
  UNION ALL
  SELECT DISTINCT id, molecule_name, atom_index_0, atom_index_1 FROM test
),
atoms AS (SELECT DISTINCT molecule_name, atom_index FROM structures),
checks AS (
  SELECT 'train_repeated_rows' AS check_name,
         (SELECT count(*) FROM train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM train)) AS violations
  UNION ALL SELECT 'test_repeated_rows',
         (SELECT count(*) FROM test) - (SELECT count(*) FROM (SELECT DISTINCT * FROM test))
  UNION ALL SELECT 'structures_repeated_keys',
         (SELECT count(*) FROM structures) - (SELECT count(*) FROM atoms)
  UNION ALL SELECT 'contributions_repeated_keys',
         (SELECT count(*) FROM scalar_coupling_contributions)
         - (SELECT count(*) FROM (SELECT DISTINCT molecule_name, atom_index_0, atom_index_1, type
                                  FROM scalar_coupling_contributions))
  UNION ALL SELECT 'train_null_target',
         (SELECT count(*) FROM t WHERE scalar_coupling_constant IS NULL)
  UNION ALL SELECT 'train_missing_contributions',
         (SELECT count(*) FROM t WHERE NOT EXISTS (
            SELECT 1 FROM scalar_coupling_contributions c
            WHERE c.molecule_name = t.molecule_name AND c.atom_index_0 = t.atom_index_0
              AND c.atom_index_1 = t.atom_index_1 AND c.type = t.type))
  UNION ALL SELECT 'pairs_missing_atom',
         (SELECT count(DISTINCT id) FROM pairs p WHERE
            NOT EXISTS (SELECT 1 FROM atoms a WHERE a.molecule_name = p.molecule_name
                        AND a.atom_index = p.atom_index_0)
            OR NOT EXISTS (SELECT 1 FROM atoms a WHERE a.molecule_name = p.molecule_name
                           AND a.atom_index = p.atom_index_1))
  UNION ALL SELECT 'molecules_in_both_splits',
         (SELECT count(*) FROM (SELECT DISTINCT molecule_name FROM train
                                INTERSECT SELECT DISTINCT molecule_name FROM test))
  UNION ALL SELECT 'template_ids_not_in_test',
         (SELECT count(*) FROM (SELECT DISTINCT id FROM sample_submission
                                EXCEPT SELECT DISTINCT id FROM test))
  UNION ALL SELECT 'test_ids_not_in_template',
         (SELECT count(*) FROM (SELECT DISTINCT id FROM test
                                EXCEPT SELECT DISTINCT id FROM sample_submission))
)
SELECT check_name, CAST(violations AS BIGINT) AS violations FROM checks
