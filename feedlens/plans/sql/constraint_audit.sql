-- Number of findings of each schema check.
SELECT 'row_constraints' AS check_name, (SELECT count(*) FROM row_findings)::bigint AS violations
UNION ALL SELECT 'unique_keys', (SELECT count(*) FROM key_findings)::bigint
UNION ALL SELECT 'foreign_keys', (SELECT count(*) FROM reference_findings)::bigint
UNION ALL SELECT 'record_lines', (SELECT count(*) FROM line_failures)::bigint
