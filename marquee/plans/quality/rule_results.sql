-- Result rows from the relation tallies: source_table, year, row_count, and one column of
-- violations per rule, named by the rule's text and null where the rule does not apply.
SELECT
    source_table, year, rule,
    CASE split_part(rule, ' ', 1)
        WHEN 'IsComplete' THEN 'Completude'
        WHEN 'ColumnValues' THEN 'Validade'
        WHEN 'RowCount' THEN 'Integridade'
        ELSE 'Unicidade'
    END AS category,
    if(violations = 0, 'Passed', 'Failed') AS outcome,
    row_count,
    violations::BIGINT AS violations,
    if(violations = 0, NULL, violations || ' of ' || row_count || ' rows break the rule')
        AS failure_reason
FROM (
    UNPIVOT (SELECT *, 0 AS 'RowCount > 0' FROM tallies WHERE row_count > 0)
    ON COLUMNS(* EXCLUDE (source_table, year, row_count)) INTO NAME rule VALUE violations
)
