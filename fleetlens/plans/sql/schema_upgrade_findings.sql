-- The definitions that put an upgrade at risk.
SELECT server, db, tbl, '' AS col, 'three_byte_utf8' AS rule_name, row_estimate
FROM table_catalog
WHERE lower(tbl_collation) ^@ 'utf8_' OR lower(tbl_collation) ^@ 'utf8mb3_'
UNION
SELECT server, db, tbl, c.col, rule_name, row_estimate
FROM table_catalog, unnest(column_defs) defs(c), unnest([
    if(c.col_type ILIKE '%zerofill%', 'zerofill', NULL),
    if(c.col_default = '0000-00-00', 'zero_date', NULL),
    if(c.extra ILIKE '%on update%', 'on_update', NULL),
    if(c.col_type ILIKE 'enum%', 'enum', NULL),
    if(lower(c.col) IN ('rank', 'groups', 'rows', 'lag', 'lead', 'dense_rank', 'cume_dist',
        'first_value', 'last_value', 'nth_value', 'ntile', 'over', 'window', 'system', 'array',
        'failed_login_attempts', 'master_compression_algorithms', 'lateral', 'of', 'recursive'),
        'reserved_word', NULL)
]) rules(rule_name)
WHERE c.col IS NOT NULL AND rule_name IS NOT NULL
