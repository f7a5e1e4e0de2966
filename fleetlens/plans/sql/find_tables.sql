-- The tables that pass any of the size, age, engine and name tests.
SELECT server, db, tbl,
    data_bytes + index_bytes AS total_bytes,
    concat_ws(',',
        if(total_bytes >= 1073741824, 'large', NULL),
        if(row_estimate = 0, 'empty', NULL),
        if(total_bytes IS NULL, 'unsized', NULL),
        if(updated_at + INTERVAL 90 DAY <= TIMESTAMP '2025-04-05', 'stale', NULL),
        if(engine = 'MyISAM', 'myisam', NULL),
        if(tbl GLOB '*_[0-9][0-9][0-9][0-9]', 'dated', NULL)
    ) AS matched_tests,
    matched_tests LIKE '%large%stale%' AS archive_candidate
FROM table_catalog WHERE matched_tests <> ''
