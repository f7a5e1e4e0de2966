-- Table counts and sizes per database, per server and for the fleet.
WITH totals AS (
    SELECT place.scope, place.server, place.db,
        count(*) AS table_count,
        count(*) FILTER (data_bytes IS NULL OR index_bytes IS NULL) AS unsized_tables,
        coalesce(sum(row_estimate), 0)::BIGINT AS row_estimate,
        coalesce(sum(data_bytes), 0)::BIGINT AS data_bytes,
        coalesce(sum(index_bytes), 0)::BIGINT AS index_bytes
    FROM table_catalog t,
        (VALUES ('db', t.server, t.db), ('server', t.server, ''), ('fleet', '', ''))
            place(scope, server, db)
    GROUP BY ALL
    UNION ALL
    SELECT 'fleet', '', '', 0, 0, 0, 0, 0 WHERE NOT EXISTS (FROM table_catalog)
)
SELECT *,
    (data_bytes + index_bytes) / nullif(sum(data_bytes + index_bytes) OVER (PARTITION BY scope), 0)
        AS fleet_share
FROM totals
