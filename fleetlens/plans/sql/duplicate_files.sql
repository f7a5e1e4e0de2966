-- The files whose content an earlier file already has.
SELECT file_id,
    first_value(file_id) OVER (PARTITION BY body ORDER BY collected_at, file_id) AS kept_file_id,
    count(*) OVER (PARTITION BY body) AS copies,
    strlen(body) AS wasted_bytes
FROM collected_files WHERE body <> ''
QUALIFY file_id <> kept_file_id
