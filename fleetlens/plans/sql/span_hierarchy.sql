-- Each span that descends from a root, with that root and its depth.
WITH RECURSIVE spans AS (
    SELECT DISTINCT trace_id, span_id, parent_span_id, status IS NOT DISTINCT FROM 'ERROR' AS failed
    FROM trace_spans
), tree AS (
    SELECT trace_id, span_id, span_id AS root_span_id, 0 AS depth, false AS under_error, failed
    FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT s.trace_id, s.span_id, root_span_id, depth + 1, under_error OR tree.failed, s.failed
    FROM tree JOIN spans s ON s.trace_id = tree.trace_id AND s.parent_span_id = tree.span_id
)
SELECT * EXCLUDE (failed) FROM tree
