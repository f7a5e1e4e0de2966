-- One row per trace.
WITH spans AS (
    SELECT DISTINCT *, greatest(start_ts, end_ts) AS ended FROM trace_spans
), roots AS (
    FROM spans WHERE parent_span_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_ts, span_id) = 1
)
SELECT s.trace_id, count(*) AS span_count, count(DISTINCT s.service) AS services,
    epoch_us(max(s.ended)) - epoch_us(min(s.start_ts)) AS duration_us,
    count(*) FILTER (s.status = 'ERROR') > 0 AS has_error,
    root.span_id AS root_span_id, root.service AS root_service,
    first(s.span_id ORDER BY s.ended - s.start_ts DESC, s.span_id)
        FILTER (s.parent_span_id = root.span_id) AS slowest_child_id,
    count(s.parent_span_id) FILTER (parent.span_id IS NULL) AS orphan_spans
FROM spans s
LEFT JOIN roots root ON root.trace_id = s.trace_id
LEFT JOIN spans parent ON parent.trace_id = s.trace_id AND parent.span_id = s.parent_span_id
GROUP BY s.trace_id, root.span_id, root.service
