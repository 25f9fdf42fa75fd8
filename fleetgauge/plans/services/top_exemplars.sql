WITH traces AS (
    SELECT service_name, name, e.trace_id, e.span_id, e.value, e.time_unix_nano
    FROM (
        SELECT service_name, name, unnest(list_concat(
            gauge.exemplars, sum.exemplars, histogram.exemplars, exponential_histogram.exemplars
        )) AS e
        FROM otel_metrics
    )
    WHERE e.trace_id <> '' AND isfinite(e.value)
    QUALIFY row_number() OVER (
        PARTITION BY service_name, name, e.trace_id
        ORDER BY e.value DESC, e.time_unix_nano DESC, e.span_id DESC
    ) = 1
)
SELECT
    service_name,
    name,
    row_number() OVER (PARTITION BY service_name, name ORDER BY value DESC, trace_id)::INT
        AS position,
    trace_id,
    span_id,
    value,
    time_unix_nano
FROM traces
QUALIFY position <= 5
