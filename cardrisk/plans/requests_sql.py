"""Reference SQL (DuckDB) for the request and latency jobs in ``requests``."""

# Validation of every request body: valid, errors and the coerced values.
VALIDATED_REQUESTS = r"""
validated AS (
  WITH parsed AS (
    SELECT request_id, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                            THEN CAST(body AS JSON) END AS js
    FROM score_requests
  ),
  typed AS (
    SELECT request_id, js,
      json_type(js, '$.amount') AS t_a, js ->> '$.amount' AS s_a,
      json_type(js, '$.hour') AS t_h, js ->> '$.hour' AS s_h,
      json_type(js, '$.day_of_week') AS t_d, js ->> '$.day_of_week' AS s_d,
      json_type(js, '$.merchant') AS t_m, js ->> '$.merchant' AS s_m,
      json_type(js, '$.category') AS t_c, js ->> '$.category' AS s_c
    FROM parsed
  ),
  coerced AS (
    SELECT request_id, js,
      CASE WHEN t_a IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(CAST(s_a AS DOUBLE)) THEN CAST(s_a AS DOUBLE)
           WHEN t_a = 'VARCHAR' AND regexp_full_match(s_a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(s_a AS DOUBLE) END AS amount,
      CASE WHEN (t_h IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 OR (t_h = 'VARCHAR' AND regexp_full_match(s_h, '[+-]?[0-9]+(\.0*)?')))
                AND CAST(s_h AS DOUBLE) = floor(CAST(s_h AS DOUBLE))
                AND CAST(s_h AS DOUBLE) BETWEEN -2147483648 AND 2147483647
           THEN CAST(CAST(s_h AS DOUBLE) AS INTEGER) END AS hour,
      CASE WHEN (t_d IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 OR (t_d = 'VARCHAR' AND regexp_full_match(s_d, '[+-]?[0-9]+(\.0*)?')))
                AND CAST(s_d AS DOUBLE) = floor(CAST(s_d AS DOUBLE))
                AND CAST(s_d AS DOUBLE) BETWEEN -2147483648 AND 2147483647
           THEN CAST(CAST(s_d AS DOUBLE) AS INTEGER) END AS day_of_week,
      CASE WHEN t_m = 'VARCHAR' THEN s_m END AS merchant,
      CASE WHEN t_c = 'VARCHAR' THEN s_c END AS category
    FROM typed
  ),
  checked AS (
    SELECT *, CASE WHEN js IS NULL THEN ['body']
                   ELSE list_filter([CASE WHEN amount IS NULL THEN 'amount' END,
                                     CASE WHEN hour IS NULL THEN 'hour' END,
                                     CASE WHEN day_of_week IS NULL THEN 'day_of_week' END,
                                     CASE WHEN merchant IS NULL THEN 'merchant' END,
                                     CASE WHEN category IS NULL THEN 'category' END], lambda x: x IS NOT NULL) END AS errors
    FROM coerced
  )
  SELECT request_id, len(errors) = 0 AS valid, errors,
         CASE WHEN len(errors) = 0 THEN amount END AS amount, CASE WHEN len(errors) = 0 THEN hour END AS hour,
         CASE WHEN len(errors) = 0 THEN day_of_week END AS day_of_week,
         CASE WHEN len(errors) = 0 THEN merchant END AS merchant,
         CASE WHEN len(errors) = 0 THEN category END AS category
  FROM checked
)
"""

VALIDATE_SCORE_REQUESTS = "WITH " + VALIDATED_REQUESTS + "SELECT * FROM validated"

REJECTION_REASON_COUNTS = "WITH " + VALIDATED_REQUESTS + """
SELECT field, count(*) AS rejected, (SELECT count(*) FROM validated WHERE NOT valid) AS total_rejected
FROM (SELECT unnest(errors) AS field FROM validated WHERE NOT valid) GROUP BY field"""

SCORE_REQUEST_BATCH = "WITH " + VALIDATED_REQUESTS + """
SELECT request_id, 'REQ_' || CAST(request_id AS VARCHAR) AS transaction_id, p > 0.5 AS is_fraud,
       round(p, 4) AS fraud_probability,
       CASE WHEN p < 0.3 THEN 'LOW' WHEN p < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
FROM (SELECT request_id, 1.0 / (1.0 + exp(-(-3.0 + CASE WHEN amount > 500 THEN 2.5 ELSE -0.5 END
                                  + CASE WHEN hour <= 5 THEN 2.0 ELSE 0.0 END
                                  + CASE WHEN amount >= 800 THEN 0.75 ELSE 0.0 END))) AS p
      FROM validated WHERE valid)"""

# Latency of successful predictions, one observation per request id.
OBSERVATIONS = """
obs AS (
  SELECT DISTINCT ON (request_id) request_id, latency_seconds FROM request_timings
  WHERE route = '/predict' AND status_code = 200 AND latency_seconds IS NOT NULL
)
"""

LATENCY_HISTOGRAM = "WITH " + OBSERVATIONS + """,
bounds AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                          'Infinity'::DOUBLE]) AS le)
SELECT le, (SELECT count(*) FROM obs WHERE latency_seconds <= le) AS cumulative_count,
       (SELECT count(*) FROM obs) AS "count", (SELECT coalesce(sum(latency_seconds), 0) FROM obs) AS "sum"
FROM bounds"""

SERVING_LOG_AUDIT = "WITH " + VALIDATED_REQUESTS + """,
outcomes AS (
  SELECT r.request_id, CAST(r.received_at AS DATE) AS day,
         CASE WHEN NOT v.valid THEN 'rejected'
              WHEN -3.0 + CASE WHEN v.amount > 500 THEN 2.5 ELSE -0.5 END + CASE WHEN v.hour <= 5 THEN 2.0 ELSE 0.0 END
                   + CASE WHEN v.amount >= 800 THEN 0.75 ELSE 0.0 END > 0 THEN 'fraud' ELSE 'legit' END AS outcome
  FROM score_requests r JOIN validated v USING (request_id)
),
log AS (SELECT DISTINCT request_id, status_code, latency_seconds FROM request_timings WHERE route = '/predict')
SELECT day, outcome, count(*) AS requests, count(*) FILTER (WHERE status_code IS NULL) AS unlogged,
       count(*) FILTER (WHERE status_code = 500) AS server_errors,
       count(*) FILTER (WHERE status_code <> 500
                        AND status_code <> CASE WHEN outcome = 'rejected' THEN 422 ELSE 200 END) AS status_conflicts,
       count(latency_seconds) FILTER (WHERE status_code = 200) AS timed,
       avg(latency_seconds) FILTER (WHERE status_code = 200) AS mean_latency,
       max(latency_seconds) FILTER (WHERE status_code = 200) AS max_latency
FROM outcomes LEFT JOIN log USING (request_id) GROUP BY 1, 2"""

#: Query name -> reference SQL, for the jobs of ``requests``.
QUERIES = {
    "serving_log_audit": SERVING_LOG_AUDIT,
    "validate_score_requests": VALIDATE_SCORE_REQUESTS,
    "rejection_reason_counts": REJECTION_REASON_COUNTS,
    "score_request_batch": SCORE_REQUEST_BATCH,
    "latency_histogram": LATENCY_HISTOGRAM,
}
