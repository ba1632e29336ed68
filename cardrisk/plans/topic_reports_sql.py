"""Reference SQL (DuckDB) for the topic jobs in ``topic_reports``.

Each constant states, independently of Spark, what one job returns; the
tables are DuckDB views named after the Parquet tables. The decoding rules
are written out once (``DECODED_RECORDS``) and the report queries build on it.
"""

# One row per (partition, offset) with the nine decoded fields and the corrupt mark.
DECODED_RECORDS = r"""
records AS (
  WITH raw AS (
    SELECT "partition", "offset", "timestamp" AS broker_timestamp, value,
           CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt
    FROM txn_topic
  ),
  one AS (
    SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
  ),
  parsed AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                        AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS js
    FROM one
  ),
  typed AS (
    SELECT *,
      json_type(js, '$.transaction_id') AS t_tid, json_type(js, '$.customer_id') AS t_cid,
      json_type(js, '$.amount') AS t_amount, json_type(js, '$.merchant') AS t_merchant,
      json_type(js, '$.category') AS t_category, json_type(js, '$.hour') AS t_hour,
      json_type(js, '$.day_of_week') AS t_dow, json_type(js, '$.is_fraud') AS t_fraud,
      json_type(js, '$.timestamp') AS t_ts
    FROM parsed
  ),
  fields AS (
    SELECT "partition", "offset", broker_timestamp, value, txt, js,
      CASE WHEN t_tid = 'VARCHAR' THEN js ->> '$.transaction_id'
           WHEN t_tid NOT IN ('NULL') THEN CAST(js -> '$.transaction_id' AS VARCHAR) END AS transaction_id,
      CASE WHEN t_cid = 'VARCHAR' THEN js ->> '$.customer_id'
           WHEN t_cid NOT IN ('NULL') THEN CAST(js -> '$.customer_id' AS VARCHAR) END AS customer_id,
      CASE WHEN t_amount IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(js ->> '$.amount' AS DOUBLE)
           WHEN t_amount = 'VARCHAR' AND (js ->> '$.amount') IN ('NaN', 'Infinity', '-Infinity')
             THEN CAST(js ->> '$.amount' AS DOUBLE) END AS amount,
      CASE WHEN t_merchant = 'VARCHAR' THEN js ->> '$.merchant'
           WHEN t_merchant NOT IN ('NULL') THEN CAST(js -> '$.merchant' AS VARCHAR) END AS merchant,
      CASE WHEN t_category = 'VARCHAR' THEN js ->> '$.category'
           WHEN t_category NOT IN ('NULL') THEN CAST(js -> '$.category' AS VARCHAR) END AS category,
      CASE WHEN t_hour IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js ->> '$.hour' AS INTEGER) END AS hour,
      CASE WHEN t_dow IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js ->> '$.day_of_week' AS INTEGER) END AS day_of_week,
      CASE WHEN t_fraud IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js ->> '$.is_fraud' AS INTEGER) END AS is_fraud,
      CASE WHEN t_ts = 'VARCHAR' THEN js ->> '$.timestamp'
           WHEN t_ts NOT IN ('NULL') THEN CAST(js -> '$.timestamp' AS VARCHAR) END AS "timestamp",
      (t_amount IS NOT NULL AND t_amount <> 'NULL' AND NOT (t_amount IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          OR (t_amount = 'VARCHAR' AND (js ->> '$.amount') IN ('NaN', 'Infinity', '-Infinity'))))
      OR (t_hour IS NOT NULL AND t_hour <> 'NULL'
          AND (t_hour NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(js ->> '$.hour' AS INTEGER) IS NULL))
      OR (t_dow IS NOT NULL AND t_dow <> 'NULL'
          AND (t_dow NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(js ->> '$.day_of_week' AS INTEGER) IS NULL))
      OR (t_fraud IS NOT NULL AND t_fraud <> 'NULL'
          AND (t_fraud NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(js ->> '$.is_fraud' AS INTEGER) IS NULL))
        AS field_error
    FROM typed
  )
  SELECT "partition", "offset", broker_timestamp, value, txt,
         transaction_id, customer_id, amount, merchant, category, hour, day_of_week, is_fraud, "timestamp",
         value IS NOT NULL AND (js IS NULL OR coalesce(field_error, false)) AS corrupt,
         value IS NULL AS null_value
  FROM fields
)
"""

# Scorable records with the stand-in scorer's prediction; label is the decoded is_fraud.
SCORED_RECORDS = DECODED_RECORDS + r""",
scored AS (
  WITH s AS (
    SELECT *, is_fraud AS label,
      1.0 / (1.0 + exp(-(-3.0 + CASE WHEN amount > 500 THEN 2.5 ELSE -0.5 END
                         + CASE WHEN hour <= 5 THEN 2.0 ELSE 0.0 END
                         + CASE WHEN amount >= 800 THEN 0.75 ELSE 0.0 END))) AS p
    FROM records
    WHERE amount IS NOT NULL AND isfinite(amount) AND hour IS NOT NULL AND day_of_week IS NOT NULL
      AND merchant IS NOT NULL AND category IS NOT NULL
  )
  SELECT *, p > 0.5 AS predicted, round(p, 4) AS fraud_probability,
         CASE WHEN p < 0.3 THEN 'LOW' WHEN p < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
  FROM s
),
labelled AS (SELECT * FROM scored WHERE label IN (0, 1))
"""

EVENT_TIME = r"""CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,6})?')
  THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END"""

AMOUNT_BAND = """CASE WHEN amount < 50 THEN 'low' WHEN amount < 200 THEN 'medium'
  WHEN amount < 500 THEN 'high' ELSE 'very_high' END"""

DECODE_MESSAGES = "WITH " + DECODED_RECORDS + """
SELECT "partition", "offset", transaction_id, customer_id, amount, merchant, category, hour, day_of_week,
       is_fraud, "timestamp", corrupt FROM records"""

ENRICH_FLAGS = "WITH " + DECODED_RECORDS + f"""
SELECT "partition", "offset", amount, hour,
       CASE WHEN amount > 500 THEN 1 ELSE 0 END AS is_high_amount,
       CASE WHEN hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night_hour,
       {AMOUNT_BAND} AS amount_category
FROM records"""

PARSE_EVENT_TIMES = "WITH " + DECODED_RECORDS + f"""
SELECT "partition", "offset", et AS event_time, CAST(et AS DATE) AS event_date,
       CAST(hour = hour(et) AS BOOLEAN) AS hour_matches
FROM (SELECT *, {EVENT_TIME} AS et FROM records)"""

DECODE_QUALITY_BY_PARTITION = "WITH " + DECODED_RECORDS + """
SELECT "partition", count(*) AS records,
  count(*) FILTER (WHERE corrupt) AS corrupt,
  count(*) FILTER (WHERE NOT corrupt AND empty) AS empty,
  count(*) FILTER (WHERE NOT corrupt AND NOT empty AND NOT scorable) AS unscorable,
  count(*) FILTER (WHERE NOT corrupt AND NOT empty AND scorable) AS scorable,
  count(*) FILTER (WHERE null_value) AS null_values
FROM (SELECT *,
  transaction_id IS NULL AND customer_id IS NULL AND amount IS NULL AND merchant IS NULL AND category IS NULL
    AND hour IS NULL AND day_of_week IS NULL AND is_fraud IS NULL AND "timestamp" IS NULL AS empty,
  coalesce(isfinite(amount), false) AND hour IS NOT NULL AND day_of_week IS NOT NULL
    AND merchant IS NOT NULL AND category IS NOT NULL AS scorable
  FROM records)
GROUP BY "partition" """

REDELIVERY_REPORT = "WITH " + DECODED_RECORDS + """
SELECT transaction_id, count(*) AS records, count(DISTINCT value) AS distinct_values,
       min(broker_timestamp) AS first_timestamp, max(broker_timestamp) AS last_timestamp
FROM records WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2"""

SCORE_DECODED_TRANSACTIONS = "WITH " + SCORED_RECORDS + """
SELECT "partition", "offset", transaction_id, amount, label, predicted AS is_fraud, fraud_probability, risk_level
FROM scored"""

PREDICTION_COUNTS = "WITH " + SCORED_RECORDS + """
SELECT CASE WHEN predicted THEN 'fraud' ELSE 'legit' END AS result, count(*) AS predictions
FROM scored GROUP BY 1"""

FRAUD_AMOUNT_TOTAL = "WITH " + SCORED_RECORDS + """
SELECT coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0)::DECIMAL(18, 2) AS flagged_amount, count(*) AS flagged_count
FROM scored WHERE predicted"""

_CONFUSION = """
SELECT count(*) FILTER (WHERE label = 1 AND predicted) AS tp, count(*) FILTER (WHERE label = 0 AND predicted) AS fp,
       count(*) FILTER (WHERE label = 1 AND NOT predicted) AS fn, count(*) FILTER (WHERE label = 0 AND NOT predicted) AS tn
FROM labelled"""

CONFUSION_MATRIX = "WITH " + SCORED_RECORDS + _CONFUSION

PRECISION_RECALL_F1 = "WITH " + SCORED_RECORDS + """,
cm AS (""" + _CONFUSION + """)
SELECT coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM cm"""

CLASSIFICATION_REPORT = "WITH " + SCORED_RECORDS + """,
cm AS (""" + _CONFUSION + """),
cls AS (
  SELECT 'Legit' AS name, coalesce(tn / nullif(tn + fn, 0), 0.0) AS precision,
         coalesce(tn / nullif(tn + fp, 0), 0.0) AS recall, coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0.0) AS f1,
         tn + fp AS support, 0 AS k FROM cm
  UNION ALL
  SELECT 'Fraud', coalesce(tp / nullif(tp + fp, 0), 0.0), coalesce(tp / nullif(tp + fn, 0), 0.0),
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0), tp + fn, 1 FROM cm
)
SELECT name, precision, recall, f1, support FROM cls
UNION ALL
SELECT 'accuracy', a, a, a, n FROM (SELECT coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS a,
                                           tp + fp + fn + tn AS n FROM cm)
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM cls
UNION ALL
SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), sum(support) FROM cls"""

ROC_AUC_EXACT = "WITH " + SCORED_RECORDS + """,
per AS (SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM labelled GROUP BY p),
run AS (SELECT *, sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM per)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (cum - neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives
FROM run"""

ROC_CURVE_POINTS = "WITH " + SCORED_RECORDS + """,
per AS (SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM labelled GROUP BY p),
run AS (SELECT p,
          sum(pos) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
          sum(neg) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
          sum(pos) OVER () AS big_p, sum(neg) OVER () AS big_n FROM per)
SELECT p AS score, tp::BIGINT AS tp, fp::BIGINT AS fp, CASE WHEN big_p > 0 THEN tp / big_p END AS tpr,
       CASE WHEN big_n > 0 THEN fp / big_n END AS fpr
FROM run"""

THRESHOLD_SWEEP = "WITH " + SCORED_RECORDS + """,
t AS (SELECT round(k * 0.05, 2)::DOUBLE AS threshold FROM range(1, 20) r(k)),
c AS (
  SELECT threshold,
    count(*) FILTER (WHERE label = 1 AND p > threshold) AS tp, count(*) FILTER (WHERE label = 0 AND p > threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT p > threshold) AS fn, count(*) FILTER (WHERE label = 0 AND NOT p > threshold) AS tn
  FROM t, labelled GROUP BY threshold
)
SELECT threshold, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c"""

RISK_LEVEL_DISTRIBUTION = "WITH " + SCORED_RECORDS + """
SELECT risk_level, predicted AS is_fraud, count(*) AS records,
       sum(CAST(amount AS DECIMAL(18, 2)))::DECIMAL(18, 2) AS amount_total,
       count(*) FILTER (WHERE label = 1) AS labelled_fraud
FROM scored GROUP BY 1, 2"""

DAILY_DETECTION_METRICS = "WITH " + SCORED_RECORDS + f"""
SELECT event_date, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
FROM (
  SELECT CAST({EVENT_TIME} AS DATE) AS event_date,
    count(*) FILTER (WHERE label = 1 AND predicted) AS tp, count(*) FILTER (WHERE label = 0 AND predicted) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT predicted) AS fn, count(*) FILTER (WHERE label = 0 AND NOT predicted) AS tn
  FROM labelled GROUP BY 1
) WHERE event_date IS NOT NULL"""

FRAUD_RATE_BY_HOUR = "WITH " + SCORED_RECORDS + """
SELECT hour, count(*) AS records, count(*) FILTER (WHERE label = 1) AS labelled_fraud,
       count(*) FILTER (WHERE predicted) AS flagged,
       count(*) FILTER (WHERE label = 1) / count(*) AS fraud_rate,
       CASE WHEN hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night_hour
FROM labelled GROUP BY hour"""

FLAGGED_AMOUNT_BY_MERCHANT = "WITH " + SCORED_RECORDS + """
SELECT merchant, count(*) AS records, count(*) FILTER (WHERE predicted) AS flagged,
       coalesce(sum(CAST(amount AS DECIMAL(18, 2))) FILTER (WHERE predicted), 0)::DECIMAL(18, 2) AS flagged_amount
FROM scored GROUP BY merchant HAVING count(*) FILTER (WHERE predicted) > 0"""

RECALL_BY_AMOUNT_BAND = "WITH " + SCORED_RECORDS + f"""
SELECT amount_category, records, tp, fp, fn, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
FROM (
  SELECT {AMOUNT_BAND} AS amount_category, count(*) AS records,
    count(*) FILTER (WHERE label = 1 AND predicted) AS tp, count(*) FILTER (WHERE label = 0 AND predicted) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT predicted) AS fn
  FROM labelled GROUP BY 1
)"""

FLAGGED_BY_RISK_AND_BAND = "WITH " + SCORED_RECORDS + f"""
SELECT risk_level, {AMOUNT_BAND} AS amount_category, count(*) AS scored,
       count(*) FILTER (WHERE predicted) AS flagged,
       coalesce(sum(CAST(amount AS DECIMAL(18, 2))) FILTER (WHERE predicted), 0)::DECIMAL(18, 2) AS flagged_amount
FROM scored GROUP BY 1, 2"""

DICTIONARIES = r"""
dictionaries AS (
  SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'merchant' AS column_name, merchant AS label FROM training_rows WHERE merchant IS NOT NULL
        UNION SELECT DISTINCT 'category', category FROM training_rows WHERE category IS NOT NULL)
)
"""

LABEL_ENCODE_TRANSACTIONS = "WITH " + DECODED_RECORDS + "," + DICTIONARIES + """
SELECT r."partition", r."offset", r.merchant, coalesce(m.code, 0) AS merchant_enc,
       r.category, coalesce(c.code, 0) AS category_enc
FROM records r
LEFT JOIN dictionaries m ON m.column_name = 'merchant' AND m.label = r.merchant
LEFT JOIN dictionaries c ON c.column_name = 'category' AND c.label = r.category"""

UNSEEN_VALUE_REPORT = "WITH " + DECODED_RECORDS + "," + DICTIONARIES + """
SELECT column_name, value, count(*) AS records
FROM (SELECT 'merchant' AS column_name, merchant AS value FROM records
      UNION ALL SELECT 'category', category FROM records) v
WHERE NOT EXISTS (SELECT 1 FROM dictionaries d WHERE d.column_name = v.column_name AND d.label = v.value)
GROUP BY 1, 2"""

CUSTOMER_RECENT_ACTIVITY = "WITH " + DECODED_RECORDS + f""",
timed AS (SELECT *, {EVENT_TIME} AS event_time FROM records WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL),
known AS (
  SELECT transaction_id, customer_id, event_time, amount FROM timed WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_timestamp, "partition", "offset") = 1
)
SELECT t.transaction_id, t.customer_id, t.event_time, t.amount,
       count(h.transaction_id) FILTER (WHERE h.event_time >= t.event_time - INTERVAL 24 HOUR) AS transactions_24h,
       coalesce(sum(CASE WHEN isfinite(h.amount) THEN CAST(h.amount AS DECIMAL(18, 2)) END)
                FILTER (WHERE h.event_time >= t.event_time - INTERVAL 24 HOUR), 0) AS amount_24h,
       (epoch_us(t.event_time) - max(epoch_us(h.event_time))) / 1e6 AS seconds_since_previous
FROM known t LEFT JOIN known h ON h.customer_id = t.customer_id AND h.event_time < t.event_time
GROUP BY 1, 2, 3, 4"""

WATERMARK_LOSS = "WITH " + DECODED_RECORDS + f""",
timed AS (SELECT broker_timestamp, amount, epoch_us({EVENT_TIME}) AS event FROM records),
latest AS (
  SELECT broker_timestamp, lag(latest) OVER (ORDER BY broker_timestamp) AS before FROM (
    SELECT broker_timestamp, max(max(event)) OVER (ORDER BY broker_timestamp) AS latest
    FROM timed WHERE event IS NOT NULL GROUP BY broker_timestamp)
),
lateness AS (
  SELECT amount, greatest(coalesce(before - event, 0), 0) / 1e6 AS late
  FROM timed JOIN latest USING (broker_timestamp) WHERE event IS NOT NULL
)
SELECT delay AS delay_seconds, count(*) FILTER (WHERE late > delay) AS late_records,
       count(*) FILTER (WHERE late > delay) / nullif(count(late), 0) AS late_share,
       coalesce(sum(CASE WHEN isfinite(amount) THEN CAST(amount AS DECIMAL(18, 2)) END) FILTER (WHERE late > delay), 0)
         AS late_amount,
       max(late) AS max_lateness_seconds
FROM (SELECT unnest([0, 60, 600, 3600, 21600, 86400, 259200]) AS delay) LEFT JOIN lateness ON true
GROUP BY delay"""

TRAINING_SERVING_DRIFT = "WITH " + SCORED_RECORDS + f""",
sides AS (
  SELECT 'training' AS side, {AMOUNT_BAND} AS amount_category, hour, day_of_week, merchant, category FROM training_rows
  UNION ALL SELECT 'topic', {AMOUNT_BAND}, hour, day_of_week, merchant, category FROM scored
),
entries AS (
  SELECT side, 'amount_category' AS input, amount_category AS value FROM sides
  UNION ALL SELECT side, 'hour', CAST(hour AS VARCHAR) FROM sides
  UNION ALL SELECT side, 'day_of_week', CAST(day_of_week AS VARCHAR) FROM sides
  UNION ALL SELECT side, 'merchant', merchant FROM sides
  UNION ALL SELECT side, 'category', category FROM sides
),
counts AS (
  SELECT input, value, count(*) FILTER (WHERE side = 'training') AS training_count,
         count(*) FILTER (WHERE side = 'topic') AS topic_count
  FROM entries GROUP BY 1, 2
),
shares AS (
  SELECT *, training_count / nullif((SELECT count(*) FROM sides WHERE side = 'training'), 0) AS training_share,
         topic_count / nullif((SELECT count(*) FROM sides WHERE side = 'topic'), 0) AS topic_share
  FROM counts
)
SELECT *, sum(abs(training_share - topic_share)) OVER (PARTITION BY input) / 2 AS drift FROM shares"""

#: Query name -> reference SQL, for the jobs of ``topic_reports``.
QUERIES = {
    "customer_recent_activity": CUSTOMER_RECENT_ACTIVITY,
    "watermark_loss": WATERMARK_LOSS,
    "training_serving_drift": TRAINING_SERVING_DRIFT,
    "decode_messages": DECODE_MESSAGES,
    "enrich_flags": ENRICH_FLAGS,
    "parse_event_times": PARSE_EVENT_TIMES,
    "decode_quality_by_partition": DECODE_QUALITY_BY_PARTITION,
    "redelivery_report": REDELIVERY_REPORT,
    "score_decoded_transactions": SCORE_DECODED_TRANSACTIONS,
    "prediction_counts": PREDICTION_COUNTS,
    "fraud_amount_total": FRAUD_AMOUNT_TOTAL,
    "confusion_matrix": CONFUSION_MATRIX,
    "precision_recall_f1": PRECISION_RECALL_F1,
    "classification_report": CLASSIFICATION_REPORT,
    "roc_auc_exact": ROC_AUC_EXACT,
    "roc_curve_points": ROC_CURVE_POINTS,
    "threshold_sweep": THRESHOLD_SWEEP,
    "risk_level_distribution": RISK_LEVEL_DISTRIBUTION,
    "daily_detection_metrics": DAILY_DETECTION_METRICS,
    "fraud_rate_by_hour": FRAUD_RATE_BY_HOUR,
    "flagged_amount_by_merchant": FLAGGED_AMOUNT_BY_MERCHANT,
    "recall_by_amount_band": RECALL_BY_AMOUNT_BAND,
    "flagged_by_risk_and_band": FLAGGED_BY_RISK_AND_BAND,
    "label_encode_transactions": LABEL_ENCODE_TRANSACTIONS,
    "unseen_value_report": UNSEEN_VALUE_REPORT,
}
