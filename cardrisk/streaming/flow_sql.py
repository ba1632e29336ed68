"""Reference SQL (DuckDB) for the final state of the alert stream and the connected flow."""

from cardrisk.plans.topic_reports_sql import EVENT_TIME, SCORED_RECORDS

STREAM_FRAUD_ALERTS = "WITH " + SCORED_RECORDS + """
SELECT transaction_id, customer_id, amount, merchant, "timestamp", fraud_probability, risk_level
FROM scored WHERE predicted QUALIFY row_number() OVER (PARTITION BY value) = 1"""

STREAM_CONNECTED_FLOW = "WITH " + SCORED_RECORDS + f""",
placed AS (
  SELECT CAST({EVENT_TIME} AS DATE) AS event_date, transaction_id IS NOT NULL AND event_date IS NOT NULL AS feature,
         event_date IS NOT NULL AND s.p IS NOT NULL AS prediction, coalesce(s.predicted, false) AS fraud
  FROM records r LEFT JOIN (SELECT "partition", "offset", p, predicted FROM scored) s USING ("partition", "offset")
)
SELECT event_date, count(*) FILTER (WHERE feature) AS features, count(*) FILTER (WHERE prediction) AS predictions,
       count(*) FILTER (WHERE prediction AND fraud) AS flagged,
       count(*) FILTER (WHERE NOT (feature AND prediction)) AS set_aside
FROM placed GROUP BY 1"""

#: Query name -> reference SQL, for the jobs of ``flow``.
QUERIES = {
    "stream_fraud_alerts": STREAM_FRAUD_ALERTS,
    "stream_connected_flow": STREAM_CONNECTED_FLOW,
}
