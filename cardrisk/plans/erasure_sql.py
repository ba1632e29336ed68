"""Reference SQL (DuckDB) for the jobs in ``erasure``."""

from cardrisk.plans.topic_reports_sql import EVENT_TIME, SCORED_RECORDS

ERASE_CUSTOMER_DATA = "WITH " + SCORED_RECORDS + f""",
stored AS (
  SELECT 'features' AS store, CAST({EVENT_TIME} AS DATE) AS date, customer_id FROM records WHERE transaction_id IS NOT NULL
  UNION ALL SELECT 'predictions', CAST({EVENT_TIME} AS DATE), customer_id FROM scored
)
SELECT store, date, count(*) AS rows_before, count(*) FILTER (WHERE customer_id = 'CUST_4242') AS erased,
       count(*) FILTER (WHERE customer_id IS DISTINCT FROM 'CUST_4242') AS rows_after
FROM stored WHERE date IS NOT NULL GROUP BY 1, 2"""

#: Query name -> reference SQL, for the jobs of ``erasure``.
QUERIES = {"erase_customer_data": ERASE_CUSTOMER_DATA}
