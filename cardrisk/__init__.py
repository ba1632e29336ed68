"""cardrisk: fraud-risk scoring of card transactions on Apache Spark.

The package decodes transaction messages from a topic, derives the model
features, prepares stratified training data, fits and evaluates a
class-weighted gradient-boosted classifier, scores tables and streams, keeps a
date-partitioned feature store and reports the service's running metrics.

Layout:

* ``functions``  -- ``Column -> Column`` building blocks (decoding, features,
  scoring rules, request validation).
* ``operators``  -- ``DataFrame -> DataFrame`` operators (sampling, encoding,
  metrics, monitoring aggregates, model fitting).
* ``sources``    -- table readers, the topic source and publisher, the
  feature store.
* ``plans``      -- complete batch jobs that take ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming jobs over the topic and logs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
