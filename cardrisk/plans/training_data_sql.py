"""Reference SQL (DuckDB) for the jobs in ``training_data`` that SQL can state exactly.

Splits and permutations depend on a hash DuckDB does not share, so they are
checked by their invariants in the tests instead.
"""

from cardrisk.plans.topic_reports_sql import DICTIONARIES

LABEL_DICTIONARY_FIT = "WITH " + DICTIONARIES + "SELECT column_name, label, code FROM dictionaries"

UNION_CLASSES = """
SELECT row_id, amount, hour, day_of_week, merchant, category, is_fraud FROM training_rows WHERE is_fraud = 0
UNION ALL
SELECT row_id, amount, hour, day_of_week, merchant, category, is_fraud FROM training_rows WHERE is_fraud = 1"""

#: Query name -> reference SQL, for the jobs of ``training_data``.
QUERIES = {
    "label_dictionary_fit": LABEL_DICTIONARY_FIT,
    "union_classes": UNION_CLASSES,
}
