"""shopscope: customer value analytics on Spark.

From a table of customers and a table of their purchases, shopscope computes
recency, frequency and monetary (RFM) metrics and quintile scores, groups
customers with K-Means and names the groups by value, and reports segment
profiles, cohort retention, category affinity, win-back lists and dashboard
KPIs.  Every operator is a DataFrame-in, DataFrame-out function built on Spark
SQL and MLlib, so the same code runs on a laptop or a cluster.

Subpackages:

- ``sources``: fixed schemas, table readers, CSV exports, landed-file ingestion,
  star-schema loading and file layout.
- ``functions``: column expressions shared by the operators (day arithmetic,
  category and country cleaning, exact ratio rounding, rank-to-score maps).
- ``operators``: the analytic operators (cleaning, RFM, ranking, segmentation,
  reports, KPIs, data quality, approximate summaries, upserts).
- ``plans``: end-to-end jobs over a folder of tables.
- ``streaming``: Structured Streaming versions of the order upsert, landed-file
  ingestion and running aggregates.
"""

__version__ = "0.1.0"
