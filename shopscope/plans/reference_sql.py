"""Reference SQL (DuckDB dialect) stating what the folder queries return.

Each constant is a complete query over the raw tables registered as views
under their own names (purchases, shoppers, order_adjustments and so on).
Tests run them in DuckDB and compare with the Spark results.  They are
written for clarity, not speed: global windows, correlated logic and
unrolled K-Means rounds are fine at test sizes.
"""

from __future__ import annotations

from shopscope.functions.text import KNOWN_CATEGORIES


def _category_case(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    whens = " ".join(f"WHEN lower({trimmed}) = '{c.lower()}' THEN '{c}'" for c in KNOWN_CATEGORIES)
    return f"coalesce(CASE {whens} ELSE {trimmed} END, 'UNKNOWN')"


def _days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS INTEGER)"


def _round_ratio(num: str, den: str, scale: int, dtype: str) -> str:
    """Half-away-from-zero rounding of num/den with exact integer arithmetic."""
    f = 10 ** scale
    a = f"CAST({num} AS HUGEINT)"
    b = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({a}) * {f} + {b}) // (2 * {b}))"
    return f"CAST(CAST(sign({a}) * {q} AS DECIMAL(38,0)) / {f} AS {dtype})"


SOURCE_CTES = f"""
clean_purchases AS (
  SELECT transaction_id, customer_id, transaction_date, order_value, items_count,
         {_category_case('category')} AS category, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn FROM purchases)
  WHERE rn = 1 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL AND order_value IS NOT NULL
),
current_shoppers AS (
  SELECT customer_id, name, email, signup_date, country, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM shoppers)
  WHERE rn = 1
)"""

DERIVED_CTES = f"""
ref AS (SELECT max(transaction_date) + INTERVAL 1 DAY AS r FROM clean_purchases),
rfm_metrics AS (
  SELECT customer_id,
         {_days('max(transaction_date)', '(SELECT r FROM ref)')} AS recency_days,
         CAST(count(*) AS INTEGER) AS frequency_orders,
         CAST(sum(order_value) AS DECIMAL(12,2)) AS monetary_spend
  FROM clean_purchases GROUP BY customer_id
),
rfm_metrics_all AS (
  SELECT s.customer_id,
         coalesce(m.recency_days, {_days('s.signup_date', '(SELECT r FROM ref)')}) AS recency_days,
         coalesce(m.frequency_orders, 0) AS frequency_orders,
         coalesce(m.monetary_spend, CAST(0 AS DECIMAL(12,2))) AS monetary_spend
  FROM current_shoppers s LEFT JOIN rfm_metrics m USING (customer_id)
  WHERE m.customer_id IS NOT NULL OR s.signup_date IS NOT NULL
)"""

BASE_CTES = SOURCE_CTES + "," + DERIVED_CTES

_BIN = "greatest(1, (5 * ({p} - 1) + n - 2) // (n - 1))"

SCORES_CTES = BASE_CTES + f""",
q_pos AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency_days) AS rp,
         row_number() OVER (ORDER BY frequency_orders, customer_id) AS fp,
         row_number() OVER (ORDER BY monetary_spend, customer_id) AS mp
  FROM rfm_metrics_all
),
rfm_scores_quantile AS (
  SELECT customer_id, recency_days, frequency_orders, monetary_spend,
         CAST(6 - {_BIN.format(p='rp')} AS INTEGER) AS r_score,
         CAST({_BIN.format(p='fp')} AS INTEGER) AS f_score,
         CAST({_BIN.format(p='mp')} AS INTEGER) AS m_score
  FROM q_pos
),
rfm_scores_ntile AS (
  SELECT customer_id, recency_days, frequency_orders, monetary_spend,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency_orders, customer_id) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary_spend, customer_id) AS INTEGER) AS m_score
  FROM rfm_metrics
)"""

_SCORE_COLS = ("customer_id, recency_days, frequency_orders, monetary_spend, r_score, f_score, m_score, "
               "CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell, "
               "CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score")


def _kmeans_ctes(rounds: int = 10) -> str:
    parts = [
        """feature_scaler AS (
  SELECT 'recency' AS metric, avg(ln(1 + recency_days)) AS mean, stddev_pop(ln(1 + recency_days)) AS sd FROM rfm_metrics_all
  UNION ALL SELECT 'frequency', avg(ln(1 + frequency_orders)), stddev_pop(ln(1 + frequency_orders)) FROM rfm_metrics_all
  UNION ALL SELECT 'monetary', avg(ln(1 + CAST(monetary_spend AS DOUBLE))), stddev_pop(ln(1 + CAST(monetary_spend AS DOUBLE))) FROM rfm_metrics_all
),
sc AS (
  SELECT max(CASE WHEN metric = 'recency' THEN mean END) AS mr,
         max(CASE WHEN metric = 'recency' THEN CASE WHEN sd = 0 THEN 1 ELSE sd END END) AS sr,
         max(CASE WHEN metric = 'frequency' THEN mean END) AS mf,
         max(CASE WHEN metric = 'frequency' THEN CASE WHEN sd = 0 THEN 1 ELSE sd END END) AS sf,
         max(CASE WHEN metric = 'monetary' THEN mean END) AS mm,
         max(CASE WHEN metric = 'monetary' THEN CASE WHEN sd = 0 THEN 1 ELSE sd END END) AS sm
  FROM feature_scaler
),
rfm_features AS (
  SELECT customer_id,
         (ln(1 + recency_days) - sc.mr) / sc.sr AS z_recency,
         (ln(1 + frequency_orders) - sc.mf) / sc.sf AS z_frequency,
         (ln(1 + CAST(monetary_spend AS DOUBLE)) - sc.mm) / sc.sm AS z_monetary
  FROM rfm_metrics_all, sc
),
c0 AS (SELECT * FROM (VALUES (0, 1.5, -1.5, -1.5), (1, 0.5, -0.5, -0.5), (2, -0.5, 0.5, 0.5), (3, -1.5, 1.5, 1.5)) t(cid, cr, cf, cm))"""
    ]
    dist = ("(f.z_recency - c.cr) * (f.z_recency - c.cr) + (f.z_frequency - c.cf) * (f.z_frequency - c.cf) "
            "+ (f.z_monetary - c.cm) * (f.z_monetary - c.cm)")
    for i in range(1, rounds + 2):
        parts.append(f"""a{i} AS MATERIALIZED (
  SELECT customer_id, z_recency, z_frequency, z_monetary, cid FROM (
    SELECT f.*, c.cid, row_number() OVER (PARTITION BY f.customer_id ORDER BY {dist}, c.cid) AS rn
    FROM rfm_features f, c{i - 1} c) WHERE rn = 1
)""")
        if i <= rounds:
            parts.append(f"""c{i} AS MATERIALIZED (
  SELECT c.cid, coalesce(m.cr, c.cr) AS cr, coalesce(m.cf, c.cf) AS cf, coalesce(m.cm, c.cm) AS cm
  FROM c{i - 1} c LEFT JOIN (
    SELECT cid, round(avg(z_recency), 6) AS cr, round(avg(z_frequency), 6) AS cf, round(avg(z_monetary), 6) AS cm
    FROM a{i} GROUP BY cid) m USING (cid)
)""")
    parts.append(f"""kmeans_fixed AS (SELECT customer_id, CAST(cid AS INTEGER) AS kmeans_cluster FROM a{rounds + 1}),
final_centres AS (SELECT * FROM c{rounds})""")
    return ",\n".join(parts)


SEGMENT_CTES = SCORES_CTES + ",\n" + _kmeans_ctes() + f""",
cluster_profiles AS (
  SELECT k.kmeans_cluster, count(*) AS customers,
         avg(CAST(m.recency_days AS DOUBLE)) AS avg_recency,
         avg(CAST(m.frequency_orders AS DOUBLE)) AS avg_frequency,
         CAST(avg(m.monetary_spend) AS DOUBLE) AS avg_monetary
  FROM kmeans_fixed k JOIN rfm_metrics_all m USING (customer_id) GROUP BY k.kmeans_cluster
),
scored_clusters AS (
  SELECT p.*, (ln(1 + avg_frequency) - sc.mf) / sc.sf + (ln(1 + avg_monetary) - sc.mm) / sc.sm
              - (ln(1 + avg_recency) - sc.mr) / sc.sr AS cluster_score
  FROM cluster_profiles p, sc
),
segment_labels AS (
  SELECT kmeans_cluster, cluster_score,
         CASE row_number() OVER (ORDER BY cluster_score, kmeans_cluster)
           WHEN 1 THEN 'Lost Customers' WHEN 2 THEN 'At Risk Customers' WHEN 3 THEN 'Loyalists' ELSE 'Champions' END
           AS customer_segment
  FROM scored_clusters
),
customer_segments AS (
  SELECT q.customer_id, s.name, s.email, s.signup_date, s.country,
         q.recency_days, q.frequency_orders, q.monetary_spend, q.r_score, q.f_score, q.m_score,
         CAST(q.r_score AS VARCHAR) || CAST(q.f_score AS VARCHAR) || CAST(q.m_score AS VARCHAR) AS rfm_cell,
         CAST(q.r_score + q.f_score + q.m_score AS INTEGER) AS rfm_score,
         k.kmeans_cluster, l.customer_segment
  FROM rfm_scores_quantile q JOIN current_shoppers s USING (customer_id)
  JOIN kmeans_fixed k USING (customer_id) JOIN segment_labels l USING (kmeans_cluster)
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


CLEAN_PURCHASES = _with(BASE_CTES, "SELECT * FROM clean_purchases")
CURRENT_SHOPPERS = _with(BASE_CTES, "SELECT * FROM current_shoppers")
REFERENCE_DATE = _with(BASE_CTES, "SELECT r AS reference_ts FROM ref")
RFM_METRICS = _with(BASE_CTES, "SELECT * FROM rfm_metrics")
RFM_METRICS_ALL = _with(BASE_CTES, "SELECT * FROM rfm_metrics_all")
RFM_SCORES_QUANTILE = _with(SCORES_CTES, f"SELECT {_SCORE_COLS} FROM rfm_scores_quantile")
RFM_SCORES_NTILE = _with(SCORES_CTES, f"SELECT {_SCORE_COLS} FROM rfm_scores_ntile")
RFM_TOP_CUSTOMERS = _with(SCORES_CTES, f"""
SELECT customer_id, recency_days AS recency, frequency_orders AS frequency, monetary_spend AS monetary,
       r_score, f_score, m_score, rfm_cell, rfm_score
FROM (SELECT {_SCORE_COLS} FROM rfm_scores_ntile)
ORDER BY rfm_score DESC, monetary_spend DESC, customer_id LIMIT 10""")
RFM_CELL_COUNTS = _with(SCORES_CTES, f"""
SELECT rfm_cell, rfm_score, count(*) AS customers,
       count(*) / sum(count(*)) OVER () AS customer_share,
       CAST(sum(monetary_spend) AS DECIMAL(22,2)) AS total_spend,
       coalesce(CAST(sum(monetary_spend) AS DOUBLE) / nullif(CAST(sum(sum(monetary_spend)) OVER () AS DOUBLE), 0), 0) AS spend_share
FROM (SELECT {_SCORE_COLS} FROM rfm_scores_quantile) GROUP BY rfm_cell, rfm_score""")
RFM_SCORE_DISTRIBUTION = _with(SCORES_CTES, f"""
SELECT CAST(s.rfm_score AS INTEGER) AS rfm_score, count(q.customer_id) AS customers,
       CAST(coalesce(sum(q.monetary_spend), 0) AS DECIMAL(22,2)) AS total_spend,
       avg(CAST(q.recency_days AS DOUBLE)) AS avg_recency_days
FROM range(3, 16) s(rfm_score) LEFT JOIN (SELECT {_SCORE_COLS} FROM rfm_scores_quantile) q USING (rfm_score)
GROUP BY s.rfm_score""")
NON_BUYERS = _with(BASE_CTES, f"""
SELECT s.customer_id, s.name, s.email, s.signup_date, s.country,
       {_days('s.signup_date', '(SELECT r FROM ref)')} AS days_since_signup
FROM current_shoppers s WHERE s.customer_id NOT IN (SELECT customer_id FROM clean_purchases)""")
FEATURE_SCALER = _with(SEGMENT_CTES, "SELECT metric, mean, sd, CASE WHEN sd = 0 THEN 1 ELSE sd END AS sd_used FROM feature_scaler")
RFM_FEATURES = _with(SEGMENT_CTES, "SELECT * FROM rfm_features")
KMEANS_FIXED = _with(SEGMENT_CTES, "SELECT * FROM kmeans_fixed")
CLUSTER_CENTRES = _with(SEGMENT_CTES, """
SELECT CAST(c.cid AS INTEGER) AS kmeans_cluster, c.cr AS centre_recency, c.cf AS centre_frequency, c.cm AS centre_monetary,
       count(k.customer_id) AS members,
       coalesce(sum((f.z_recency - c.cr) * (f.z_recency - c.cr) + (f.z_frequency - c.cf) * (f.z_frequency - c.cf)
                    + (f.z_monetary - c.cm) * (f.z_monetary - c.cm)), 0) AS cost
FROM final_centres c LEFT JOIN kmeans_fixed k ON k.kmeans_cluster = c.cid
LEFT JOIN rfm_features f ON f.customer_id = k.customer_id
GROUP BY c.cid, c.cr, c.cf, c.cm""")
CLUSTER_PROFILES = _with(SEGMENT_CTES, """
SELECT kmeans_cluster, customers, avg_recency, avg_frequency, avg_monetary, cluster_score FROM scored_clusters""")
SEGMENT_LABELS = _with(SEGMENT_CTES, "SELECT * FROM segment_labels")
CUSTOMER_SEGMENTS = _with(SEGMENT_CTES, "SELECT * FROM customer_segments")
SEGMENT_SIZES = _with(SEGMENT_CTES, """
SELECT kmeans_cluster, customer_segment, count(*) AS customers FROM customer_segments GROUP BY ALL""")
SEGMENT_PROFILES = _with(SEGMENT_CTES, f"""
SELECT customer_segment, total_customers,
       {_round_ratio('100 * n', 'all_n', 2, 'DECIMAL(5,2)')} AS customer_percentage,
       {_round_ratio('sr', 'n', 1, 'DECIMAL(10,1)')} AS avg_recency_days,
       {_round_ratio('sf', 'n', 1, 'DECIMAL(10,1)')} AS avg_frequency_orders,
       {_round_ratio('sc', '100 * n', 2, 'DECIMAL(14,2)')} AS avg_spend_per_customer,
       total_segment_revenue,
       coalesce({_round_ratio('100 * sc', 'nullif(all_sc, 0)', 2, 'DECIMAL(5,2)')}, 0) AS revenue_contribution_pct
FROM (
  SELECT customer_segment, count(*) AS total_customers, count(*) AS n, sum(count(*)) OVER () AS all_n,
         sum(recency_days) AS sr, sum(frequency_orders) AS sf,
         sum(CAST(monetary_spend * 100 AS HUGEINT)) AS sc,
         sum(sum(CAST(monetary_spend * 100 AS HUGEINT))) OVER () AS all_sc,
         CAST(sum(monetary_spend) AS DECIMAL(22,2)) AS total_segment_revenue
  FROM customer_segments GROUP BY customer_segment)
ORDER BY avg_spend_per_customer DESC""")


def _cohort_sql(customers: str, by: str, revenue: bool = False) -> str:
    by_sel = f"{by}, " if by else ""
    by_join = f" AND a.{by} = z.{by}" if by else ""
    body = f"""
cohorts AS (SELECT customer_id, {by_sel}date_trunc('month', signup_date)::DATE AS cohort_month
            FROM {customers} WHERE signup_date IS NOT NULL),
sizes AS (SELECT {by_sel}cohort_month, count(*) AS total_signup_size FROM cohorts GROUP BY ALL),
activity AS (
  SELECT {by_sel}c.cohort_month, date_trunc('month', p.transaction_date)::DATE AS month,
         count(DISTINCT p.customer_id) AS active_customers, count(*) AS order_count,
         sum(p.order_value) AS total_spend
  FROM clean_purchases p JOIN cohorts c USING (customer_id)
  WHERE date_trunc('month', p.transaction_date)::DATE >= c.cohort_month GROUP BY ALL)"""
    index = "CAST(12 * (year(a.month) - year(a.cohort_month)) + month(a.month) - month(a.cohort_month) AS INTEGER)"
    if revenue:
        columns = f"""strftime(a.cohort_month, '%Y-%m') AS cohort, {index} AS month_index, z.total_signup_size,
       a.order_count, CAST(a.total_spend AS DECIMAL(22,2)) AS total_spend,
       CAST(a.total_spend AS DOUBLE) / z.total_signup_size AS spend_per_signup"""
    else:
        rate = _round_ratio('100 * a.active_customers', 'z.total_signup_size', 2, 'DECIMAL(5,2)')
        columns = f"""{('a.' + by + ', ') if by else ''}strftime(a.cohort_month, '%Y-%m') AS cohort, z.total_signup_size,
       {index} AS month_index, a.active_customers, {rate} AS retention_rate_pct"""
    return body + f"""
SELECT {columns}
FROM activity a JOIN sizes z ON a.cohort_month = z.cohort_month{by_join}"""


COHORT_RETENTION = _with(BASE_CTES + "," + _cohort_sql("current_shoppers", ""), "")
COHORT_RETENTION_BY_SEGMENT = _with(SEGMENT_CTES + "," + _cohort_sql("customer_segments", "customer_segment"), "")
COHORT_REVENUE = _with(BASE_CTES + "," + _cohort_sql("current_shoppers", "", revenue=True), "")

_SEG_CAT = """
seg_cat AS (
  SELECT s.customer_segment, p.category, CAST(sum(p.order_value) AS DECIMAL(22,2)) AS total_spend,
         count(*) AS purchase_count, count(DISTINCT p.customer_id) AS buyers
  FROM clean_purchases p JOIN customer_segments s USING (customer_id) GROUP BY ALL)"""
CATEGORY_AFFINITY = _with(SEGMENT_CTES + "," + _SEG_CAT, """
SELECT * FROM (
  SELECT customer_segment, category, total_spend, purchase_count,
         CAST(rank() OVER (PARTITION BY customer_segment ORDER BY total_spend DESC) AS INTEGER) AS rev_rank
  FROM seg_cat) WHERE rev_rank <= 3 ORDER BY customer_segment, rev_rank, category""")
SEGMENT_CATEGORY_MATRIX = _with(SEGMENT_CTES + "," + _SEG_CAT, """
SELECT customer_segment, category, total_spend, purchase_count, buyers,
       coalesce(CAST(total_spend AS DOUBLE) / nullif(CAST(sum(total_spend) OVER (PARTITION BY customer_segment) AS DOUBLE), 0), 0)
         AS share_of_segment
FROM seg_cat""")
AT_RISK_OUTREACH = _with(SEGMENT_CTES, """
SELECT customer_id, name, email, country, recency_days, frequency_orders, monetary_spend AS historical_lifetime_spend, rfm_cell
FROM customer_segments WHERE customer_segment = 'At Risk Customers' AND monetary_spend >= 150
ORDER BY monetary_spend DESC, recency_days, customer_id LIMIT 50""")
MONTHLY_SEGMENT_REVENUE = _with(SEGMENT_CTES + """,
j AS (SELECT s.customer_segment, date_trunc('month', p.transaction_date)::DATE AS m, p.order_value, p.customer_id
      FROM clean_purchases p JOIN customer_segments s USING (customer_id)),
grid AS (SELECT DISTINCT c.month_start, g.customer_segment FROM calendar_days c,
         (SELECT DISTINCT customer_segment FROM customer_segments) g
         WHERE c.month_start BETWEEN (SELECT min(m) FROM j) AND (SELECT max(m) FROM j))""", """
SELECT g.month_start, g.customer_segment, CAST(sum(j.order_value) AS DECIMAL(22,2)) AS total_spend,
       count(j.customer_id) AS total_orders, count(DISTINCT j.customer_id) AS active_customers
FROM grid g LEFT JOIN j ON j.m = g.month_start AND j.customer_segment = g.customer_segment GROUP BY ALL""")
PURCHASES_BEFORE_SIGNUP = _with(BASE_CTES, f"""
SELECT p.transaction_id, p.customer_id, p.transaction_date, s.signup_date,
       {_days('p.transaction_date', 's.signup_date')} AS days_before,
       date_trunc('month', p.transaction_date) < date_trunc('month', s.signup_date) AS earlier_month
FROM clean_purchases p JOIN current_shoppers s USING (customer_id)
WHERE s.signup_date IS NOT NULL AND s.signup_date > p.transaction_date""")
ORPHAN_TRANSACTIONS = _with(BASE_CTES, """
SELECT customer_id, count(*) AS order_count, CAST(sum(order_value) AS DECIMAL(22,2)) AS total_spend,
       min(transaction_date) AS first_order, max(transaction_date) AS last_order
FROM clean_purchases WHERE customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
GROUP BY customer_id""")

_ORDER_KPIS = """CAST(sum(order_value) AS DECIMAL(22,2)) AS total_spend, count(order_value) AS total_orders,
       count(DISTINCT customer_id) AS active_customers,
       coalesce(CAST(sum(order_value) AS DOUBLE) / nullif(count(order_value), 0), 0) AS average_order_value"""
_CUSTOMER_KPIS = """avg(CAST(recency_days AS DOUBLE)) AS average_recency_days, avg(CAST(frequency_orders AS DOUBLE)) AS average_frequency,
       CAST(avg(monetary_spend) AS DOUBLE) AS average_customer_spend"""

KPI_CORE = _with(BASE_CTES, f"SELECT category, {_ORDER_KPIS} FROM clean_purchases GROUP BY category")
KPI_CUSTOMER_AVERAGES = _with(SEGMENT_CTES, f"SELECT customer_segment, {_CUSTOMER_KPIS} FROM customer_segments GROUP BY ALL")
KPI_SHARES = _with(SEGMENT_CTES, """
SELECT customer_segment,
       coalesce(CAST(sum(monetary_spend) AS DOUBLE) / nullif(CAST((SELECT sum(monetary_spend) FROM customer_segments) AS DOUBLE), 0), 0) AS revenue_share,
       count(*) / (SELECT count(*) FROM customer_segments) AS customer_share
FROM customer_segments GROUP BY ALL""")
KPI_FILTERED = _with(SEGMENT_CTES + """,
chosen AS (SELECT * FROM customer_segments WHERE customer_segment = 'Champions'),
o AS (SELECT c.country, p.order_value, p.customer_id FROM clean_purchases p JOIN chosen c USING (customer_id)
      WHERE p.category = 'Electronics'),
om AS (SELECT country, CAST(sum(order_value) AS DECIMAL(22,2)) AS total_spend, count(*) AS total_orders,
              count(DISTINCT customer_id) AS active_customers,
              CAST(sum(order_value) AS DOUBLE) / count(*) AS average_order_value FROM o GROUP BY country),
cm AS (SELECT country, """ + _CUSTOMER_KPIS + """,
              coalesce(CAST(sum(monetary_spend) AS DOUBLE) / nullif(CAST((SELECT sum(monetary_spend) FROM customer_segments) AS DOUBLE), 0), 0) AS revenue_share,
              count(*) / (SELECT count(*) FROM customer_segments) AS customer_share
       FROM chosen GROUP BY country)""", """
SELECT cm.country, om.total_spend, coalesce(om.total_orders, 0) AS total_orders,
       coalesce(om.active_customers, 0) AS active_customers, coalesce(om.average_order_value, 0) AS average_order_value,
       cm.average_recency_days, cm.average_frequency, cm.average_customer_spend, cm.revenue_share, cm.customer_share
FROM cm LEFT JOIN om ON cm.country IS NOT DISTINCT FROM om.country""")
KPI_BY_COUNTRY = _with(SEGMENT_CTES + """,
o AS (SELECT c.country, p.order_value, p.customer_id FROM clean_purchases p JOIN customer_segments c USING (customer_id)),
om AS (SELECT country, CAST(sum(order_value) AS DECIMAL(22,2)) AS total_spend, count(*) AS total_orders,
              count(DISTINCT customer_id) AS active_customers,
              CAST(sum(order_value) AS DOUBLE) / count(*) AS average_order_value FROM o GROUP BY country),
cm AS (SELECT country, count(*) AS customers, """ + _CUSTOMER_KPIS + """ FROM customer_segments GROUP BY country)""", """
SELECT cm.country, om.total_spend, coalesce(om.total_orders, 0) AS total_orders,
       coalesce(om.active_customers, 0) AS active_customers, coalesce(om.average_order_value, 0) AS average_order_value,
       cm.customers, cm.average_recency_days, cm.average_frequency, cm.average_customer_spend
FROM cm LEFT JOIN om ON cm.country IS NOT DISTINCT FROM om.country""")
KPI_OVERALL = _with(SEGMENT_CTES, f"""
SELECT * FROM (SELECT {_ORDER_KPIS} FROM clean_purchases),
              (SELECT count(*) AS customers, {_CUSTOMER_KPIS} FROM customer_segments)""")

_MONTHS = """
span AS (SELECT min(date_trunc('month', transaction_date))::DATE AS lo, max(date_trunc('month', transaction_date))::DATE AS hi
         FROM clean_purchases),
months AS (SELECT DISTINCT month_start FROM calendar_days, span WHERE month_start BETWEEN lo AND hi)"""
KPI_MONTHLY = _with(BASE_CTES + "," + _MONTHS, f"""
SELECT m.month_start, CAST(sum(p.order_value) AS DECIMAL(22,2)) AS total_spend, count(p.order_value) AS total_orders,
       count(DISTINCT p.customer_id) AS active_customers,
       coalesce(CAST(sum(p.order_value) AS DOUBLE) / nullif(count(p.order_value), 0), 0) AS average_order_value
FROM months m LEFT JOIN clean_purchases p ON date_trunc('month', p.transaction_date)::DATE = m.month_start GROUP BY m.month_start""")
KPI_MOM_GROWTH = _with(BASE_CTES + "," + _MONTHS + """,
ms AS (SELECT m.month_start, CAST(sum(p.order_value) AS DECIMAL(22,2)) AS total_spend
       FROM months m LEFT JOIN clean_purchases p ON date_trunc('month', p.transaction_date)::DATE = m.month_start
       GROUP BY m.month_start)""", """
SELECT a.month_start, a.total_spend, b.total_spend AS previous_spend,
       CASE WHEN b.total_spend IS NULL OR b.total_spend = 0 THEN 0
            ELSE (CAST(coalesce(a.total_spend, 0) AS DOUBLE) - CAST(b.total_spend AS DOUBLE)) / CAST(b.total_spend AS DOUBLE) END
         AS mom_spend_growth
FROM ms a LEFT JOIN ms b ON b.month_start = a.month_start - INTERVAL 1 MONTH""")
KPI_MOM_GROWTH_BY_CATEGORY = _with(BASE_CTES + "," + _MONTHS + """,
grid AS (SELECT DISTINCT c.category, m.month_start FROM months m, clean_purchases c),
ms AS (SELECT g.category, g.month_start, CAST(sum(p.order_value) AS DECIMAL(22,2)) AS total_spend
       FROM grid g LEFT JOIN clean_purchases p
         ON date_trunc('month', p.transaction_date)::DATE = g.month_start AND p.category = g.category
       GROUP BY g.category, g.month_start)""", """
SELECT a.category, a.month_start, a.total_spend, b.total_spend AS previous_spend,
       CASE WHEN b.total_spend IS NULL OR b.total_spend = 0 THEN 0
            ELSE (CAST(coalesce(a.total_spend, 0) AS DOUBLE) - CAST(b.total_spend AS DOUBLE)) / CAST(b.total_spend AS DOUBLE) END
         AS mom_spend_growth
FROM ms a LEFT JOIN ms b ON b.category = a.category AND b.month_start = a.month_start - INTERVAL 1 MONTH""")

STANDARDIZE_COUNTRIES = """
WITH current_shoppers AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM shoppers) WHERE rn = 1),
t AS (SELECT country AS raw_country, regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS tr FROM current_shoppers)
SELECT raw_country,
       CASE WHEN lower(tr) IN ('usa', 'u.s.', 'united states') THEN 'United States'
            WHEN lower(tr) IN ('uk', 'u.k.', 'united kingdom') THEN 'United Kingdom'
            WHEN lower(tr) IN ('deutschland', 'germany') THEN 'Germany'
            WHEN tr IS NULL THEN NULL
            ELSE array_to_string(list_transform(string_split(tr, ' '),
                   lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END AS country_clean,
       count(*) AS customers
FROM t GROUP BY raw_country, tr
"""

COHORT_RETENTION_CUMULATIVE = _with(BASE_CTES + """,
cohorts AS (SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month
            FROM current_shoppers WHERE signup_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS total_signup_size FROM cohorts GROUP BY ALL),
last AS (SELECT max(date_trunc('month', transaction_date))::DATE AS m FROM clean_purchases),
firsts AS (SELECT c.customer_id, c.cohort_month, min(date_trunc('month', p.transaction_date))::DATE AS first
           FROM clean_purchases p JOIN cohorts c USING (customer_id)
           WHERE date_trunc('month', p.transaction_date)::DATE >= c.cohort_month GROUP BY ALL),
grid AS (SELECT s.cohort_month, s.total_signup_size, unnest(range(0, CAST(12 * (year(l.m) - year(s.cohort_month))
                  + month(l.m) - month(s.cohort_month) + 1 AS BIGINT))) AS month_index
         FROM sizes s, last l WHERE s.cohort_month <= l.m)""", f"""
SELECT strftime(g.cohort_month, '%Y-%m') AS cohort, g.total_signup_size, CAST(g.month_index AS INTEGER) AS month_index,
       count(f.customer_id) AS customers_bought,
       {_round_ratio('100 * count(f.customer_id)', 'g.total_signup_size', 2, 'DECIMAL(5,2)')} AS cumulative_rate_pct
FROM grid g LEFT JOIN firsts f ON f.cohort_month = g.cohort_month
  AND 12 * (year(f.first) - year(f.cohort_month)) + month(f.first) - month(f.cohort_month) <= g.month_index
GROUP BY g.cohort_month, g.total_signup_size, g.month_index""")

# Query name -> reference SQL.
REFERENCE_SQL = {
    "clean_purchases": CLEAN_PURCHASES,
    "current_shoppers": CURRENT_SHOPPERS,
    "standardize_countries": STANDARDIZE_COUNTRIES,
    "reference_date": REFERENCE_DATE,
    "rfm_metrics": RFM_METRICS,
    "rfm_metrics_all": RFM_METRICS_ALL,
    "rfm_scores_quantile": RFM_SCORES_QUANTILE,
    "rfm_scores_ntile": RFM_SCORES_NTILE,
    "rfm_top_customers": RFM_TOP_CUSTOMERS,
    "rfm_cell_counts": RFM_CELL_COUNTS,
    "rfm_score_distribution": RFM_SCORE_DISTRIBUTION,
    "non_buyers": NON_BUYERS,
    "feature_scaler": FEATURE_SCALER,
    "rfm_features": RFM_FEATURES,
    "kmeans_fixed": KMEANS_FIXED,
    "cluster_centres": CLUSTER_CENTRES,
    "cluster_profiles": CLUSTER_PROFILES,
    "segment_labels": SEGMENT_LABELS,
    "customer_segments": CUSTOMER_SEGMENTS,
    "segment_sizes": SEGMENT_SIZES,
    "segment_profiles": SEGMENT_PROFILES,
    "cohort_retention": COHORT_RETENTION,
    "cohort_retention_by_segment": COHORT_RETENTION_BY_SEGMENT,
    "cohort_revenue": COHORT_REVENUE,
    "category_affinity": CATEGORY_AFFINITY,
    "segment_category_matrix": SEGMENT_CATEGORY_MATRIX,
    "at_risk_outreach": AT_RISK_OUTREACH,
    "monthly_segment_revenue": MONTHLY_SEGMENT_REVENUE,
    "purchases_before_signup": PURCHASES_BEFORE_SIGNUP,
    "orphan_transactions": ORPHAN_TRANSACTIONS,
    "cohort_retention_cumulative": COHORT_RETENTION_CUMULATIVE,
}

CONSTRAINT_AUDIT = """
WITH fk AS (SELECT count(*) AS v FROM purchases p
            WHERE p.customer_id IS NOT NULL AND p.customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)),
pk_f AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM purchases WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)),
pk_d AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
SELECT 'fact_transactions' AS table_name, 'primary_key' AS rule, 'transaction_id' AS column_name, (SELECT v FROM pk_f) AS violations
UNION ALL SELECT 'fact_transactions', 'not_null', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM purchases
UNION ALL SELECT 'fact_transactions', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM purchases
UNION ALL SELECT 'fact_transactions', 'not_null', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM purchases
UNION ALL SELECT 'fact_transactions', 'not_null', 'order_value', count(*) FILTER (WHERE order_value IS NULL) FROM purchases
UNION ALL SELECT 'fact_transactions', 'not_null', 'items_count', count(*) FILTER (WHERE items_count IS NULL) FROM purchases
UNION ALL SELECT 'fact_transactions', 'not_null', 'category', count(*) FILTER (WHERE category IS NULL) FROM purchases
UNION ALL SELECT 'fact_transactions', 'max_length', 'transaction_id', count(*) FILTER (WHERE length(transaction_id) > 10) FROM purchases
UNION ALL SELECT 'fact_transactions', 'max_length', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 10) FROM purchases
UNION ALL SELECT 'fact_transactions', 'max_length', 'category', count(*) FILTER (WHERE length(category) > 50) FROM purchases
UNION ALL SELECT 'fact_transactions', 'foreign_key', 'customer_id', (SELECT v FROM fk)
UNION ALL SELECT 'dim_customers', 'primary_key', 'customer_id', (SELECT v FROM pk_d)
UNION ALL SELECT 'dim_customers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shoppers
UNION ALL SELECT 'dim_customers', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM shoppers
UNION ALL SELECT 'dim_customers', 'not_null', 'email', count(*) FILTER (WHERE email IS NULL) FROM shoppers
UNION ALL SELECT 'dim_customers', 'not_null', 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM shoppers
UNION ALL SELECT 'dim_customers', 'not_null', 'country', count(*) FILTER (WHERE country IS NULL) FROM shoppers
UNION ALL SELECT 'dim_customers', 'max_length', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 10) FROM shoppers
UNION ALL SELECT 'dim_customers', 'max_length', 'name', count(*) FILTER (WHERE length(name) > 100) FROM shoppers
UNION ALL SELECT 'dim_customers', 'max_length', 'email', count(*) FILTER (WHERE length(email) > 100) FROM shoppers
UNION ALL SELECT 'dim_customers', 'max_length', 'country', count(*) FILTER (WHERE length(country) > 50) FROM shoppers
"""

VALIDATE_PURCHASES = """
WITH v AS (
  SELECT transaction_id, loaded_at, count(*) AS occurrences, max(customer_id) AS customer_id,
         max(transaction_date) AS transaction_date, max(order_value) AS order_value,
         max(items_count) AS items_count, max(category) AS category
  FROM purchases GROUP BY transaction_id, loaded_at),
f AS (
  SELECT v.*, max(loaded_at) OVER (PARTITION BY transaction_id) AS latest,
         customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) AS unknown
  FROM v),
r AS (
  SELECT transaction_id, loaded_at, occurrences, unnest([
    CASE WHEN occurrences > 1 THEN 'repeated_row' END,
    CASE WHEN loaded_at < latest THEN 'superseded' END,
    CASE WHEN customer_id IS NULL THEN 'null_customer' END,
    CASE WHEN transaction_date IS NULL THEN 'null_date' END,
    CASE WHEN order_value IS NULL THEN 'null_value' END,
    CASE WHEN items_count IS NULL THEN 'null_items' END,
    CASE WHEN unknown THEN 'unknown_customer' END,
    CASE WHEN length(transaction_id) > 10 THEN 'id_too_long' END,
    CASE WHEN length(category) > 50 THEN 'category_too_long' END]) AS rule
  FROM f)
SELECT transaction_id, loaded_at, rule, occurrences FROM r WHERE rule IS NOT NULL
"""

LATE_ARRIVALS = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - CAST(transaction_date AS DATE) > 1) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - CAST(transaction_date AS DATE)) AS INTEGER) AS max_lag_days
FROM purchases GROUP BY 1
"""

SHOPPER_VERSION_HISTORY = """
WITH v AS (SELECT DISTINCT customer_id, name, email, signup_date, country, updated_at FROM shoppers),
e AS (SELECT customer_id, count(*) AS versions, min(updated_at) AS first_update, max(updated_at) AS last_update,
             arg_min({'email': email, 'country': country, 'name': name}, updated_at) AS f,
             arg_max({'email': email, 'country': country, 'name': name}, updated_at) AS l
      FROM v GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, versions, first_update, last_update,
       f.email IS DISTINCT FROM l.email AS email_changed,
       f.country IS DISTINCT FROM l.country AS country_changed,
       f.name IS DISTINCT FROM l.name AS name_changed
FROM e
"""

EXPORT_TRANSACTIONS_CSV = _with(BASE_CTES, """
SELECT transaction_id, customer_id, transaction_date, order_value, items_count, category FROM clean_purchases""")
EXPORT_CUSTOMERS_CSV = _with(BASE_CTES, """
SELECT customer_id, nullif(name, '') AS name, nullif(email, '') AS email, signup_date, nullif(country, '') AS country
FROM current_shoppers""")
WRITE_SEGMENTS_CSV = CUSTOMER_SEGMENTS
STAR_SCHEMA_LOAD = _with(SEGMENT_CTES + """,
dim AS (SELECT * FROM customer_segments
        WHERE name IS NOT NULL AND email IS NOT NULL AND signup_date IS NOT NULL AND country IS NOT NULL
          AND length(customer_id) <= 10 AND length(name) <= 100 AND length(email) <= 100 AND length(country) <= 50)""", """
SELECT transaction_id, customer_id, transaction_date, order_value, items_count, category FROM clean_purchases
WHERE customer_id IN (SELECT customer_id FROM dim) AND items_count IS NOT NULL
  AND length(transaction_id) <= 10 AND length(category) <= 50""")
TABLE_LAYOUT = _with(SEGMENT_CTES + """,
dim AS (SELECT * FROM customer_segments
        WHERE name IS NOT NULL AND email IS NOT NULL AND signup_date IS NOT NULL AND country IS NOT NULL
          AND length(customer_id) <= 10 AND length(name) <= 100 AND length(email) <= 100 AND length(country) <= 50)""", """
SELECT transaction_id, customer_id, transaction_date, order_value, items_count, category,
       date_trunc('month', transaction_date)::DATE AS transaction_month FROM clean_purchases
WHERE customer_id IN (SELECT customer_id FROM dim) AND items_count IS NOT NULL
  AND length(transaction_id) <= 10 AND length(category) <= 50""")

REFERENCE_SQL.update({
    "constraint_audit": CONSTRAINT_AUDIT,
    "validate_purchases": VALIDATE_PURCHASES,
    "late_arrivals": LATE_ARRIVALS,
    "shopper_version_history": SHOPPER_VERSION_HISTORY,
    "export_transactions_csv": EXPORT_TRANSACTIONS_CSV,
    "export_customers_csv": EXPORT_CUSTOMERS_CSV,
    "write_segments_csv": WRITE_SEGMENTS_CSV,
    "star_schema_load": STAR_SCHEMA_LOAD,
    "table_layout": TABLE_LAYOUT,
})

NET_REVENUE_MONTHLY = _with(BASE_CTES + """,
counted AS (
  SELECT a.transaction_id, a.kind, a.amount
  FROM (SELECT transaction_id, lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')) AS kind, amount,
               row_number() OVER (PARTITION BY adjustment_id ORDER BY loaded_at DESC) AS rn FROM order_adjustments) a
  WHERE rn = 1 AND kind IN ('discount', 'refund') AND amount IS NOT NULL),
orders AS (
  SELECT *, (SELECT coalesce(sum(amount), 0) FROM counted c WHERE c.transaction_id = p.transaction_id AND kind = 'discount') AS off,
         (SELECT coalesce(sum(amount), 0) FROM counted c WHERE c.transaction_id = p.transaction_id AND kind = 'refund') AS back,
         transaction_id IN (SELECT transaction_id FROM counted WHERE kind = 'refund' AND transaction_id IS NOT NULL) AS refunded
  FROM clean_purchases p)""", """
SELECT date_trunc('month', transaction_date)::DATE AS month_start, category, count(*) AS orders,
       sum(order_value) AS gross_spend, sum(off) AS discounts, sum(back) AS refunds,
       count(*) FILTER (WHERE refunded) AS refunded_orders, sum(order_value - off - back) AS net_spend
FROM orders GROUP BY ALL""")

ACTIVE_BASE_MONTHLY = _with(BASE_CTES + """,
ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(transaction_date)) + INTERVAL 1 MONTH, (SELECT r FROM ref), INTERVAL 1 MONTH)) AS m
  FROM clean_purchases),
states AS (
  SELECT m, customer_id,
         bool_or(transaction_date >= m - INTERVAL 2160 HOUR AND transaction_date < m) AS active,
         bool_or(transaction_date >= m - INTERVAL 1 MONTH - INTERVAL 2160 HOUR AND transaction_date < m - INTERVAL 1 MONTH) AS was_active,
         bool_or(transaction_date < m - INTERVAL 1 MONTH) AS known
  FROM ends, clean_purchases GROUP BY ALL)""", """
SELECT m::DATE AS as_of, count(*) FILTER (WHERE active) AS active_customers,
       count(*) FILTER (WHERE active AND NOT known) AS first_time,
       count(*) FILTER (WHERE active AND NOT was_active AND known) AS reactivated,
       count(*) FILTER (WHERE was_active AND NOT active) AS lapsed
FROM states GROUP BY m""")

CAMPAIGN_MAILING_LIST = _with(SEGMENT_CTES + """,
refusing AS (
  SELECT customer_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY chosen_at DESC) AS rn FROM contact_choices)
  WHERE rn = 1 AND opted_out),
addresses AS (
  SELECT customer_id, translate(regexp_replace(email, '^\\s+|\\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
  FROM current_shoppers)""", """
SELECT address AS email, customer_id, s.name, s.country, customer_segment, monetary_spend
FROM customer_segments s JOIN addresses USING (customer_id)
WHERE address <> '' AND address NOT IN (SELECT address FROM addresses JOIN refusing USING (customer_id) WHERE address IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY monetary_spend DESC, customer_id) = 1""")

REFERENCE_SQL.update({
    "net_revenue_monthly": NET_REVENUE_MONTHLY,
    "active_base_monthly": ACTIVE_BASE_MONTHLY,
    "campaign_mailing_list": CAMPAIGN_MAILING_LIST,
})
