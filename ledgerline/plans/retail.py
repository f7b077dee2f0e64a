"""Retail jobs over the ``retail_txns`` table: repair, profiles and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import retail as rt
from ledgerline.session import new_run_dir
from ledgerline.sources.files import checkpoint_table, read_csv, write_table
from ledgerline.sources.tables import read_table

RETAIL = "retail_txns"


def load_retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw retail transactions table."""
    return read_table(spark, tables_dir, RETAIL)


def read_retail_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported retail CSV under its declared 11-column schema."""
    return read_csv(spark, path, rt.RETAIL_CSV_SCHEMA)


def persist_clean(spark: SparkSession, raw: DataFrame, run_dir: str) -> DataFrame:
    """Clean once and keep the result as a table the reports read."""
    return checkpoint_table(spark, rt.clean_retail(raw), f"{run_dir}/clean")


def clean_retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired, complete retail rows, persisted for the reports."""
    return persist_clean(spark, load_retail(spark, tables_dir), new_run_dir(spark, "clean-retail"))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.clean_retail(load_retail(spark, tables_dir))


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known (category, item, price) combinations after the price repair."""
    raw = load_retail(spark, tables_dir)
    return rt.item_catalog(rt.fill_price(rt.normalize_column_names(raw)))


def ambiguous_catalog_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue keys (category, price) that name more than one item."""
    raw = load_retail(spark, tables_dir)
    return rt.ambiguous_keys(rt.item_catalog(rt.fill_price(rt.normalize_column_names(raw))))


def retail_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the cleaning drops, with the first reason each fails."""
    return rt.rejects(load_retail(spark, tables_dir))


def category_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity sold per category of the cleaned table."""
    return rt.category_quantities(_clean(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five categories with the most quantity sold."""
    return rt.top_categories(_clean(spark, tables_dir))


def avg_spend_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average spend per transaction per payment method."""
    return rt.avg_spend_by_payment(_clean(spark, tables_dir))


def avg_spend_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average spend per transaction per location."""
    return rt.avg_spend_by_location(_clean(spark, tables_dir))


def avg_spend_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average spend per transaction per day of the week (1 = Sunday)."""
    return rt.avg_spend_by_weekday(_clean(spark, tables_dir))


def avg_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average spend per transaction per calendar month, all years pooled."""
    return rt.avg_spend_by_month(_clean(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per customer."""
    return rt.customer_lifetime_value(_clean(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime value."""
    return rt.top_customers(_clean(spark, tables_dir))


def retail_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six reports from one persisted clean table.

    The reports are computed in one job over the persisted table and written
    each to its own folder (``report=<name>``), then read back as one long
    result.
    """
    run = new_run_dir(spark, "retail-reports")
    clean = persist_clean(spark, load_retail(spark, tables_dir), run)
    parts = [rt.as_long_report(name, report(clean)) for name, (report, _, _) in rt.REPORTS.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    path = f"{run}/reports"
    write_table(combined, path, partition_by=["report"])
    return spark.read.parquet(path).select("report", "group_key", "value")


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty-text and NaN counts per raw column."""
    return rt.missing_value_profile(load_retail(spark, tables_dir))


def missing_value_profile_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The missing-value profile after each cleaning step."""
    return rt.missing_value_profile_by_stage(load_retail(spark, tables_dir))


def missing_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint-gap counts of the raw rows and the rows cleaning drops."""
    return rt.missing_patterns(load_retail(spark, tables_dir))


def missing_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of raw rows missing each column."""
    return rt.missing_share(load_retail(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min, approximate quartiles and max of the raw numbers."""
    return rt.summary_stats(load_retail(spark, tables_dir))


def describe_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of the cleaned numbers."""
    return rt.describe_stats(_clean(spark, tables_dir))


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table's header names mapped to snake_case; fails on a collision."""
    columns = load_retail(spark, tables_dir).columns
    entries = [F.struct(F.lit(position).cast("int").alias("position"), F.lit(original).alias("original_name"),
                        F.lit(normalized).alias("normalized_name"))
               for position, original, normalized in rt.column_name_map(columns)]
    # Built from literals on the JVM side: the schema is metadata, not data.
    return spark.range(1).select(F.inline(F.array(*entries)))


# --- DuckDB statements of the same results ----------------------------------

_PRICE_OK = "(price_per_unit IS NOT NULL AND NOT isnan(price_per_unit))"
_ROUND2 = "round(CAST({} AS DECIMAL(38,10)), 2)::DOUBLE"

REPAIRED_RETAIL_SQL = f"""
WITH p AS (
  SELECT * REPLACE (CASE WHEN NOT {_PRICE_OK} AND quantity IS NOT NULL AND total_spent IS NOT NULL
                              AND quantity <> 0
                         THEN {_ROUND2.format('total_spent / quantity')} ELSE price_per_unit END AS price_per_unit)
  FROM retail_txns
), cat AS (
  SELECT DISTINCT category, item, price_per_unit FROM p WHERE item IS NOT NULL
), keys AS (
  SELECT category AS k_category, price_per_unit AS k_price, min(item) AS catalog_item FROM cat
  WHERE category IS NOT NULL AND {_PRICE_OK} GROUP BY 1, 2 HAVING count(*) = 1
), i AS (
  SELECT p.* REPLACE (coalesce(p.item, k.catalog_item) AS item)
  FROM p LEFT JOIN keys k ON p.category = k.k_category AND p.price_per_unit = k.k_price
), t AS (
  SELECT * REPLACE (CASE WHEN total_spent IS NULL AND {_PRICE_OK} AND quantity IS NOT NULL
                         THEN {_ROUND2.format('price_per_unit * quantity')} ELSE total_spent END AS total_spent)
  FROM i
)
SELECT * REPLACE (CASE WHEN quantity IS NULL AND total_spent IS NOT NULL AND {_PRICE_OK} AND price_per_unit <> 0
                       THEN {_ROUND2.format('total_spent / price_per_unit')} ELSE quantity END AS quantity)
FROM t
"""

_COMPLETE = f"quantity IS NOT NULL AND total_spent IS NOT NULL AND {_PRICE_OK} AND category IS NOT NULL"

CLEAN_RETAIL_SQL = f"""
SELECT transaction_id, customer_id, category, item, price_per_unit, CAST(trunc(quantity) AS INTEGER) AS quantity,
       total_spent, payment_method, location, transaction_date, discount_applied
FROM ({REPAIRED_RETAIL_SQL}) WHERE {_COMPLETE}
"""

RETAIL_REJECTS_SQL = f"""
SELECT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
       CASE WHEN quantity IS NULL THEN 'missing_quantity' WHEN total_spent IS NULL THEN 'missing_total'
            WHEN NOT {_PRICE_OK} THEN 'missing_price' ELSE 'missing_category' END AS reason
FROM ({REPAIRED_RETAIL_SQL}) WHERE NOT ({_COMPLETE})
"""

ITEM_CATALOG_SQL = """
SELECT DISTINCT category, item, price_per_unit FROM (
  SELECT * REPLACE (CASE WHEN (price_per_unit IS NULL OR isnan(price_per_unit)) AND quantity IS NOT NULL
                              AND total_spent IS NOT NULL AND quantity <> 0
                         THEN round(CAST(total_spent / quantity AS DECIMAL(38,10)), 2)::DOUBLE
                         ELSE price_per_unit END AS price_per_unit) FROM retail_txns)
WHERE item IS NOT NULL
"""

AMBIGUOUS_CATALOG_KEYS_SQL = f"""
SELECT category, price_per_unit, list_sort(list(item)) AS items, count(*) AS item_count
FROM ({ITEM_CATALOG_SQL}) WHERE category IS NOT NULL AND {_PRICE_OK}
GROUP BY 1, 2 HAVING count(*) >= 2
"""

_AVG2 = "round(CAST(avg(total_spent) AS DECIMAL(38,10)), 2)::DOUBLE AS total_spent_avg"

CATEGORY_QUANTITIES_SQL = f"SELECT category, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM ({CLEAN_RETAIL_SQL}) GROUP BY 1"
AVG_SPEND_BY_PAYMENT_SQL = f"SELECT payment_method, {_AVG2} FROM ({CLEAN_RETAIL_SQL}) GROUP BY 1"
AVG_SPEND_BY_LOCATION_SQL = f"SELECT location, {_AVG2} FROM ({CLEAN_RETAIL_SQL}) GROUP BY 1"
AVG_SPEND_BY_WEEKDAY_SQL = (f"SELECT CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week, {_AVG2} "
                            f"FROM ({CLEAN_RETAIL_SQL}) GROUP BY 1")
AVG_SPEND_BY_MONTH_SQL = (f"SELECT CAST(month(transaction_date) AS INTEGER) AS transaction_month, {_AVG2} "
                          f"FROM ({CLEAN_RETAIL_SQL}) GROUP BY 1")
CUSTOMER_LIFETIME_VALUE_SQL = f"SELECT customer_id, sum(total_spent) AS CLV FROM ({CLEAN_RETAIL_SQL}) GROUP BY 1"

MISSING_PATTERNS_SQL = f"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE price_per_unit IS NULL OR isnan(price_per_unit)) AS price_missing,
  count(*) FILTER (WHERE (price_per_unit IS NULL OR isnan(price_per_unit)) AND quantity IS NOT NULL
                   AND total_spent IS NOT NULL AND quantity <> 0) AS price_recoverable,
  count(*) FILTER (WHERE item IS NULL) AS item_missing,
  count(*) FILTER (WHERE quantity IS NULL) AS quantity_missing,
  count(*) FILTER (WHERE total_spent IS NULL) AS total_missing,
  count(*) FILTER (WHERE quantity IS NULL AND total_spent IS NULL) AS quantity_and_total_missing,
  count(*) FILTER (WHERE (price_per_unit IS NULL OR isnan(price_per_unit)) AND quantity IS NULL)
    AS price_and_quantity_missing,
  count(*) - (SELECT count(*) FROM ({CLEAN_RETAIL_SQL})) AS dropped_by_cleaning
FROM retail_txns
"""

DESCRIBE_STATS_SQL = f"""
WITH c AS ({CLEAN_RETAIL_SQL})
SELECT 'count' AS statistic, count(price_per_unit)::DOUBLE, count(quantity)::DOUBLE, count(total_spent)::DOUBLE FROM c
UNION ALL SELECT 'mean', avg(price_per_unit), avg(quantity), avg(total_spent) FROM c
UNION ALL SELECT 'stddev', stddev_samp(price_per_unit), stddev_samp(quantity), stddev_samp(total_spent) FROM c
UNION ALL SELECT 'min', min(price_per_unit), min(quantity)::DOUBLE, min(total_spent) FROM c
UNION ALL SELECT 'max', max(price_per_unit), max(quantity)::DOUBLE, max(total_spent) FROM c
"""


def _profile_sql() -> str:
    text_cols = ["transaction_id", "customer_id", "category", "item", "payment_method", "location"]
    double_cols = ["price_per_unit", "quantity", "total_spent"]
    parts = []
    for c in rt.CLEAN_COLUMNS:
        empty = f"count(*) FILTER (WHERE {c} = '')" if c in text_cols else "0"
        nan = f"count(*) FILTER (WHERE isnan({c}))" if c in double_cols else "0"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                     f"CAST({empty} AS BIGINT) AS empty_count, CAST({nan} AS BIGINT) AS nan_count FROM retail_txns")
    return "\nUNION ALL ".join(parts)


def _share_sql() -> str:
    double_cols = ["price_per_unit", "quantity", "total_spent"]
    parts = []
    for c in rt.CLEAN_COLUMNS:
        cond = f"{c} IS NULL OR isnan({c})" if c in double_cols else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {cond}) / count(*) "
                     f"AS missing_percent FROM retail_txns")
    return "\nUNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = _profile_sql()
MISSING_SHARE_SQL = _share_sql()

TOP_CATEGORIES_SQL = f"""
SELECT category, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM ({CLEAN_RETAIL_SQL})
GROUP BY 1 ORDER BY total_quantity DESC, category ASC NULLS LAST LIMIT 5
"""
TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, sum(total_spent) AS CLV FROM ({CLEAN_RETAIL_SQL})
GROUP BY 1 ORDER BY CLV DESC, customer_id ASC NULLS LAST LIMIT 10
"""
RETAIL_REPORTS_SQL = f"""
SELECT 'top_categories' AS report, category AS group_key, CAST(total_quantity AS DOUBLE) AS value
FROM ({TOP_CATEGORIES_SQL})
UNION ALL SELECT 'avg_spend_by_payment', payment_method, total_spent_avg FROM ({AVG_SPEND_BY_PAYMENT_SQL})
UNION ALL SELECT 'avg_spend_by_location', location, total_spent_avg FROM ({AVG_SPEND_BY_LOCATION_SQL})
UNION ALL SELECT 'avg_spend_by_weekday', CAST(day_of_week AS VARCHAR), total_spent_avg FROM ({AVG_SPEND_BY_WEEKDAY_SQL})
UNION ALL SELECT 'avg_spend_by_month', CAST(transaction_month AS VARCHAR), total_spent_avg FROM ({AVG_SPEND_BY_MONTH_SQL})
UNION ALL SELECT 'top_customers', customer_id, CLV FROM ({TOP_CUSTOMERS_SQL})
"""


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and value scores of every customer, for segmentation."""
    measures = rt.purchase_measures(_clean(spark, tables_dir))
    return rt.score_customers(checkpoint_table(spark, measures, f"{new_run_dir(spark, 'rfm')}/measures"))


CUSTOMER_RFM_SQL = f"""
WITH c AS (
  SELECT customer_id, max(transaction_date) AS last_date, count(*) AS frequency,
         CAST(round(sum(CAST(total_spent AS DECIMAL(30, 10))), 2) AS DOUBLE) AS monetary
  FROM ({CLEAN_RETAIL_SQL}) GROUP BY customer_id
)
SELECT customer_id, max(last_date) OVER () - last_date AS recency_days, frequency, monetary,
       1 + 5 * (rank() OVER (ORDER BY last_date NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS monetary_score
FROM c
"""


def recommend_items(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Five items for every customer that they are likely to buy after ``cutoff``."""
    return rt.recommend_items(clean_retail(spark, tables_dir), cutoff)
