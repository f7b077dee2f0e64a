"""Retail transactions: profiling, ordered repair, catalogue fill and reports.

The repairs run in a fixed order, each seeing the previous one: unit price,
item from the catalogue, total, quantity; then incomplete rows are dropped.
All of it is column expressions plus one equi-join against the catalogue of
unambiguous (category, price) keys, so it runs as narrow stages around a
single join that adaptive execution may turn into a broadcast once the
catalogue's real size is known.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.time import date_literal
from ledgerline.operators.numbering import number_rows

# Header names of the retail CSV as exported, in file order, with types.
RETAIL_CSV_SCHEMA = T.StructType([
    T.StructField("Transaction ID", T.StringType()),
    T.StructField("Customer ID", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Item", T.StringType()),
    T.StructField("Price Per Unit", T.DoubleType()),
    T.StructField("Quantity", T.DoubleType()),
    T.StructField("Total Spent", T.DoubleType()),
    T.StructField("Payment Method", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Transaction Date", T.DateType()),
    T.StructField("Discount Applied", T.BooleanType()),
])

CLEAN_COLUMNS = ["transaction_id", "customer_id", "category", "item", "price_per_unit",
                 "quantity", "total_spent", "payment_method", "location",
                 "transaction_date", "discount_applied"]
REQUIRED = ("quantity", "total_spent", "price_per_unit", "category")
STAGES = ("raw", "price_filled", "item_filled", "total_filled", "quantity_filled", "cleaned")


def snake_case(name: str) -> str:
    """Trim, turn each whitespace run into '_', lower-case; camelCase stays."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def column_name_map(columns: list[str]) -> list[tuple[int, str, str]]:
    """(position, original, normalised) per column; raises on a collision."""
    mapping = [(i + 1, c, snake_case(c)) for i, c in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, original, normalised in mapping:
        if normalised in seen:
            raise ValueError(f"columns {seen[normalised]!r} and {original!r} both normalise to {normalised!r}")
        seen[normalised] = original
    return mapping


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to snake_case; raises on a collision."""
    return df.toDF(*[n for _, _, n in column_name_map(df.columns)])


def price_missing(price: Column | str = "price_per_unit") -> Column:
    """A price is missing when NULL or NaN."""
    price = F.col(price) if isinstance(price, str) else price
    return price.isNull() | F.isnan(price)


def price_present(price: Column | str = "price_per_unit") -> Column:
    """A price is present when neither NULL nor NaN."""
    return ~price_missing(price)


def missing_rows(df: DataFrame, column: str, kind: str = "null") -> DataFrame:
    """Rows whose ``column`` is 'null', 'empty' (text ''), 'nan' (floats) or 'present'.

    Each test applies only to the types it makes sense for: an empty-text
    test on a number, or a NaN test on text, selects nothing.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    is_float = isinstance(dtype, (T.DoubleType, T.FloatType))
    tests = {
        "null": c.isNull(),
        "empty": (c == F.lit("")) if isinstance(dtype, T.StringType) else F.lit(False),
        "nan": F.isnan(c) if is_float else F.lit(False),
        "present": (c.isNotNull() & ~F.isnan(c)) if is_float else c.isNotNull(),
    }
    return df.where(tests[kind])


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-n), else any ``n``."""
    return (df.orderBy(*order) if order else df).limit(n)


def fill_price(df: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) price = total / quantity to 2 places, quantity non-zero."""
    qty, total = F.col("quantity"), F.col("total_spent")
    repairable = price_missing() & qty.isNotNull() & total.isNotNull() & (qty != 0)
    return df.withColumn("price_per_unit",
                         F.when(repairable, F.round(F.try_divide(total, qty), 2))
                         .otherwise(F.col("price_per_unit")))


def item_catalog(priced: DataFrame) -> DataFrame:
    """Distinct (category, item, price) among rows with a known item."""
    return (priced.where(F.col("item").isNotNull())
            .select("category", "item", "price_per_unit").distinct())


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return (catalog.where(F.col("category").isNotNull() & price_present())
            .groupBy("category", "price_per_unit")
            .agg(F.count(F.lit(1)).alias("item_count"), F.min("item").alias("catalog_item")))


def unambiguous_keys(catalog: DataFrame) -> DataFrame:
    """Catalogue keys (category, price) that name exactly one item."""
    return _catalog_keys(catalog).where(F.col("item_count") == 1).drop("item_count")


def ambiguous_keys(catalog: DataFrame) -> DataFrame:
    """Catalogue keys that name two or more items, with those items."""
    return (catalog.where(F.col("category").isNotNull() & price_present())
            .groupBy("category", "price_per_unit")
            .agg(F.sort_array(F.collect_set("item")).alias("items"))
            .withColumn("item_count", F.size("items").cast("bigint"))
            .where(F.col("item_count") >= 2))


def fill_item(priced: DataFrame, catalog: DataFrame) -> DataFrame:
    """A missing item takes the catalogue's item when its key is unambiguous.

    Only keys with one item join, so the row count never changes; NULL and
    NaN keys never match.  Rows that have an item, or no key, are not shuffled.
    """
    lacking = F.col("item").isNull() & F.col("category").isNotNull() & price_present()
    filled = (priced.where(lacking).join(unambiguous_keys(catalog), ["category", "price_per_unit"], "left")
              .withColumn("item", F.col("catalog_item")))
    return priced.where(~lacking).unionByName(filled.select(*priced.columns))


def fill_total(df: DataFrame) -> DataFrame:
    """Missing total = price x quantity to 2 places."""
    price, qty, total = F.col("price_per_unit"), F.col("quantity"), F.col("total_spent")
    repairable = total.isNull() & price_present() & qty.isNotNull()
    return df.withColumn("total_spent", F.when(repairable, F.round(price * qty, 2)).otherwise(total))


def fill_quantity(df: DataFrame) -> DataFrame:
    """Missing quantity = total / price to 2 places, price non-zero (still a double)."""
    price, qty, total = F.col("price_per_unit"), F.col("quantity"), F.col("total_spent")
    repairable = qty.isNull() & total.isNotNull() & price_present() & (price != 0)
    return df.withColumn("quantity",
                         F.when(repairable, F.round(F.try_divide(total, price), 2)).otherwise(qty))


def complete() -> Column:
    """A row is complete when total, price and category are present and the quantity is an integer once truncated."""
    return (F.col("quantity").try_cast("int").isNotNull() & F.col("total_spent").isNotNull()
            & price_present() & F.col("category").isNotNull())


def repaired(raw: DataFrame) -> DataFrame:
    """Repairs 1 to 4 in order, quantity still a double, no row dropped."""
    priced = fill_price(normalize_column_names(raw))
    return fill_quantity(fill_total(fill_item(priced, item_catalog(priced))))


def clean_retail(raw: DataFrame) -> DataFrame:
    """Repaired rows that are complete, with quantity truncated to an integer."""
    return (repaired(raw)
            .withColumn("quantity", F.col("quantity").try_cast("int"))
            .where(complete())
            .select(*CLEAN_COLUMNS))


def rejects(raw: DataFrame) -> DataFrame:
    """Rows cleaning drops, after repairs 1 to 4, with the first failing reason."""
    reason = (F.when(F.col("quantity").try_cast("int").isNull(), "missing_quantity")
              .when(F.col("total_spent").isNull(), "missing_total")
              .when(price_missing(), "missing_price")
              .when(F.col("category").isNull(), "missing_category"))
    return (repaired(raw).where(~complete())
            .select("transaction_id", "customer_id", "category", "item", "price_per_unit",
                    "quantity", "total_spent", reason.alias("reason")))


# --- profiles -------------------------------------------------------------

def _gaps(name: str, value: Column, kind: T.DataType, keep: Column | None = None) -> list[Column]:
    """A column's name and its NULL, empty-text and NaN values among the rows to ``keep``."""
    counted = lambda test: F.count_if(test if keep is None else keep & test)
    none = F.lit(0).cast("bigint")
    return [F.lit(name).alias("column_name"), counted(value.isNull()).alias("null_count"),
            (counted(value == F.lit("")) if isinstance(kind, T.StringType) else none).alias("empty_count"),
            (counted(F.isnan(value)) if isinstance(kind, (T.DoubleType, T.FloatType)) else none).alias("nan_count")]


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Per column: NULL values, empty text (text columns) and NaN (double columns)."""
    df = normalize_column_names(raw)
    rows = [F.struct(*_gaps(f.name, F.col(f.name), f.dataType)) for f in df.schema.fields]
    return df.agg(F.array(*rows).alias("p")).select(F.inline("p"))


def missing_value_profile_by_stage(raw: DataFrame) -> DataFrame:
    """The missing-value profile after each cleaning step, in one scan.

    Every stage's version of the repaired columns is kept side by side in
    one wide row, so a single aggregation profiles all six stages.
    """
    df = normalize_column_names(raw)
    priced = fill_price(df.withColumn("_raw_price", F.col("price_per_unit")))
    itemed = fill_item(priced.withColumn("_priced_item", F.col("item")), item_catalog(priced))
    totalled = fill_total(itemed.withColumn("_pre_total", F.col("total_spent")))
    quantified = fill_quantity(totalled.withColumn("_pre_qty", F.col("quantity")))
    wide = quantified.withColumn("_keep", complete())
    base = [c for c in df.columns]

    def stage_view(stage: str) -> list[Column]:
        cols = {c: F.col(c) for c in base}
        if stage == "raw":
            cols.update(price_per_unit=F.col("_raw_price"), item=F.col("_priced_item"),
                        total_spent=F.col("_pre_total"), quantity=F.col("_pre_qty"))
        elif stage == "price_filled":
            cols.update(item=F.col("_priced_item"), total_spent=F.col("_pre_total"),
                        quantity=F.col("_pre_qty"))
        elif stage == "item_filled":
            cols.update(total_spent=F.col("_pre_total"), quantity=F.col("_pre_qty"))
        elif stage == "total_filled":
            cols.update(quantity=F.col("_pre_qty"))
        elif stage == "cleaned":
            cols.update(quantity=F.col("quantity").try_cast("int"))
        return [cols[c].alias(c) for c in base]

    kinds = {f.name: f.dataType for f in df.schema.fields}
    rows = [F.struct(F.lit(stage).alias("stage"),
                     *_gaps(name, value, kinds[name], F.col("_keep") if stage == "cleaned" else None))
            for stage in STAGES for name, value in zip(base, stage_view(stage))]
    return wide.agg(F.array(*rows).alias("p")).select(F.inline("p"))


def missing_patterns(raw: DataFrame) -> DataFrame:
    """Joint-gap counts of raw rows and how many rows cleaning drops, in one scan."""
    df = normalize_column_names(raw)
    qty, total = F.col("_raw_qty"), F.col("_raw_total")
    raw_price_missing = price_missing("_raw_price")
    recoverable = raw_price_missing & qty.isNotNull() & total.isNotNull() & (qty != 0)
    # The drop decision does not depend on the item, so the catalogue join is not needed.
    repaired_cols = fill_quantity(fill_total(fill_price(df.withColumns(
        {"_raw_price": F.col("price_per_unit"), "_raw_qty": F.col("quantity"),
         "_raw_total": F.col("total_spent")}))))
    return repaired_cols.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(raw_price_missing).alias("price_missing"),
        F.count_if(recoverable).alias("price_recoverable"),
        F.count_if(F.col("item").isNull()).alias("item_missing"),
        F.count_if(qty.isNull()).alias("quantity_missing"),
        F.count_if(total.isNull()).alias("total_missing"),
        F.count_if(qty.isNull() & total.isNull()).alias("quantity_and_total_missing"),
        F.count_if(raw_price_missing & qty.isNull()).alias("price_and_quantity_missing"),
        F.count_if(~complete()).alias("dropped_by_cleaning"))


def missing_share(raw: DataFrame) -> DataFrame:
    """Percentage of rows missing each column (NULL, or NaN for doubles)."""
    df = normalize_column_names(raw)
    structs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull() | F.isnan(c) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) \
            else c.isNull()
        structs.append(F.struct(F.lit(field.name).alias("column_name"),
                                F.try_divide(F.count_if(missing) * F.lit(100.0),
                                             F.count(F.lit(1))).cast("double").alias("missing_percent")))
    return df.agg(F.array(*structs).alias("p")).select(F.inline("p"))


NUMERIC = ("price_per_unit", "quantity", "total_spent")


def _stats_rows(df: DataFrame, stats: list[tuple[str, callable]]) -> DataFrame:
    values = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in NUMERIC}
    aggs = []
    for name, fn in stats:
        aggs.append(F.struct(F.lit(name).alias("statistic"),
                             *[fn(values[c]).cast("double").alias(c) for c in NUMERIC]))
    return df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def summary_stats(raw: DataFrame) -> DataFrame:
    """count, mean, stddev, min, approximate quartiles, max; NULL and NaN ignored."""
    df = normalize_column_names(raw)
    return _stats_rows(df, [
        ("count", F.count), ("mean", F.avg), ("stddev", F.stddev_samp), ("min", F.min),
        ("25%", lambda v: F.percentile_approx(v, 0.25, 10000)),
        ("50%", lambda v: F.percentile_approx(v, 0.5, 10000)),
        ("75%", lambda v: F.percentile_approx(v, 0.75, 10000)),
        ("max", F.max)])


def describe_stats(clean: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min, max of the cleaned numeric columns."""
    return _stats_rows(clean, [("count", F.count), ("mean", F.avg), ("stddev", F.stddev_samp),
                               ("min", F.min), ("max", F.max)])


# --- reports --------------------------------------------------------------

def _avg_spend(clean: DataFrame, key: Column | str, name: str) -> DataFrame:
    key_col = F.col(key) if isinstance(key, str) else key
    # Exact decimal mean, so the half-up rounding does not depend on summation order.
    mean = F.avg(F.col("total_spent").cast("decimal(30,10)"))
    return (clean.groupBy(key_col.alias(name))
            .agg(F.round(mean, 2).cast("double").alias("total_spent_avg")))


def category_quantities(clean: DataFrame) -> DataFrame:
    """Total quantity per category (text groups as stored, NULL its own group)."""
    return clean.groupBy("category").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def top_categories(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most quantity; ties broken by name."""
    return category_quantities(clean).orderBy(F.desc("total_quantity"), F.asc_nulls_last("category")).limit(k)


def avg_spend_by_payment(clean: DataFrame) -> DataFrame:
    """Average spend per payment method, highest first."""
    return _avg_spend(clean, "payment_method", "payment_method").orderBy(F.desc("total_spent_avg"))


def avg_spend_by_location(clean: DataFrame) -> DataFrame:
    """Average spend per location, highest first."""
    return _avg_spend(clean, "location", "location").orderBy(F.desc("total_spent_avg"))


def calendar_features(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Adds day_of_week (1 = Sunday) and transaction_month."""
    return df.withColumns({"day_of_week": F.dayofweek(date_col), "transaction_month": F.month(date_col)})


def avg_spend_by_weekday(clean: DataFrame) -> DataFrame:
    """Average spend per day of the week, in weekday order."""
    return _avg_spend(clean, F.dayofweek("transaction_date"), "day_of_week").orderBy("day_of_week")


def avg_spend_by_month(clean: DataFrame) -> DataFrame:
    """Average spend per month number, all years pooled."""
    return _avg_spend(clean, F.month("transaction_date"), "transaction_month").orderBy("transaction_month")


def customer_lifetime_value(clean: DataFrame) -> DataFrame:
    """Unrounded total spend per customer."""
    return clean.groupBy("customer_id").agg(F.sum("total_spent").alias("CLV"))


def top_customers(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime value; ties broken by id."""
    return customer_lifetime_value(clean).orderBy(F.desc("CLV"), F.asc_nulls_last("customer_id")).limit(k)


REPORTS = {
    "top_categories": (top_categories, "category", "total_quantity"),
    "avg_spend_by_payment": (avg_spend_by_payment, "payment_method", "total_spent_avg"),
    "avg_spend_by_location": (avg_spend_by_location, "location", "total_spent_avg"),
    "avg_spend_by_weekday": (avg_spend_by_weekday, "day_of_week", "total_spent_avg"),
    "avg_spend_by_month": (avg_spend_by_month, "transaction_month", "total_spent_avg"),
    "top_customers": (top_customers, "customer_id", "CLV"),
}


def as_long_report(name: str, report: DataFrame) -> DataFrame:
    """A report as (report, group_key, value) rows."""
    _, key, value = REPORTS[name]
    return report.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("group_key"),
                         F.col(value).cast("double").alias("value"))


def purchase_measures(clean: DataFrame) -> DataFrame:
    """Per customer: last purchase date, number of purchases and their total, rounded half up to cents."""
    total = F.round(F.sum(F.col("total_spent").cast("decimal(30,10)")), 2).cast("double")
    return clean.groupBy("customer_id").agg(F.max("transaction_date").alias("last_date"),
                                            F.count(F.lit(1)).alias("frequency"), total.alias("monetary"))


def score_customers(measures: DataFrame) -> DataFrame:
    """Recency, frequency and value of every customer with scores from 1 to 5.

    A score is 1 plus the fifths of all customers who are strictly worse on
    that measure.  ``measures`` should be stored, as it is read several times.
    """
    customers, newest = measures.agg(F.count(F.lit(1)), F.max("last_date")).first()
    out = measures.withColumn("recency_days", F.date_diff(F.lit(newest).cast("date"), "last_date"))
    # Missing dates sort first, as the worst.
    for name, measure in (("recency", "last_date"), ("frequency", "frequency"), ("monetary", "monetary")):
        placed = number_rows(measures.select(F.col(measure).alias("_value"), "customer_id"),
                             ["_value", "customer_id"], "_place", 0)
        score = (F.floor(F.min("_place") * 5 / F.lit(customers)) + 1).cast("int")
        scores = placed.groupBy("_value").agg(score.alias(f"{name}_score"))
        out = out.join(scores, F.col(measure).eqNullSafe(F.col("_value")), "left").drop("_value")
    return out.select("customer_id", "recency_days", "frequency", "monetary", "recency_score", "frequency_score",
                      "monetary_score")


def recommend_items(clean: DataFrame, cutoff: str | date, k: int = 5) -> DataFrame:
    """The ``k`` items each customer is most likely to buy next, learned from purchases before ``cutoff``.

    An item's likelihood is the customer's purchases in its category times
    the item's share of all purchases there.  Customers of few items are
    filled up with the items sold most.
    """
    bought = clean.where((F.col("transaction_date") < date_literal(cutoff)) & F.col("customer_id").isNotNull()
                         & F.col("item").isNotNull())
    in_category = Window.partitionBy("category")
    # No customer needs more than the first k items of a category.
    leading = (bought.groupBy("category", "item").agg(F.count(F.lit(1)).alias("sold"))
               .withColumn("share", F.col("sold") / F.sum("sold").over(in_category))
               .withColumn("place", F.row_number().over(in_category.orderBy(F.desc("sold"), "item")))
               .where(F.col("place") <= k))
    habits = bought.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("purchases"))
    liked = habits.join(leading, "category").select(
        "customer_id", "item", (F.col("purchases") * F.col("share")).alias("score"))
    most_sold = bought.groupBy("item").agg(F.count(F.lit(1)).alias("sold")).orderBy(F.desc("sold"), "item").limit(k)
    fillers = F.array(*[F.struct(F.lit(r.item).alias("item"), F.lit(-float(place)).alias("score"))
                        for place, r in enumerate(most_sold.collect())])
    filled = habits.select("customer_id").distinct().select(
        "customer_id", F.inline(fillers.cast("array<struct<item: string, score: double>>")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    return (liked.unionByName(filled).groupBy("customer_id", "item").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "item"))
