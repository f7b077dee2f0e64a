import math
from datetime import date

import pytest

from ledgerline.operators import retail as rt

RAW = ("transaction_id STRING, customer_id STRING, category STRING, item STRING, price_per_unit DOUBLE, "
       "quantity DOUBLE, total_spent DOUBLE, payment_method STRING, location STRING, "
       "transaction_date DATE, discount_applied BOOLEAN")


def raw(spark, rows):
    full = [(f"T{i}", "C1", cat, item, price, qty, total, "Cash", "Online", date(2024, 1, 7), None)
            for i, (cat, item, price, qty, total) in enumerate(rows)]
    return spark.createDataFrame(full, RAW)


def test_repairs_run_in_order(spark):
    df = raw(spark, [
        ("Food", "Apple", None, 3.0, 10.0),       # price 3.33
        ("Food", "Pear", 2.5, 4.0, None),         # total 10.0
        ("Food", "Plum", 4.0, None, 11.0),        # quantity 2.75 -> 2
        ("Food", "Kiwi", 5.0, None, None),        # dropped, still feeds the catalogue
        ("Food", None, float("nan"), 0.0, 5.0),   # price stays missing, dropped
        ("Food", None, 5.0, 1.0, 5.0),            # item from the catalogue: Kiwi
    ])
    clean = {r.transaction_id: r for r in rt.clean_retail(df).collect()}
    assert clean["T0"].price_per_unit == 3.33
    assert clean["T1"].total_spent == 10.0
    assert (clean["T2"].quantity, clean["T2"].total_spent) == (2, 11.0)
    assert "T3" not in clean and "T4" not in clean
    assert clean["T5"].item == "Kiwi"
    rejects = {r.transaction_id: r.reason for r in rt.rejects(df).collect()}
    assert rejects == {"T3": "missing_quantity", "T4": "missing_price"}


def test_ambiguous_key_is_not_filled_and_rows_are_kept(spark):
    df = raw(spark, [("Toys", "Ball", 2.0, 1.0, 2.0), ("Toys", "Yoyo", 2.0, 1.0, 2.0),
                     ("Toys", None, 2.0, 1.0, 2.0), ("Toys", None, 2.0, 1.0, 2.0)])
    clean = rt.clean_retail(df).collect()
    assert len(clean) == 4
    assert [r.item for r in clean if r.transaction_id in ("T2", "T3")] == [None, None]
    (key,) = rt.ambiguous_keys(rt.item_catalog(rt.fill_price(df))).collect()
    assert (key.items, key.item_count) == (["Ball", "Yoyo"], 2)


def test_half_up_rounding_of_repaired_price(spark):
    df = raw(spark, [("Food", "Fig", None, 8.0, 25.0)])  # 3.125 -> 3.13
    (row,) = rt.clean_retail(df).collect()
    assert row.price_per_unit == 3.13


def test_profiles_count_null_empty_and_nan(spark):
    df = raw(spark, [("", "A", float("nan"), None, 1.0), (None, "B", 1.0, 1.0, None)])
    prof = {r.column_name: r for r in rt.missing_value_profile(df).collect()}
    assert (prof["category"].null_count, prof["category"].empty_count) == (1, 1)
    assert prof["price_per_unit"].nan_count == 1 and prof["quantity"].null_count == 1
    share = {r.column_name: r.missing_percent for r in rt.missing_share(df).collect()}
    assert share["price_per_unit"] == 50.0
    stages = rt.missing_value_profile_by_stage(df).collect()
    assert {r.stage for r in stages} == set(rt.STAGES) and len(stages) == 6 * 11


def test_normalised_names_and_collisions(spark):
    assert rt.snake_case("  Price  Per\tUnit ") == "price_per_unit"
    assert rt.snake_case("customerID") == "customerid"
    with pytest.raises(ValueError):
        rt.column_name_map(["Total Spent", "total_spent"])


def test_csv_read_under_declared_schema(spark, tmp_path):
    path = tmp_path / "retail.csv"
    header = ",".join(f.name for f in rt.RETAIL_CSV_SCHEMA.fields)
    path.write_text(header + "\nT1,C1,Food,Apple,,3,10.0,Cash,Online,2024-01-07,True\n")
    from ledgerline.plans.retail import read_retail_csv
    df = rt.normalize_column_names(read_retail_csv(spark, str(path)))
    (row,) = df.collect()
    assert df.columns == rt.CLEAN_COLUMNS
    assert row.price_per_unit is None and row.quantity == 3.0 and row.discount_applied is True


def test_summary_and_describe(spark):
    df = raw(spark, [("Food", "A", float(p), 1.0, 1.0) for p in range(1, 101)] + [("Food", "A", float("nan"), 1.0, 1.0)])
    stats = {r.statistic: r for r in rt.summary_stats(df).collect()}
    assert stats["count"].price_per_unit == 100.0
    assert abs(stats["50%"].price_per_unit - 50.0) <= 1.0
    desc = {r.statistic: r for r in rt.describe_stats(rt.clean_retail(df.limit(1))).collect()}
    assert desc["stddev"].price_per_unit is None or math.isnan(desc["stddev"].price_per_unit)


def test_summary_quartiles_are_within_one_percent_of_exact_ranks(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/retail_txns.parquet")
    stats = {r.statistic: r for r in rt.summary_stats(raw).collect()}
    for column in rt.NUMERIC:
        values = sorted(v for (v,) in raw.select(column).collect() if v is not None and not math.isnan(v))
        n = len(values)
        assert stats["count"][column] == n
        assert stats["min"][column] == values[0] and stats["max"][column] == values[-1]
        for label, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            got = stats[label][column]
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * (n - 1)) for r in ranks) <= 0.01 * n + 1


def test_stage_profiles_equal_profiles_of_each_stage(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/retail_txns.parquet")
    priced = rt.fill_price(rt.normalize_column_names(raw))
    itemed = rt.fill_item(priced, rt.item_catalog(priced)).select(*rt.CLEAN_COLUMNS)
    totalled = rt.fill_total(itemed)
    quantified = rt.fill_quantity(totalled)
    stages = {"raw": raw, "price_filled": priced.select(*rt.CLEAN_COLUMNS), "item_filled": itemed,
              "total_filled": totalled, "quantity_filled": quantified, "cleaned": rt.clean_retail(raw)}
    expected = sorted((stage, r.column_name, r.null_count, r.empty_count, r.nan_count)
                      for stage, df in stages.items() for r in rt.missing_value_profile(df).collect())
    got = sorted(tuple(r) for r in rt.missing_value_profile_by_stage(raw).collect())
    assert got == expected


@pytest.fixture
def sales(spark):
    """Seven cleaned sales with totals that are easy to add up by hand."""
    rows = [("T1", "C1", "Food", "Fig", 5.0, 2, 10.0, "Cash", "Online", date(2024, 1, 7)),       # a Sunday
            ("T2", "C1", "Food", "Fig", 5.0, 4, 20.0, "Card", "Online", date(2024, 1, 8)),
            ("T3", "C2", "Toys", "Ball", 3.0, 6, 18.0, "Cash", "In-store", date(2023, 1, 2)),
            ("T4", "C2", "Toys", None, 0.5, 1, 0.5, "Card", "In-store", date(2024, 2, 4)),
            ("T5", "C3", "Arts", "Ink", 1.0, 7, 7.0, "Cash", None, date(2024, 2, 5)),
            ("T6", None, "Food", "Fig", 5.0, 1, 5.0, "Card", None, date(2024, 3, 10)),
            ("T7", "C4", "Wood", "Oak", 9.5, 1, 9.51, None, "Online", None)]
    return spark.createDataFrame(rows, "transaction_id STRING, customer_id STRING, category STRING, item STRING, "
                                       "price_per_unit DOUBLE, quantity INT, total_spent DOUBLE, payment_method STRING, "
                                       "location STRING, transaction_date DATE")


def test_quantity_reports(sales):
    assert {tuple(r) for r in rt.category_quantities(sales).collect()} == {
        ("Food", 7), ("Toys", 7), ("Arts", 7), ("Wood", 1)}
    assert [tuple(r) for r in rt.top_categories(sales, 2).collect()] == [("Arts", 7), ("Food", 7)]


def test_average_spend_reports(sales):
    assert [tuple(r) for r in rt.avg_spend_by_payment(sales).collect()] == [
        ("Cash", 11.67), (None, 9.51), ("Card", 8.5)]
    # Online 39.51 / 3 = 13.17; in store 18.5 / 2; without a location 12 / 2.
    assert [tuple(r) for r in rt.avg_spend_by_location(sales).collect()] == [
        ("Online", 13.17), ("In-store", 9.25), (None, 6.0)]
    # Sunday 15.5 / 3 = 5.1667; Monday 45 / 3.
    assert [tuple(r) for r in rt.avg_spend_by_weekday(sales).collect()] == [(None, 9.51), (1, 5.17), (2, 15.0)]
    # January of both years 48 / 3; February 7.5 / 2.
    assert [tuple(r) for r in rt.avg_spend_by_month(sales).collect()] == [
        (None, 9.51), (1, 16.0), (2, 3.75), (3, 5.0)]


def test_customer_reports(sales):
    assert {tuple(r) for r in rt.customer_lifetime_value(sales).collect()} == {
        ("C1", 30.0), ("C2", 18.5), ("C3", 7.0), (None, 5.0), ("C4", 9.51)}
    assert [tuple(r) for r in rt.top_customers(sales, 2).collect()] == [("C1", 30.0), ("C2", 18.5)]


def test_patterns_of_missing_values(spark):
    df = raw(spark, [("Food", "Fig", None, 2.0, 4.0),    # price can be computed
                     ("Food", None, None, None, 4.0),    # dropped: neither price nor quantity
                     ("Food", None, 2.0, None, None),    # dropped: neither quantity nor total
                     (None, "Fig", 2.0, 1.0, 2.0),       # dropped: no category
                     ("Food", "Fig", 2.0, 1.0, 2.0)])
    assert rt.missing_patterns(df).first().asDict() == {
        "rows": 5, "price_missing": 2, "price_recoverable": 1, "item_missing": 2, "quantity_missing": 2,
        "total_missing": 1, "quantity_and_total_missing": 1, "price_and_quantity_missing": 1,
        "dropped_by_cleaning": 3}
