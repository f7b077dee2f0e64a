import csv
from datetime import datetime
from ledgerline.streaming.ingest import start_file_drop_etl
from ledgerline.streaming.relay import wait_all
from ledgerline.streaming.sources import folder_stream

ARRIVALS = "path STRING, arrived_at TIMESTAMP, size_bytes BIGINT, body STRING"


def arrivals(spark, files):
    t = datetime(2025, 3, 1, 10)
    return spark.createDataFrame([(p, t, len(b), b) for p, b in files], ARRIVALS)


FILES = [
    ("incoming/sales_2025-03-01_10:00:00.csv",
     "order_id,product,amount,date\n1,laptop,10,2025-01-01\n2,Laptop,5,2025-01-02\n3, laptop,5,2025-01-02\n"
     "4,\"laptop, x\",5,2025-01-03\n5,,5,2025-01-03\n\n6,telephone,7,2025-01-04\n"),
    ("incoming/sales_2025-03-01_11:00:00.csv", "date,product,order_id,amount,store_id\n2025-02-01,telephone,9,99,S1\n"),
    ("incoming/sales_2025-03-01_12:00:00.csv", "order_id,item,amount,date\n1,laptop,10,2025-01-01\n"),
    ("incoming/sales_2025-03-01_13:00:00.csv", "order_id,product,amount,date\n"),
    ("incoming/sales_2030-03-01_13:00:00.csv", "order_id,product,amount,date\n1,laptop,1,2025-01-01\n"),
    ("archive/sales_2025-03-01_10:00:00.csv", "order_id,product,amount,date\n1,laptop,1,2025-01-01\n"),
    ("incoming/Sales_2025-03-01_10:00:00.csv", "order_id,product,amount,date\n1,laptop,1,2025-01-01\n"),
    ("incoming/sales_2025-03-01_10:00:00_filter.csv", "order_id,product,amount,date\n1,laptop,1,2025-01-01\n"),
]


def test_streaming_etl_publishes_outputs_and_archives(spark, tmp_path):
    landing = tmp_path / "landing"
    arrivals(spark, FILES[:2]).write.parquet(str(landing / "1"))
    bucket, results, ledger, ckpt = (str(tmp_path / n) for n in ("bucket", "results", "ledger", "ckpt"))

    def run():
        wait_all([start_file_drop_etl(folder_stream(spark, str(landing / "*"), ARRIVALS),
                                      bucket, results, ledger, ckpt)])

    run()
    arrivals(spark, FILES[2:]).write.parquet(str(landing / "2"))
    run()   # a restart handles only the new arrivals
    out = (tmp_path / "bucket" / "incoming" / "sales_2025-03-01_10:00:00_filter.csv").read_text()
    assert out == "order_id,product,amount,date\n1,laptop,10,2025-01-01\n6,telephone,7,2025-01-04\n"
    empty = (tmp_path / "bucket" / "incoming" / "sales_2025-03-01_13:00:00_filter.csv").read_text()
    assert empty == "order_id,product,amount,date\n"
    archived = sorted(p.name for p in (tmp_path / "bucket" / "archive").iterdir())
    assert archived == ["sales_2025-03-01_10:00:00.csv", "sales_2025-03-01_11:00:00.csv",
                        "sales_2025-03-01_13:00:00.csv"]
    assert not (tmp_path / "bucket" / "incoming" / "sales_2025-03-01_12:00:00_filter.csv").exists()
    led = spark.read.parquet(ledger).collect()
    assert len(led) == 4 and sum(r.rows_kept for r in led) == spark.read.parquet(results).count() == 3


def test_a_path_arriving_twice_in_one_batch_publishes_its_latest_body(spark, tmp_path):
    from datetime import timedelta
    path = "incoming/sales_2025-03-01_10:00:00.csv"
    t = datetime(2025, 3, 1, 10)
    first = "order_id,product\n1,laptop\n"
    second = "order_id,product\n1,laptop\n2,telephone\n"
    landing = tmp_path / "landing"
    spark.createDataFrame([(path, t, len(first), first), (path, t + timedelta(minutes=5), len(second), second)],
                          ARRIVALS).repartition(2).write.parquet(str(landing / "1"))
    bucket, results, ledger = str(tmp_path / "bucket"), str(tmp_path / "results"), str(tmp_path / "ledger")
    wait_all([start_file_drop_etl(folder_stream(spark, str(landing / "*"), ARRIVALS), bucket, results, ledger,
                                  str(tmp_path / "ckpt"))])
    out = (tmp_path / "bucket" / "incoming" / "sales_2025-03-01_10:00:00_filter.csv").read_text()
    assert out == "order_id,product\n1,laptop\n2,telephone\n"
    assert spark.read.parquet(results).count() == 3 and spark.read.parquet(ledger).count() == 2
