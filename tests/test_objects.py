from datetime import datetime, timedelta, timezone

from ledgerline.operators import objects as ob

UTC = timezone.utc
VERSIONS = ("version_id BIGINT, key STRING, last_modified TIMESTAMP, is_delete_marker BOOLEAN, "
            "size_bytes BIGINT, body STRING")
T = datetime(2024, 1, 10, tzinfo=UTC)


def versions(spark, rows):
    return spark.createDataFrame([(v, k, T + timedelta(seconds=s), m, len(b or ""), None if m else b)
                                  for v, k, s, m, b in rows], VERSIONS)


ROWS = [
    (1, "a.txt", 0, False, "v1"), (2, "a.txt", 5, False, "v2"), (3, "a.txt", 5, False, "v3"),  # tie: id 3 wins
    (4, "gone", 0, False, "x"), (5, "gone", 9, True, None),
    (6, "late", 9, False, "new"), (7, "late", 1, False, "old"),                                 # older, later id
    (8, "empty", 0, False, ""),
    (9, "back", 0, True, None), (10, "back", 3, False, "again"),
]


def test_current_view_inventory_and_existence(spark):
    df = versions(spark, ROWS)
    current = {r.key: (r.version_id, r.body) for r in ob.current_objects(df).collect()}
    assert current == {"a.txt": (3, "v3"), "late": (6, "new"), "empty": (8, ""), "back": (10, "again")}
    inventory = {r.key: r.size_bytes for r in ob.object_inventory(df).collect()}
    assert inventory["empty"] == 0 and "gone" not in inventory
    exists = {r.key: r.exists_now for r in ob.objects_exist(df).collect()}
    assert exists == {"a.txt": True, "gone": False, "late": True, "empty": True, "back": True}


def test_history_previous_and_expiry(spark):
    df = versions(spark, ROWS)
    ranks = {r.version_id: r.version_rank for r in ob.version_history(df).collect()}
    assert (ranks[3], ranks[2], ranks[1]) == (1, 2, 3) and 5 not in ranks and ranks[4] == 1
    previous = {r.key: r.body for r in ob.previous_version(df).collect()}
    assert previous == {"a.txt": "v2", "late": "old"}
    expired = {r.version_id: r.expired for r in ob.expire_versions(df, T + timedelta(days=3, seconds=5)).collect()}
    assert expired[2] and expired[1] and not expired[6]


def test_hot_key_with_many_versions(spark):
    rows = [(i, "state/heartbeat.json", i, False, f"beat {i}") for i in range(1, 2001)]
    df = versions(spark, rows).repartition(8)
    (row,) = ob.current_objects(df).collect()
    assert row.version_id == 2000
    (prev,) = ob.previous_version(df).collect()
    assert prev.version_id == 1999


def test_glob_reads_current_objects(spark):
    df = versions(spark, [(1, "reports/2024/a.csv", 0, False, "x"), (2, "reports/a.csv", 0, False, "y"),
                          (3, "reports/2024/b.csv", 0, False, "z"), (4, "reports/2024/b.csv", 1, True, None)])
    keys = [r.key for r in ob.objects_matching(ob.current_objects(df), "reports/*/*.csv").collect()]
    assert keys == ["reports/2024/a.csv"]
