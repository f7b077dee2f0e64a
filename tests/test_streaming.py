"""Streaming jobs: several micro-batches and a restart give the batch result."""

import os
import shutil
import time

from pyspark.sql import functions as F

from ledgerline.operators import audit as au
from ledgerline.operators import events as ev
from ledgerline.operators import objects as ob
from ledgerline.streaming import audit as saudit
from ledgerline.streaming import objects as sobjects
from ledgerline.streaming import rollup as srollup
from ledgerline.streaming.relay import wait_all
from ledgerline.streaming.sources import folder_stream


class Landing:
    """A table cut into files by ranges of one column, landed file by file."""

    def __init__(self, spark, df, order_col, root, parts=3):
        self.spark, self.schema = spark, df.schema
        self.staged, self.folder = root / "staged", root / "landing"
        df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(str(self.staged))
        self.files = sorted(p for p in self.staged.iterdir() if p.name.startswith("part-"))
        self.folder.mkdir()

    def land(self, count):
        """Copy the next files in order, each with a later modification time."""
        for path in self.files[:count]:
            target = self.folder / path.name
            shutil.copy(path, target)
            stamp = time.time() + len(list(self.folder.iterdir()))
            os.utime(target, (stamp, stamp))
        self.files = self.files[count:]

    def stream(self):
        return folder_stream(self.spark, str(self.folder), self.schema, max_files_per_trigger=1)


def run_with_restart(landing, start):
    """Run on the first file, stop, then restart over the remaining files."""
    landing.land(1)
    wait_all([start(landing.stream())])
    landing.land(len(landing.files))
    wait_all([start(landing.stream())])


def test_streamed_rollup_equals_batch_rollup(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    landing = Landing(spark, events, "inserted_at", tmp_path)
    states, ckpt = str(tmp_path / "states"), str(tmp_path / "ckpt")
    run_with_restart(landing, lambda s: srollup.start_rollup(s, states, ckpt))
    streamed = srollup.serve_rollup(spark, states).collect()
    assert sorted(streamed) == sorted(ev.daily_rollup_exact(events).collect())


def test_streamed_audit_equals_batch_audit(spark, sf001, tmp_path):
    versions = spark.read.parquet(f"{sf001}/account_versions.parquet")
    log, audit, ckpt = (str(tmp_path / name) for name in ("log", "audit", "ckpt"))
    # Files by user and by hash land writes late and mix old with new ones.
    landing = Landing(spark, versions.withColumn("place", F.xxhash64("version_id")), "place", tmp_path, parts=4)
    run_with_restart(landing, lambda s: saudit.start_field_audit(s.drop("place"), log, audit, ckpt))
    streamed = saudit.audited_changes(spark, audit).collect()
    assert sorted(streamed, key=str) == sorted(au.field_changes(versions).select(*au.AUDIT_COLUMNS).collect(), key=str)


def test_late_and_repeated_writes_correct_the_audit(spark, tmp_path):
    log, audit = str(tmp_path / "log"), str(tmp_path / "audit")
    schema = "version_id BIGINT, user_id BIGINT, updated_at TIMESTAMP_NTZ, changed_by STRING, name STRING, email STRING, role STRING"

    def audited(batch_id, *writes):
        rows = [(v, u, None, "x", name, None, role) for v, u, name, role in writes]
        saudit.audit_batch(spark.createDataFrame(rows, schema), batch_id, log, audit)
        return {(r.version_id, r.field_changed, r.old_value, r.new_value)
                for r in saudit.audited_changes(spark, audit).collect()}

    assert audited(0, (30, 1, "c", "r"), (10, 1, "a", "r")) == {(30, "name", "a", "c")}
    # Write 20 comes late: write 30 changed the name from its value, not from that of write 10.
    late = {(20, "name", "a", "b"), (30, "name", "b", "c")}
    assert audited(1, (20, 1, "b", "r"), (5, 2, "z", None)) == late
    assert audited(1, (20, 1, "b", "r"), (5, 2, "z", None)) == late  # the batch is replayed
    assert audited(2, (20, 1, "b", "r")) == late                     # the write is delivered again
    # An earlier insert makes the former first write an update; equal values now cancel a change.
    assert audited(3, (1, 1, "a", "q"), (25, 1, "c", "r")) == {
        (10, "role", "q", "r"), (20, "name", "a", "b"), (25, "name", "b", "c")}
    assert audited(4) == audited(5)


def test_streamed_object_view_equals_current_objects(spark, sf001, tmp_path):
    versions = spark.read.parquet(f"{sf001}/object_versions.parquet")
    landing = Landing(spark, versions, "version_id", tmp_path)
    vdir, view, ckpt = str(tmp_path / "versions"), str(tmp_path / "view"), str(tmp_path / "ckpt")
    run_with_restart(landing, lambda s: sobjects.start_object_view(s, vdir, view, ckpt))
    assert sorted(sobjects.serve_current(spark, view).collect()) == sorted(ob.current_objects(versions).collect())
    assert spark.read.parquet(vdir).count() == versions.count()


def test_compaction_folds_states_and_later_batches_still_count(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    landing = Landing(spark, events, "inserted_at", tmp_path)
    states, ckpt, compacted = str(tmp_path / "states"), str(tmp_path / "ckpt"), str(tmp_path / "compacted")
    landing.land(1)
    wait_all([srollup.start_rollup(landing.stream(), states, ckpt)])
    assert srollup.compact(spark, states, compacted) >= 0
    landing.land(len(landing.files))
    wait_all([srollup.start_rollup(landing.stream(), states, ckpt)])
    served = srollup.serve_rollup(spark, states, compacted).collect()
    assert sorted(served) == sorted(ev.daily_rollup_exact(events).collect())
    srollup.compact(spark, states, compacted)
    assert sorted(srollup.serve_rollup(spark, states, compacted).collect()) == sorted(served)


def test_object_view_survives_a_stopped_batch_and_compaction(spark, tmp_path):
    vdir, view, compacted = (str(tmp_path / name) for name in ("versions", "view", "compacted"))
    schema = "version_id BIGINT, key STRING, minute INT, is_delete_marker BOOLEAN, size_bytes BIGINT, body STRING"

    def batch(*rows):
        df = spark.createDataFrame(list(rows), schema)
        return df.withColumn("last_modified", F.timestamp_seconds(F.col("minute") * 60)).drop("minute")

    def served(root=None):
        return {r.key: r.body for r in sobjects.serve_current(spark, view, root).collect()}

    sobjects.apply_batch(batch((1, "a", 1, False, 1, "x"), (2, "b", 2, False, 1, "y")), 0, vdir, view)
    # The second batch stops after its first write and is replayed in full.
    second = batch((3, "a", 3, True, None, None), (4, "c", 4, False, 1, "z"))
    second.select(*ob.VERSION_COLUMNS).write.parquet(f"{vdir}/batch_id=1")
    assert served() == {"a": "x", "b": "y"}
    sobjects.apply_batch(second, 1, vdir, view)
    assert served() == {"b": "y", "c": "z"}
    assert sobjects.compact(spark, view, compacted) == 1
    # An older entry that arrives late replaces neither a newer one nor a delete marker.
    sobjects.apply_batch(batch((0, "a", 0, False, 1, "old"), (5, "b", 9, False, 1, "new")), 2, vdir, view)
    assert served(compacted) == served() == {"b": "new", "c": "z"}
    assert sobjects.compact(spark, view, compacted) == 2
    assert served(compacted) == {"b": "new", "c": "z"}
