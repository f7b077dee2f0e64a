"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight schedule over training time from 0 to 1.  Its
integral gives the source's share of all words; the source's cumulative
demand, inverted, turns a place in the source's (shuffled) words into the
time at which they are trained on.  Sorting by that time interleaves all
sources as the schedules ask.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_PASSES = 3
ROWS_PER_RANGE = 20_000
Schedule = Sequence[tuple[float, float]]  # (time, weight) knots, linear between them


def word_count(text: Column | str) -> Column:
    """Number of words of a text: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def area(schedule: Schedule) -> float:
    """Integral of a schedule."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def targets(sizes: dict, weights: dict, most_passes: float = MOST_PASSES) -> dict:
    """Words to take from each source, all sizes in total.

    Shares follow the weights; a source stops at ``most_passes`` times its
    size, and what it leaves is shared among the others by weight.
    """
    left, capped = float(sum(sizes.values())), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in capped}
        total = sum(rest.values())
        shares = {s: left * w / total for s, w in rest.items()} if total else dict.fromkeys(rest, 0.0)
        over = [s for s, share in shares.items() if share > most_passes * sizes[s]]
        if not over:
            return capped | shares
        for source in over:
            capped[source] = float(most_passes * sizes[source])
            left -= capped[source]


SEGMENTS = "array<struct<before double, start double, span double, w0 double, w1 double>>"


def _segments(schedule: Schedule) -> list[tuple]:
    """The parts of a schedule that have weight, each with the area before it."""
    out, before = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        here = (t1 - t0) * (w0 + w1) / 2
        if here > 0:
            out.append((before, float(t0), float(t1 - t0), float(w0), float(w1)))
        before += here
    return out


def _time(passed: Column) -> Column:
    """The time at which the area ``passed`` of the schedule in ``segments`` has gone by."""
    part = F.element_at(F.filter("segments", lambda s: s["before"] <= passed), -1)
    w0, slope, needed = part["w0"], part["w1"] - part["w0"], (passed - part["before"]) / part["span"]
    # The root of w0*x + slope*x*x/2 = needed, in the form that also serves slope = 0.
    root = F.sqrt(F.greatest(w0 * w0 + 2 * slope * needed, F.lit(0.0))) + w0
    return part["start"] + part["span"] * F.when(root > 0, F.least(2 * needed / root, F.lit(1.0))).otherwise(0.0)


def positions(docs: DataFrame, schedule_of: Callable[[int, str | None], Schedule], id_column: str = "doc_id",
              text: str = "text", source: str = "source", most_passes: int = MOST_PASSES,
              keep: Sequence[str] = ()) -> DataFrame:
    """When each row is trained on: ``size``, ``source_size``, ``target``, ``start`` and ``times`` (one per pass).

    ``schedule_of(rank, source)`` gives the schedule of the source at that
    place by code point, null last.  Rows of a source come in a random order
    that depends on their id and size alone.  A pass over a row is taken if its
    middle word lies within the source's target, so each source's words differ
    from its target by at most half a text.  ``start`` counts the words before
    the row in its source's order.  ``keep`` names more columns to carry along.  The number of sources must fit the driver, as each one has a
    schedule of its own; their rows are never gathered.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"),
                        word_count(text).alias("size"), *keep).withColumn("draw", F.xxhash64("id", "size", F.lit(7)))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = {r["source"]: r["size"] for r in totals}
    schedules = {name: schedule_of(rank, name) for rank, name in enumerate(sizes)}
    areas = {name: area(s) for name, s in schedules.items()}
    wanted = targets(sizes, areas, most_passes)
    plan = spark.createDataFrame(
        [(rank, r["source"], r["size"], wanted[r["source"]], areas[r["source"]], -(-r["rows"] // ROWS_PER_RANGE),
          _segments(schedules[r["source"]])) for rank, r in enumerate(totals)],
        f"rank int, name string, source_size bigint, target double, area double, ranges bigint, segments {SEGMENTS}")
    # One row per source, which the driver already holds.
    joined = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
    # Words before each row of its source: those of earlier ranges of the random order, then those in its range.
    ranged = joined.withColumn("range", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("ranges")))
    by_range = ranged.groupBy("rank", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("rank").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = by_range.select("rank", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = (Window.partitionBy("rank", "range").orderBy("draw", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (ranged.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(before, ["rank", "range"]))
    start = F.col("before") + F.col("inside")
    middle = start + F.col("size") / 2
    taken = F.filter(F.array(*[middle + F.lit(n) * F.col("source_size") for n in range(most_passes)]),
                     lambda at: (at < F.col("target")) & (F.col("size") > 0))
    times = F.transform(taken, lambda at: _time(at / F.col("target") * F.col("area")))
    return placed.select("id", "source", "size", "source_size", "target", start.alias("start"), times.alias("times"), *keep)


def interleave(placed: DataFrame) -> DataFrame:
    """The mix in training order: every reading of every row, with its ``time`` and the ``words_before`` it.

    ``placed`` has the columns of :func:`positions`.  ``words_before`` counts
    the words of all sources that are trained on earlier.
    """
    readings = placed.select("id", "source", "start", "size", F.explode("times").alias("time"))
    slices = -(-readings.count() // ROWS_PER_RANGE)
    sliced = readings.withColumn("slice", F.floor(F.col("time") * F.lit(slices)))
    # One row per slice of the training time, so this window stays small.
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy("slice").agg(F.sum("size").alias("words"))
              .select("slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")))
    inside = (Window.partitionBy("slice").orderBy("time", "id", "source", "start")
              .rowsBetween(Window.unboundedPreceding, -1))
    words_before = F.col("before") + F.coalesce(F.col("inside"), F.lit(0))
    return (sliced.withColumn("inside", F.sum("size").over(inside)).join(before, "slice")
            .select("id", "source", "start", "size", "time", words_before.alias("words_before")))


def curriculum(docs: DataFrame, schedule_of: Callable[[int, str | None], Schedule], id_column: str = "doc_id",
               text: str = "text", source: str = "source", most_passes: int = MOST_PASSES) -> DataFrame:
    """The rows in training order, each as often as the mix takes it; columns stay as they are."""
    packed = docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    placed = positions(packed, schedule_of, id_column, text, source, most_passes, keep=["_row"])
    ordered = placed.select("_row", "id", F.explode("times").alias("time"))
    return ordered.repartitionByRange("time", "id").sortWithinPartitions("time", "id").select("_row.*")
