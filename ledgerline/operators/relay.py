"""Outbox relay: pending rows, messages, sent ledger, decoding and reconciliation.

Delivery is made duplicate-safe by carrying the outbox row id in every
message, recording ids as sent only after a publish commits, and
deduplicating on id (never on content) when loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import messages as msg
from ledgerline.functions.time import ntz_epoch_micros, utc_date

OUTBOX_COLUMNS = ["id", "username", "event_type", "event_time", "sent_to_kafka"]


def pending(outbox: DataFrame) -> DataFrame:
    """Rows flagged FALSE; TRUE and NULL flags are never sent."""
    return outbox.where(F.col("sent_to_kafka") == F.lit(False))


def unsent_increment(outbox: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Pending rows whose id the sent ledger does not hold yet."""
    rows = pending(outbox)
    if ledger is not None:
        rows = rows.join(ledger.select("id"), "id", "left_anti")
    return rows


def message_fields(rows: DataFrame) -> DataFrame:
    """id, user, event and epoch-second timestamp (NULL without event_time)."""
    seconds = ntz_epoch_micros("event_time").cast("decimal(20,0)") / F.lit(1_000_000)
    return rows.select("id", F.col("username").alias("user"), F.col("event_type").alias("event"),
                       seconds.cast("decimal(20,6)").alias("timestamp"))


def message_values(fields: DataFrame) -> DataFrame:
    """UTF-8 JSON values (keys id, user, event, timestamp) with no message key."""
    value = F.to_json(F.struct("id", "user", "event", "timestamp"), {"ignoreNullFields": "false"})
    return fields.select(F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"),
                         F.col("id").alias("_id"))


def mark_sent(outbox: DataFrame, ledger: DataFrame) -> DataFrame:
    """The outbox with every id of the sent ledger flagged TRUE."""
    sent = ledger.select("id").distinct().withColumn("_sent", F.lit(True))
    return (outbox.join(sent, "id", "left")
            .withColumn("sent_to_kafka", F.when(F.col("_sent"), F.lit(True)).otherwise(F.col("sent_to_kafka")))
            .select(*OUTBOX_COLUMNS))


def status_counts(outbox: DataFrame) -> DataFrame:
    """Rows and oldest event per delivery state: pending, sent or unknown."""
    state = (F.when(F.col("sent_to_kafka").isNull(), "unknown")
             .when(F.col("sent_to_kafka"), "sent").otherwise("pending"))
    return (outbox.groupBy(state.alias("state"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("oldest_event_time")))


def decode(messages: DataFrame, nullable: tuple[str, ...] = ()) -> DataFrame:
    """Messages with their decoded fields and rejection reason (NULL if valid).

    ``nullable`` lists text fields that may be JSON null (see
    :func:`ledgerline.functions.messages.rejection_reason`).
    """
    v = msg.parsed_value(F.col("value"))
    return messages.select(
        "msg_partition", "msg_offset", "msg_time",
        msg.message_id(v).alias("id"),
        F.try_variant_get(v, "$.user", "string").alias("username"),
        F.try_variant_get(v, "$.event", "string").alias("event_type"),
        msg.epoch_seconds_floor(v).alias("event_time"),
        msg.rejection_reason(v, nullable).alias("reason"))


def valid_logins(decoded: DataFrame) -> DataFrame:
    """Decoded messages that can be loaded."""
    return decoded.where(F.col("reason").isNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Decoded messages that cannot be loaded, with the reason."""
    return decoded.where(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "reason")



def deliveries(decoded: DataFrame) -> DataFrame:
    """Per integer id: number of messages and their time span."""
    return (decoded.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("msg_time").alias("first_msg_time"),
                 F.max("msg_time").alias("last_msg_time")))


def duplicate_deliveries(decoded: DataFrame) -> DataFrame:
    """Ids delivered two or more times."""
    return deliveries(decoded).where(F.col("deliveries") >= 2)


def reconcile(outbox: DataFrame, decoded: DataFrame) -> DataFrame:
    """Compare outbox flags with deliveries: ok, duplicated, unflagged, lost, orphan."""
    delivered = deliveries(decoded).select("id", "deliveries")
    flags = outbox.select("id", F.col("sent_to_kafka").alias("flag"), F.lit(True).alias("_in_outbox"))
    joined = (flags.join(delivered, "id", "full_outer")
              .where((F.col("flag") == F.lit(True)) | F.col("deliveries").isNotNull()))
    n = F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_in_outbox").isNull(), "orphan")
              .when(n == 0, "lost")
              .when(~F.coalesce(F.col("flag"), F.lit(False)), "unflagged")
              .when(n > 1, "duplicated").otherwise("ok"))
    return joined.select("id", "flag", n.alias("deliveries"), status.alias("status"))


def delivery_latency(outbox: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per UTC day of the outbox event: ids delivered and the delay to first delivery.

    The delay runs from the row's event_time, read as UTC, to the publish
    time of the first message carrying its id.
    """
    first = (decoded.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.min("msg_time").alias("first_msg_time")))
    rows = (outbox.where(F.col("event_time").isNotNull()).select("id", "event_time")
            .join(first, "id", "inner"))
    delay_micros = F.unix_micros("first_msg_time") - ntz_epoch_micros("event_time")
    # Whole microseconds are summed exactly; only the final ratio is a double.
    return (rows.groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("delivered_ids"), F.sum(delay_micros).alias("_sum"),
                 F.max(delay_micros).alias("_max"))
            .select("event_date", "delivered_ids",
                    (F.col("_sum") / F.col("delivered_ids") / F.lit(1e6)).alias("avg_delay_seconds"),
                    (F.col("_max") / F.lit(1e6)).alias("max_delay_seconds")))


# Age buckets of the backlog monitor, as (label, lower bound in hours).
BACKLOG_AGE_BUCKETS = [("under_1h", 0), ("1h_to_1d", 1), ("1d_to_7d", 24), ("over_7d", 168)]


def backlog_age(outbox: DataFrame, as_of_utc: Column) -> DataFrame:
    """Pending rows by age at ``as_of``: how long they have waited to be sent.

    Rows without an event time are counted in their own 'unknown' bucket.
    """
    hours = (F.unix_micros(as_of_utc) - ntz_epoch_micros("event_time")) / F.lit(3_600_000_000)
    bucket = F.when(F.col("event_time").isNull(), "unknown")
    for label, lower in reversed(BACKLOG_AGE_BUCKETS):
        bucket = bucket.when(hours >= lower, label)
    bucket = bucket.otherwise("future")
    return (pending(outbox).groupBy(bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("lowest_id"),
                 F.min("event_time").alias("oldest_event_time")))


def lost(outbox: DataFrame, decoded: DataFrame) -> DataFrame:
    """Outbox rows flagged as sent whose id no message carries."""
    return outbox.where("sent_to_kafka").join(decoded.where(F.col("id").isNotNull()).select("id"), "id", "left_anti")


def daily_logins(logins: DataFrame) -> DataFrame:
    """Logins and distinct users per UTC day and event type."""
    return (logins.groupBy(utc_date("event_time").alias("login_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("username").alias("users")))
