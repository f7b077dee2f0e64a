"""Relay jobs over ``login_outbox`` (the outbox) and ``login_messages`` (the topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_instant
from ledgerline.operators import relay as rl
from ledgerline.session import new_run_dir
from ledgerline.sources.files import checkpoint_table, path_exists, write_table
from ledgerline.sources.tables import add_new_rows, read_table
from ledgerline.streaming import relay as srelay
from ledgerline.streaming.sources import folder_stream, table_stream

OUTBOX = "login_outbox"
MESSAGES = "login_messages"
TOPIC_SCHEMA = "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, topic STRING, key BINARY, value BINARY"


def pending_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows still flagged unsent: the relay's next increment."""
    return rl.pending(read_table(spark, tables_dir, OUTBOX))


PENDING_LOGINS_SQL = "SELECT * FROM login_outbox WHERE sent_to_kafka = false"


def _with_offsets(spark: SparkSession, messages: DataFrame, topic_dir: str, topic: str) -> DataFrame:
    """Messages as a stored topic holds them; offsets continue after its last one, so they stay unique across runs."""
    last = None
    if path_exists(spark, topic_dir):
        last = spark.read.parquet(topic_dir).agg(F.max("msg_offset")).first()[0]
    return messages.select(
        F.spark_partition_id().alias("msg_partition"),
        (F.lit(0 if last is None else last + 1) + F.monotonically_increasing_id()).alias("msg_offset"),
        F.current_timestamp().alias("msg_time"), F.lit(topic).alias("topic"), "key", "value")


def publish(spark: SparkSession, outbox: DataFrame, topic_dir: str, ledger_dir: str, staging_dir: str,
            topic: str = "user_logins", topic_format: str = "parquet", topic_options: dict | None = None) -> DataFrame:
    """Publish every pending, not yet recorded row once; return the messages' fields.

    The increment is materialised first, then written to the topic; only
    after that write commits are its ids appended to the sent ledger.  A
    crash in between republishes the increment, which the loader drops by
    id; a rerun after success publishes nothing.  The topic is a folder with
    the columns of a stored topic, or whatever ``topic_format`` and
    ``topic_options`` name for Spark's writer, for example ``kafka`` with
    kafka.bootstrap.servers and topic.
    """
    ledger = spark.read.parquet(ledger_dir) if path_exists(spark, ledger_dir) else None
    fields = checkpoint_table(spark, rl.message_fields(rl.unsent_increment(outbox, ledger)), staging_dir)
    messages = rl.message_values(fields)
    if topic_format == "parquet":
        write_table(_with_offsets(spark, messages, topic_dir, topic), topic_dir, mode="append")
    else:
        messages.select("key", "value").write.format(topic_format).mode("append").options(**(topic_options or {})).save()
    write_table(fields.select("id", F.current_timestamp().alias("sent_at")), ledger_dir, mode="append")
    return fields.withColumn("timestamp", F.col("timestamp").cast("double"))


def publish_pending_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the pending outbox rows as JSON messages; their fields."""
    run = new_run_dir(spark, "relay-publish")
    outbox = read_table(spark, tables_dir, OUTBOX)
    return publish(spark, outbox, f"{run}/topic", f"{run}/sent_ledger", f"{run}/increment")


PUBLISH_PENDING_LOGINS_SQL = """
SELECT id, username AS "user", event_type AS event, epoch_us(event_time) / 1e6 AS timestamp
FROM login_outbox WHERE sent_to_kafka = false
"""


def mark_sent_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbox after a publish run, published rows flagged TRUE."""
    run = new_run_dir(spark, "relay-mark")
    outbox = read_table(spark, tables_dir, OUTBOX)
    publish(spark, outbox, f"{run}/topic", f"{run}/sent_ledger", f"{run}/increment")
    return rl.mark_sent(outbox, spark.read.parquet(f"{run}/sent_ledger"))


MARK_SENT_OUTBOX_SQL = """
SELECT id, username, event_type, event_time, CASE WHEN sent_to_kafka = false THEN true ELSE sent_to_kafka END
  AS sent_to_kafka FROM login_outbox
"""


def load_messages(spark: SparkSession, messages_stream: DataFrame, run_dir: str,
                  nullable: tuple[str, ...] = ()) -> DataFrame:
    """Run the topic loader over a stream of messages to completion; the sink."""
    srelay.wait_all([srelay.start_login_loader(messages_stream, f"{run_dir}/sink", f"{run_dir}/quarantine",
                                               f"{run_dir}/checkpoints", nullable=nullable)])
    return srelay.loaded_logins(spark, f"{run_dir}/sink")


def load_login_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the sink: decoded, deduplicated by id, bad messages quarantined."""
    run = new_run_dir(spark, "relay-load")
    return load_messages(spark, table_stream(spark, tables_dir, MESSAGES), run)


_DECODED_SQL = """
WITH m AS (
  SELECT msg_partition, msg_offset, msg_time, TRY(CAST(decode(value) AS JSON)) AS j FROM login_messages
)
SELECT *, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'undecodable'
               WHEN json_type(j, '$.id') IS DISTINCT FROM 'BIGINT' AND json_type(j, '$.id') IS DISTINCT FROM 'UBIGINT'
                 THEN 'missing_id'
               WHEN json_type(j, '$.user') IS DISTINCT FROM 'VARCHAR' OR json_type(j, '$.event') IS DISTINCT FROM 'VARCHAR'
                 OR json_type(j, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(j, '$.timestamp') IS NULL
                 THEN 'missing_field' END AS reason
FROM m
"""

LOAD_LOGIN_MESSAGES_SQL = f"""
SELECT DISTINCT CAST(j->>'$.id' AS BIGINT) AS id, j->>'$.user' AS username, j->>'$.event' AS event_type,
       to_timestamp(floor(CAST(j->>'$.timestamp' AS DOUBLE))) AS event_time
FROM ({_DECODED_SQL}) WHERE reason IS NULL
"""


def login_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be loaded, with the reason."""
    return rl.quarantine(rl.decode(read_table(spark, tables_dir, MESSAGES)))


LOGIN_MESSAGE_QUARANTINE_SQL = f"SELECT msg_partition, msg_offset, reason FROM ({_DECODED_SQL}) WHERE reason IS NOT NULL"


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the topic delivered more than once, with count and time span."""
    return rl.duplicate_deliveries(rl.decode(read_table(spark, tables_dir, MESSAGES)))


DUPLICATE_DELIVERIES_SQL = f"""
SELECT CAST(j->>'$.id' AS BIGINT) AS id, count(*) AS deliveries, min(msg_time) AS first_msg_time,
       max(msg_time) AS last_msg_time
FROM ({_DECODED_SQL}) WHERE reason IS NULL OR reason <> 'undecodable' AND reason <> 'missing_id'
GROUP BY 1 HAVING count(*) >= 2
"""


def outbox_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows and oldest event per delivery state."""
    return rl.status_counts(read_table(spark, tables_dir, OUTBOX))


OUTBOX_STATUS_COUNTS_SQL = """
SELECT CASE WHEN sent_to_kafka IS NULL THEN 'unknown' WHEN sent_to_kafka THEN 'sent' ELSE 'pending' END AS state,
       count(*) AS rows, min(event_time) AS oldest_event_time
FROM login_outbox GROUP BY 1
"""


def relay_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox flags against topic deliveries, with a status per id."""
    outbox = read_table(spark, tables_dir, OUTBOX)
    return rl.reconcile(outbox, rl.decode(read_table(spark, tables_dir, MESSAGES)))


RELAY_RECONCILIATION_SQL = f"""
WITH d AS (
  SELECT CAST(j->>'$.id' AS BIGINT) AS id, count(*) AS deliveries
  FROM ({_DECODED_SQL}) WHERE reason IS NULL OR reason <> 'undecodable' AND reason <> 'missing_id' GROUP BY 1
)
SELECT coalesce(o.id, d.id) AS id, o.sent_to_kafka AS flag, coalesce(d.deliveries, 0) AS deliveries,
  CASE WHEN o.id IS NULL THEN 'orphan' WHEN coalesce(d.deliveries, 0) = 0 THEN 'lost'
       WHEN o.sent_to_kafka IS NOT TRUE THEN 'unflagged' WHEN d.deliveries > 1 THEN 'duplicated' ELSE 'ok' END AS status
FROM login_outbox o FULL OUTER JOIN d ON o.id = d.id
WHERE o.sent_to_kafka = true OR d.deliveries IS NOT NULL
"""


def relay_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: publish pending logins, consume the topic, return the sink."""
    run = new_run_dir(spark, "relay")
    outbox = read_table(spark, tables_dir, OUTBOX)
    publish(spark, outbox, f"{run}/topic", f"{run}/sent_ledger", f"{run}/increment")
    messages = folder_stream(spark, f"{run}/topic", TOPIC_SCHEMA)
    # This publisher writes a missing user or event as JSON null; such logins
    # are still delivered, byte for byte.  Only a missing time quarantines.
    return load_messages(spark, messages, f"{run}/load", nullable=("user", "event"))


RELAY_LOGINS_SQL = """
SELECT id, username, event_type, to_timestamp(floor(epoch_us(event_time) / 1e6)) AS event_time
FROM login_outbox WHERE sent_to_kafka = false AND event_time IS NOT NULL
"""


def relay_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many outbox ids reached the topic and how long the first delivery took."""
    outbox = read_table(spark, tables_dir, OUTBOX)
    return rl.delivery_latency(outbox, rl.decode(read_table(spark, tables_dir, MESSAGES)))


RELAY_DELIVERY_LATENCY_SQL = f"""
WITH f AS (
  SELECT CAST(j->>'$.id' AS BIGINT) AS id, min(msg_time) AS first_msg_time
  FROM ({_DECODED_SQL}) WHERE reason IS NULL OR reason <> 'undecodable' AND reason <> 'missing_id' GROUP BY 1
)
SELECT CAST(o.event_time AS DATE) AS event_date, count(*) AS delivered_ids,
       sum(epoch_us(f.first_msg_time) - epoch_us(o.event_time)) / count(*) / 1e6 AS avg_delay_seconds,
       max(epoch_us(f.first_msg_time) - epoch_us(o.event_time)) / 1e6 AS max_delay_seconds
FROM login_outbox o JOIN f USING (id) WHERE o.event_time IS NOT NULL GROUP BY 1
"""


def outbox_backlog_age(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Pending outbox rows by how long they have waited at ``as_of``."""
    return rl.backlog_age(read_table(spark, tables_dir, OUTBOX), utc_instant(as_of))


OUTBOX_BACKLOG_AGE_SQL = """
WITH p AS (
  SELECT *, (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(event_time)) / 3600000000.0 AS hours
  FROM login_outbox WHERE sent_to_kafka = false
)
SELECT CASE WHEN event_time IS NULL THEN 'unknown' WHEN hours >= 168 THEN 'over_7d' WHEN hours >= 24 THEN '1d_to_7d'
            WHEN hours >= 1 THEN '1h_to_1d' WHEN hours >= 0 THEN 'under_1h' ELSE 'future' END AS age_bucket,
       count(*) AS rows, min(id) AS lowest_id, min(event_time) AS oldest_event_time
FROM p GROUP BY 1
"""


def republish_lost_logins(spark: SparkSession, tables_dir: str, topic_format: str = "parquet",
                          topic_options: dict | None = None) -> DataFrame:
    """Publish again the logins that are flagged as sent but never reached the topic; their fields.

    ``topic_format`` and ``topic_options`` are those of Spark's writer, for
    example ``kafka`` with kafka.bootstrap.servers and topic.
    """
    run = new_run_dir(spark, "relay-republish")
    lost = rl.lost(read_table(spark, tables_dir, OUTBOX), rl.decode(read_table(spark, tables_dir, MESSAGES)))
    fields = checkpoint_table(spark, rl.message_fields(lost), f"{run}/lost")
    (rl.message_values(fields).select("key", "value").write.format(topic_format).mode("append")
     .options(**(topic_options or {"path": f"{run}/topic"})).save())
    return fields.withColumn("timestamp", F.col("timestamp").cast("double"))


REPUBLISH_LOST_LOGINS_SQL = f"""
SELECT id, username AS "user", event_type AS event, epoch_us(event_time) / 1e6 AS timestamp FROM login_outbox
WHERE sent_to_kafka AND id NOT IN (
  SELECT CAST(j->>'$.id' AS BIGINT) FROM ({_DECODED_SQL}) WHERE reason IS NULL OR reason = 'missing_field')
"""


def daily_login_report(spark: SparkSession, tables_dir: str, table_format: str = "parquet",
                       table_options: dict | None = None) -> DataFrame:
    """Load the topic's valid logins into a database table, each id once; logins and users per day from it."""
    options = table_options or {"path": f"{new_run_dir(spark, 'login-report')}/logins"}
    logins = rl.valid_logins(rl.decode(read_table(spark, tables_dir, MESSAGES))).dropDuplicates(["id"])
    return rl.daily_logins(add_new_rows(logins.select(*srelay.SINK_COLUMNS), "id", table_format, options))


DAILY_LOGIN_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS login_date, event_type, count(*) AS logins,
       count(DISTINCT username) AS users
FROM ({LOAD_LOGIN_MESSAGES_SQL}) GROUP BY 1, 2
"""
