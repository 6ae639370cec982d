"""Tagged contact messages: routing, the per-batch join and its relatives.

A contact message value is ``name TAB payload TAB tag``.  Tag ``1`` marks a
phone and tag ``0`` an address.  The name in the value is the join key (the
record key is not used), and names compare exactly: case, spaces and Unicode
form all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.text import split_dropping_trailing
from rillflow.functions.time import MS_PER_DAY, batch_of_ms, epoch_ms, floor_div
from rillflow.operators.graph import connected_components
from rillflow.sources.messages import RECORD_ID, distinct_records

CONTACT_TOPIC = "contact_info"
PHONE = "1"
ADDRESS = "0"


def message_values(messages: DataFrame) -> DataFrame:
    """Keep the message body; the record key is not needed downstream."""
    return messages.select(F.col("value").cast("string").alias("value"))


def route_by_tag(records: DataFrame, tag: str) -> DataFrame:
    """Records whose value ends exactly in TAB + ``tag``; null values are dropped."""
    return records.where(F.col("value").isNotNull() & F.col("value").endswith("\t" + tag))


def ingest_contacts(records: DataFrame) -> DataFrame:
    """Add ``name`` and ``payload`` (fields 0 and 1) and ``tag`` to routed records.

    Only values ending in TAB+1 or TAB+0 are kept.  Trailing empty fields are
    dropped before indexing, so ``ed TAB 1`` is a phone with payload ``1``.
    """
    tagged = records.where(
        F.col("value").isNotNull()
        & (F.col("value").endswith("\t" + PHONE) | F.col("value").endswith("\t" + ADDRESS))
    )
    fields = split_dropping_trailing(F.col("value"), "\t")
    return tagged.withColumn("_f", fields).withColumn("name", F.get(F.col("_f"), 0)).withColumn(
        "payload", F.get(F.col("_f"), 1)
    ).withColumn("tag", F.substring_index(F.col("value"), "\t", -1)).drop("_f")


def contact_records(messages: DataFrame) -> DataFrame:
    """Distinct contact records with ``ts_ms``, ``name``, ``payload`` and ``tag``."""
    recs = distinct_records(
        messages.where(F.col("topic") == CONTACT_TOPIC).select(*RECORD_ID, "value", "timestamp")
    )
    return ingest_contacts(recs).withColumn("ts_ms", epoch_ms(F.col("timestamp")))


def join_within_batch(phones: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inner join of phones and addresses on ``(batch_id, name)``.

    m phones and n addresses of a name in one batch give m * n rows; records
    without a partner in their batch give none, and nothing is remembered from
    one batch to the next.
    """
    p = phones.select("batch_id", "name", F.col("payload").alias("phone"))
    a = addresses.select("batch_id", "name", F.col("payload").alias("address"))
    return p.join(a, ["batch_id", "name"], "inner")


def format_contacts(joined: DataFrame) -> DataFrame:
    """Render ``name:<name>, address:<address>, phone:<phone>`` with correct labels."""
    return joined.withColumn(
        "line",
        F.concat(
            F.lit("name:"), F.col("name"), F.lit(", address:"), F.col("address"), F.lit(", phone:"), F.col("phone")
        ),
    )


def contact_join(messages: DataFrame, interval_ms: int = 2000) -> DataFrame:
    """Phone and address contact messages joined by name within each time batch.

    ``batch_id = floor(ts_ms / interval_ms)`` reproduces the micro-batches of a
    stream cut every ``interval_ms``; pairs that straddle two batches are not
    matched, exactly as a per-batch join loses them.
    """
    recs = contact_records(messages).withColumn("batch_id", batch_of_ms(F.col("ts_ms"), interval_ms))
    joined = join_within_batch(recs.where(F.col("tag") == PHONE), recs.where(F.col("tag") == ADDRESS))
    return format_contacts(joined).select("batch_id", "name", "phone", "address", "line")


def contact_unmatched(messages: DataFrame, interval_ms: int = 2000) -> DataFrame:
    """Contact records with no record of the other kind of the same name in their batch."""
    recs = contact_records(messages).withColumn("batch_id", batch_of_ms(F.col("ts_ms"), interval_ms))
    kinds = recs.groupBy("batch_id", "name").agg(
        F.count_if(F.col("tag") == PHONE).alias("_phones"), F.count_if(F.col("tag") == ADDRESS).alias("_addresses")
    )
    other = F.when(F.col("tag") == PHONE, F.col("_addresses")).otherwise(F.col("_phones"))
    return recs.join(kinds, ["batch_id", "name"]).where(other == 0).select(
        "partition", "offset", "batch_id", "name", "tag", "payload"
    )


def contact_join_windowed(messages: DataFrame, tolerance_ms: int = 10_000) -> DataFrame:
    """Phone and address records of one name whose times differ by at most ``tolerance_ms``.

    An event-time band join, independent of batch boundaries.  Both sides are
    bucketed by ``floor(ts_ms / tolerance_ms)`` and each address is offered to
    its own and the two neighbouring buckets, so the equi-join on
    ``(name, bucket)`` finds every pair exactly once and a name with many
    records is spread over its buckets instead of one task.
    """
    recs = contact_records(messages)
    width = int(tolerance_ms) if tolerance_ms > 0 else 1
    bucket = floor_div(F.col("ts_ms"), width)
    phones = recs.where(F.col("tag") == PHONE).select(
        "name", F.col("payload").alias("phone"), F.col("timestamp").alias("phone_at"),
        F.col("ts_ms").alias("_p_ms"), bucket.alias("_b"),
    )
    addresses = recs.where(F.col("tag") == ADDRESS).select(
        "name", F.col("payload").alias("address"), F.col("timestamp").alias("address_at"),
        F.col("ts_ms").alias("_a_ms"), F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("_b"),
    )
    joined = phones.join(addresses, ["name", "_b"]).where(
        F.abs(F.col("_p_ms") - F.col("_a_ms")) <= F.lit(int(tolerance_ms))
    )
    return joined.select("name", "phone", "address", "phone_at", "address_at")


def contact_entries(messages: DataFrame) -> DataFrame:
    """The last phone and the last address record of each name by (timestamp, partition, offset): ``name, phone, address``.

    One aggregation that copies of records do not change, so it also serves as a streaming one.
    """
    recs = ingest_contacts(messages.where(F.col("topic") == CONTACT_TOPIC))
    record = F.struct(F.col("timestamp").alias("at"), "partition", "offset", "payload")
    return recs.groupBy("name").agg(*[F.max(F.when(F.col("tag") == tag, record)).alias(kind) for tag, kind in ((PHONE, "phone"), (ADDRESS, "address"))])


def contact_table(entries: DataFrame) -> DataFrame:
    """Entries as plain columns: ``name, phone, phone_at, address, address_at``."""
    return entries.select(
        "name",
        F.col("phone.payload").alias("phone"),
        F.col("phone.at").alias("phone_at"),
        F.col("address.payload").alias("address"),
        F.col("address.at").alias("address_at"),
    )


def contact_book_upsert(messages: DataFrame) -> DataFrame:
    """Latest phone and latest address per name, ordered by (timestamp, partition, offset)."""
    return contact_table(contact_entries(messages))


def shared_phone_groups(messages: DataFrame) -> DataFrame:
    """Connected groups of names linked by a shared phone payload or a shared address payload.

    ``group_id`` is the smallest name of the group in code-point order.
    """
    recs = contact_records(messages).select("name", "tag", "payload").distinct()
    edges = recs.select("name", F.concat(F.col("tag"), F.lit("\t"), F.col("payload")).alias("node"))
    labels = connected_components(edges, "name", "node")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("group_id"), "group_size")


def contacts_to_messages(contact_book: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn a contact table into tagged contact messages, and the rejected candidates.

    Each row gives an address message (tag 0) and a phone message (tag 1).  A
    candidate is rejected when its payload is null or when the name or the
    payload holds a TAB, CR or LF, since those would break the message format.
    Returns ``(messages, rejects)``; messages have ``contact_id, tag, key, value``.
    """
    candidates = contact_book.select(
        "contact_id",
        "name",
        F.explode(
            F.array(
                F.struct(F.lit(ADDRESS).alias("tag"), F.col("address").alias("payload")),
                F.struct(F.lit(PHONE).alias("tag"), F.col("phone").alias("payload")),
            )
        ).alias("_m"),
    ).select("contact_id", "name", "_m.tag", "_m.payload")
    bad = "[\t\r\n]"
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null payload"))
        .when(F.col("name").isNull(), F.lit("null name"))
        .when(F.col("name").rlike(bad), F.lit("separator in name"))
        .when(F.col("payload").rlike(bad), F.lit("separator in payload"))
    )
    checked = candidates.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select(
        "contact_id",
        "tag",
        F.col("name").alias("key"),
        F.concat_ws("\t", "name", "payload", "tag").alias("value"),
    )
    rejects = checked.where(F.col("reason").isNotNull()).select("contact_id", "tag", "name", "payload", "reason")
    return good, rejects


def payload_conflicts(messages: DataFrame, within_ms: int = MS_PER_DAY) -> DataFrame:
    """Names whose latest phone or address differs from another one sent up to ``within_ms`` before it.

    Returns ``name, tag, payload, payload_at, previous, previous_at, payloads``: the latest payload, the last other one in that
    time, and how many different ones it saw.  Records are ordered by time, partition and offset.

    A payload's last record decides whether it lies in that time, so one row per payload is
    enough, and a name that sends the same details over and over costs no more than others.
    """
    records = ingest_contacts(messages.where(F.col("topic") == CONTACT_TOPIC).select("value", "timestamp", "partition", "offset"))
    sent = records.groupBy("name", "tag", "payload").agg(F.max(F.struct("timestamp", "partition", "offset")).alias("at"))
    latest = sent.groupBy("name", "tag").agg(F.max(F.struct("at", "payload")).alias("last"))
    rivals = sent.join(latest, ["name", "tag"]).where(
        (F.col("payload") != F.col("last.payload")) & (epoch_ms(F.col("at.timestamp")) >= epoch_ms(F.col("last.at.timestamp")) - F.lit(within_ms)))
    found = rivals.groupBy("name", "tag", "last").agg(F.max(F.struct("at", "payload")).alias("rival"), (F.count("*") + 1).alias("payloads"))
    return found.select("name", "tag", "last.payload", F.col("last.at.timestamp").alias("payload_at"), F.col("rival.payload").alias("previous"),
                        F.col("rival.at.timestamp").alias("previous_at"), "payloads")
