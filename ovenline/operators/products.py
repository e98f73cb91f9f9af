"""Product change capture: change log, version ranges and the table as of a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.time import ts_lit
from ovenline.operators.tables import latest_by_key

UPSERT_OPS = ("r", "c", "u")


def product_change_log(changes: DataFrame) -> DataFrame:
    """One flat row per change envelope; ``is_delete`` when the after image is absent."""
    is_delete = F.col("after").isNull()
    img = lambda f: F.when(~is_delete, F.col(f"after.{f}"))
    return changes.select(
        "msg_offset", "key_id", "op",
        is_delete.alias("is_delete"),
        F.timestamp_millis("ts_ms").alias("change_time"),
        img("id").alias("id"),
        img("name").alias("name"),
        img("description").alias("description"),
        img("category").alias("category"),
        img("price").alias("price"),
        img("image").alias("image"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Raw change messages with their ``payload``; ``broken`` where a value is no JSON object that has one.

    Envelopes differ in shape from record to record, so they are kept as variants. The value is parsed
    once, behind a generator that filters on the result cannot pass.
    """
    parsed = messages.select("msg_offset", "key", "value", F.explode(F.array(F.expr("try_parse_json(value)"))).alias("v"))
    return parsed.withColumn("payload", F.expr("try_variant_get(v, '$.payload', 'variant')")).withColumn(
        "broken", F.col("value").isNotNull() & F.col("payload").isNull()
    )


def decode_product_messages(messages: DataFrame) -> DataFrame:
    """The change log from raw messages (``msg_offset``, ``key``, ``value``), one row for each readable one.

    A nested payload holds both row images, the operation and its time; a flat one is the
    row itself, without operation and time. A null value or payload is a delete.
    """
    read = lambda path, kind: F.expr(f"try_variant_get(payload, '{path}', '{kind}')")
    member = lambda name: read(f"$.{name}", "variant").isNotNull()
    whole = parse_messages(messages).where("NOT broken").withColumn("nested", member("op") | member("after") | member("before"))
    row = F.when(F.col("nested"), read("$.after", "variant")).otherwise(F.col("payload"))
    whole = whole.withColumn("row", row)
    field = lambda name, kind: F.expr(f"try_variant_get(row, '$.{name}', '{kind}')").alias(name)
    return whole.select(
        "msg_offset", F.expr("try_variant_get(try_parse_json(key), '$.payload.id', 'bigint')").alias("key_id"),
        F.when(F.col("nested"), read("$.op", "string")).alias("op"),
        (F.col("row").isNull() | F.expr("is_variant_null(row)")).alias("is_delete"),
        F.when(F.col("nested"), F.timestamp_millis(read("$.ts_ms", "bigint"))).alias("change_time"),
        field("id", "bigint"), field("name", "string"), field("description", "string"), field("category", "string"),
        field("price", "double"), field("image", "string"),
    )


def broken_product_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read, with their text."""
    return parse_messages(messages).where("broken").select("msg_offset", "key", "value")


def distinct_events(changes: DataFrame) -> DataFrame:
    """Change events without tombstones or repeated deliveries, with their time in milliseconds.

    Copies of an event differ in arrival only; the earliest stands for all. An event
    that does not say when the change happened gets its arrival time.
    """
    events = changes.where(F.col("op").isin(*UPSERT_OPS, "d"))
    first = F.min(F.struct("msg_time", "msg_offset")).alias("first")
    return events.groupBy("key_id", "op", "ts_ms", "before", "after").agg(first).select(
        "key_id", "op", "after", F.coalesce("ts_ms", F.unix_millis("first.msg_time")).alias("time_ms"), "first.msg_offset"
    )


def product_versions(changes: DataFrame) -> DataFrame:
    """Validity ranges of product versions in the order of their event times, then offsets.

    Each insert, snapshot read or update starts a version; the next event of
    the same product ends it (``valid_to`` exclusive, null while open).
    """
    ev = distinct_events(changes)
    w = Window.partitionBy("key_id").orderBy("time_ms", "msg_offset")
    ev = ev.withColumn("_next_ms", F.lead("time_ms").over(w)).withColumn("_next_op", F.lead("op").over(w))
    v = ev.where(F.col("op").isin(*UPSERT_OPS))
    return v.select(
        F.col("key_id").alias("product_id"),
        F.timestamp_millis("time_ms").alias("valid_from"),
        F.timestamp_millis("_next_ms").alias("valid_to"),
        F.col("after.name").alias("name"),
        F.col("after.description").alias("description"),
        F.col("after.category").alias("category"),
        F.col("after.price").alias("price"),
        F.col("after.image").alias("image"),
        F.coalesce(F.col("_next_op") == "d", F.lit(False)).alias("ended_by_delete"),
    )


def product_price_history(changes: DataFrame) -> DataFrame:
    return product_versions(changes).select(
        "product_id", "valid_from", "valid_to", "name", "category", "price", "ended_by_delete"
    )


def product_table_at(changes: DataFrame, as_of) -> DataFrame:
    """The product table as it stood at ``as_of`` (None: after all changes), by arrival order (msg_time, msg_offset).

    Per product the last non-tombstone record decides: a delete removes it, any
    other operation makes its after image the row.
    """
    arrived = changes.where(F.col("op").isNotNull())
    if as_of is not None:
        arrived = arrived.where(F.col("msg_time") <= ts_lit(as_of))
    last = latest_by_key(arrived.select("key_id", "op", "after", "msg_time", "msg_offset"), ["key_id"], ["msg_time", "msg_offset"])
    present = last.where(F.col("op") != "d")
    return present.select(
        F.coalesce(F.col("after.id"), F.col("key_id")).alias("id"),
        F.col("after.name").alias("name"),
        F.col("after.description").alias("description"),
        F.col("after.category").alias("category"),
        F.col("after.price").alias("price"),
        F.col("after.image").alias("image"),
        F.col("after.created_at").try_cast("timestamp").alias("created_at"),
        F.timestamp_millis(F.col("after.updated_at")).alias("updated_at"),
        F.col("msg_offset").alias("last_offset"),
    )


def snapshot_to_changelog(products: DataFrame) -> DataFrame:
    """Keyed JSON records of a product table, id as text, nulls written out."""
    value = F.to_json(
        F.struct(
            F.col("id").cast("string").alias("id"), "name", "description", "category", "price", "image"
        ),
        {"ignoreNullFields": "false"},
    )
    return products.select(F.col("id").cast("string").alias("key"), value.alias("value"))


def category_price_changes(versions: DataFrame) -> DataFrame:
    """Every price change of a product: consecutive versions whose price differs.

    Versions are taken in their time order per product (a version ending the
    moment it starts comes first); the change happens when the later version
    starts. ``category`` is the later version's.
    ``change_pct`` is relative to the old price and null when that is zero.
    Each product's versions are few, so the window per product stays small.
    """
    w = Window.partitionBy("product_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    v = versions.select("product_id", "valid_from", "valid_to", "category", "name", "price").withColumn(
        "old_price", F.lag("price").over(w)
    )
    changed = v.where(F.col("old_price").isNotNull() & F.col("price").isNotNull() & (F.col("price") != F.col("old_price")))
    pct = F.when(F.col("old_price") != 0, (F.col("price") - F.col("old_price")) / F.col("old_price") * 100)
    return changed.select(
        "category", "product_id", "name", F.col("valid_from").alias("changed_at"), "old_price",
        F.col("price").alias("new_price"), pct.alias("change_pct"),
    )
