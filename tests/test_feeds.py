"""Decoding of order payloads and streams over stored topics, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ovenline.sources.feeds import decode_orders
from ovenline.sources.files import read_keyed_json_lines
from ovenline.streaming.sources import feed_stream

ORDER = '{"id":"a","createdAt":"2026-05-04T00:00:00","userId":1,"price":"2","items":[{"productId":1}]}'


def test_payload_must_be_one_object_and_nothing_else(spark):
    payloads = [ORDER, f"  {ORDER}\n", f"{ORDER} xyz", ORDER + ORDER, ORDER + "}", "", "null", "[1]", "5", ORDER[:-1], None]
    feed = spark.createDataFrame(
        [(i, None, None, p) for i, p in enumerate(payloads)],
        "msg_offset long, msg_key string, msg_time timestamp, payload string",
    )
    reasons = [row["reason"] for row in decode_orders(feed).orderBy("msg_offset").collect()]
    assert reasons == [None, None, *["malformed"] * 8, "null_payload"]


def test_keyed_lines_take_quoted_numbers_and_missing_spaces(spark, tmp_path):
    (tmp_path / "lines.txt").write_text('1: {"id":"1","price":"12.5"}\n2:{"id":2,"price":1.5}\n')
    rows = read_keyed_json_lines(spark, str(tmp_path), "id long, price double").orderBy("key").collect()
    assert [tuple(row) for row in rows] == [("1", 1, 12.5), ("2", 2, 1.5)]


def test_stream_reads_single_files_and_folders_alike(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/order_feed.parquet")
    for number, source in enumerate((sf0001, str(tmp_path))):
        stream = feed_stream(spark, source, "order_feed").select(F.col("msg_offset"))
        stream.writeStream.format("memory").queryName(f"feed_{number}").trigger(availableNow=True).start().awaitTermination()
        assert spark.table(f"feed_{number}").count() == table.count()
