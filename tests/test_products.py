"""Product versions from change events, against rows written by hand."""

from __future__ import annotations

import datetime as dt

from ovenline.operators.products import broken_product_messages, decode_product_messages, product_price_history
from ovenline.sources.feeds import order_ingest

IMAGE = "struct<id:bigint,name:string,category:string,description:string,price:double,image:string>"
SCHEMA = f"msg_offset long, msg_time timestamp, key_id long, op string, before {IMAGE}, after {IMAGE}, ts_ms long"


def at(second: float) -> dt.datetime:
    return dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def image(price: float):
    return (1, "Pie", "pies", None, price, None)


def test_events_without_a_change_time_take_their_arrival(spark):
    """Made-up events: an untimed insert, its late copy, a timed update and an untimed delete."""
    events = [
        (10, at(1.0019), 1, "c", None, image(5.0), None),
        (14, at(9), 1, "c", None, image(5.0), None),
        (12, at(7), 1, "u", image(5.0), image(6.0), int(at(4).timestamp() * 1000)),
        (13, at(8), 1, "d", image(6.0), None, None),
        (15, at(10), 1, None, None, None, None),
    ]
    found = product_price_history(spark.createDataFrame(events, SCHEMA)).orderBy("valid_from").collect()
    utc = lambda t: None if t is None else t.astimezone(dt.timezone.utc)
    assert [(utc(r["valid_from"]), utc(r["valid_to"]), r["price"], r["ended_by_delete"]) for r in found] == [
        (at(1.001), at(4), 5.0, False),
        (at(4), at(8), 6.0, True),
    ]


def test_a_total_quantity_beyond_its_column_is_null(spark):
    payload = '{"id": "a", "createdAt": "2026-05-04T10:00:00", "userId": 3, "items": [%s, {"productId": 1, "quantity": 5}]}'
    rows = [(1, "a", at(0), payload % '{"productId": 1, "quantity": 2147483647}')]
    feed = spark.createDataFrame(rows, "msg_offset long, msg_key string, msg_time timestamp, payload string")
    order = order_ingest(feed).first()
    assert order["products_ordered"] == 2 and order["total_quantity"] is None


def test_messages_of_every_shape(spark):
    """Made-up messages: nested, flat, a delete of each kind, unknown fields, and unreadable text."""
    row = '{"image": null, "price": 2.5, "name": "Pie", "id": 1, "size": [1, {"a": 2}], "category": "pies"}'
    values = {
        1: '{"schema": 1, "payload": {"ts_ms": 1000, "op": "u", "after": %s, "before": null, "x": 1}}' % row,
        2: '{"payload": %s}' % row,
        3: '{"payload": {"before": %s, "after": null, "op": "d", "ts_ms": 2000}}' % row,
        4: '{"payload": null}',
        5: None,
        6: '{"payload": %s' % row,
        7: "{}",
        8: "",
    }
    frame = spark.createDataFrame([(n, '{"payload": {"id": 1}}', v) for n, v in values.items()], "msg_offset long, key string, value string")
    found = {r["msg_offset"]: r for r in decode_product_messages(frame).collect()}
    assert {n: (r["op"], r["is_delete"], r["name"], r["price"]) for n, r in found.items()} == {
        1: ("u", False, "Pie", 2.5), 2: (None, False, "Pie", 2.5), 3: ("d", True, None, None),
        4: (None, True, None, None), 5: (None, True, None, None),
    }
    assert all(r["key_id"] == 1 for r in found.values())
    assert found[1]["change_time"].timestamp() == 1 and found[2]["change_time"] is None
    assert {r["msg_offset"]: r["value"] for r in broken_product_messages(frame).collect()} == {n: values[n] for n in (6, 7, 8)}
