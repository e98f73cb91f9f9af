"""File sources and sinks on hand-written files (contents made up for the test)."""

from __future__ import annotations

import os

from ovenline.plans import jobs
from ovenline.sources.files import read_keyed_json_lines, write_keyed_json_lines

MENU = (
    'name,description,price,category,image\n'
    '"Margherita","Cheese, tomato",199.00,veg pizzas,/img/m.png\n'
    'Cola,"",60,beverages,/img/c.png\n'
    '"Dip of\nthe day",,ask,dips,\n'
    '"Say ""cheese""",,99.5,sides,\n'
)


def test_menu_csv_binds_by_position_and_numbers_in_file_order(spark, scratch):
    folder = os.path.join(scratch, "menu-csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write(MENU)
    rows = sorted(jobs.load_menu_csv(spark, folder).collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["name"] == "Margherita" and rows[0]["description"] == "Cheese, tomato"
    assert float(rows[0]["price"]) == 199.0 and rows[0]["category"] == "veg pizzas"
    assert rows[1]["description"] == ""
    assert rows[2]["name"] == "Dip of\nthe day" and rows[2]["price"] is None and rows[2]["category"] == "dips"
    assert rows[3]["name"] == 'Say "cheese"' and rows[3]["description"] is None and rows[3]["image"] is None
    assert all(r["created_at"] is not None and r["created_at"] == r["updated_at"] for r in rows)


def test_keyed_json_lines_round_trip(spark, scratch):
    records = spark.createDataFrame(
        [("o1", '{"orderId": "o1", "createdAt": "2026-05-05T10:00:00.000", "product": {"id": "7", "name": "Cola",'
                ' "category": "beverages", "image": null, "price": 60.0}, "orderItem": {"productId": "7",'
                ' "quantity": 2, "price": 60.00}}'),
         ("o2", '{"orderId": "o2", "createdAt": null, "product": null, "orderItem": null}')],
        "key string, value string",
    )
    path = write_keyed_json_lines(records, os.path.join(scratch, "keyed"))
    got = {r["key"]: r for r in jobs.read_keyed_json_lines(spark, path).collect()}
    assert got["o1"]["orderId"] == "o1" and got["o1"]["product"]["name"] == "Cola"
    assert got["o1"]["orderItem"]["quantity"] == 2 and got["o1"]["product"]["image"] is None
    assert got["o2"]["product"] is None and got["o2"]["createdAt"] is None
    plain = os.path.join(scratch, "plain.jsonl")
    with open(plain, "w") as f:
        f.write('{"orderId": "o3", "orderItem": {"productId": "9", "quantity": 1, "price": 10}}\n')
    rows = read_keyed_json_lines(spark, plain, "orderId string, orderItem struct<productId:string,quantity:int>", keyed=False).collect()
    assert rows[0]["key"] is None and rows[0]["orderId"] == "o3" and rows[0]["orderItem"]["quantity"] == 1
