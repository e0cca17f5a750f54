"""Imports of exported files, order placement, and message decoding."""

import pytest
from pyspark.sql import functions as F
from tidepool.operators.ordering import compared
from tidepool.plans import shop


def test_catalog_file(spark, tmp_path):
    good = tmp_path / "good.json"
    good.write_text('{"products": [\n {"id": "A", "name": " É", "priceUsd": {"currencyCode": "USD", "units": 1},\n "categories": []},\n {"id": "B"}]}')
    assert [r.asDict(True) for r in shop.read_catalog_file(spark, str(good)).collect()] == [
        {"id": "A", "name": " É", "description": None, "picture": None, "price_usd": {"currency_code": "USD", "units": 1, "nanos": None}, "categories": []},
        {"id": "B", "name": None, "description": None, "picture": None, "price_usd": None, "categories": None}]
    broken = tmp_path / "broken.json"
    broken.write_text('{"products": [{"id": "A"}, {"id": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        shop.read_catalog_file(spark, str(broken)).collect()


def test_place_orders(spark, sf, tmp_path):
    got = {r["order_id"]: r for r in shop.place_orders(spark, sf, str(tmp_path / "out")).collect()}
    priced = {r["order_id"]: r for r in shop.price_orders(spark, sf).collect()}
    paid = {r["order_id"]: r["result"] for r in shop.screen_payments(spark, sf).collect()}
    address = {r[0]: r[1] for r in spark.read.parquet(f"{sf}/checkout_orders.parquet").select("order_id", "address").collect()}
    assert set(got) == set(address)
    for i, r in got.items():
        step = "pricing" if priced[i]["status"] == "failed" else "payment" if paid[i] != "accepted" else "shipping" if address[i] is None else None
        assert (r["status"], r["failed_step"], r["reason"]) == ("failed" if step else "placed", step, paid[i] if step == "payment" else None)
        assert r["total"] == (None if step else priced[i]["total"]) and (r["tracking_id"] is None) == bool(step)
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    placed = read("placed").collect()
    for r in placed:
        assert sum(x["quantity"] * x["unit_cost"] for x in r["lines"]) + r["shipping"] == r["total"] and r["address"]
    assert len(placed) == read("confirmations").count() and read("failed").count() == len(got) - len(placed)
    assert sorted(r["user_id"] for r in read("cart_events").collect()) == sorted({r["user_id"] for r in placed})
    numbers = [r[0] for r in spark.read.parquet(f"{sf}/checkout_orders.parquet").select("credit_card.credit_card_number").collect()]
    assert not any(n in r["message"] for r in read("confirmations").limit(20).collect() for n in numbers if n)


@pytest.mark.parametrize("to,kept", [(">=", {(1, 2), (1, 3), (2, 0)}), (">", {(1, 3), (2, 0)}), ("<=", {(0, 9), (1, 1), (1, 2)}), ("<", {(0, 9), (1, 1)})])
def test_positions_in_an_order(spark, to, kept):
    df = spark.createDataFrame([(0, 9), (1, 1), (1, 2), (1, 3), (2, 0)], "a int, b int")
    assert set(map(tuple, df.filter(compared([F.col("a"), F.col("b")], (1, 2), to)).collect())) == kept
