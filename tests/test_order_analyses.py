"""Baskets, order facts, words, cities, distances and repeat purchases on rows worked out by hand."""

import os
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal as D
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from agora.plans import baskets, comments, order_level, places, retention, trends
from agora.sources.tables import LOOKUP_SCHEMAS, TABLE_SCHEMAS, Marketplace

SCHEMAS = TABLE_SCHEMAS | LOOKUP_SCHEMAS


def market(spark, **tables):
    """A made-up marketplace; rows name only the columns that matter."""
    frames = {}
    for name, rows in tables.items():
        columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])
    return Marketplace.of(spark, **frames)


def test_partners_match_a_count_of_all_pairs(spark, sf001):
    m = Marketplace.read(spark, sf001)
    delivered = {r[0] for r in m.orders.where("order_status = 'delivered'").select("order_id").collect()}
    held = {}
    for order, product in m.items.select("order_id", "product_id").collect():
        if order in delivered:
            held.setdefault(order, set()).add(product)
    sold = Counter(p for b in held.values() for p in b)
    pairs = Counter(pair for b in held.values() for pair in permutations(b, 2))
    want = {}
    for (a, b), n in sorted(pairs.items(), key=lambda x: (-x[1], x[0][1])):
        want.setdefault(a, []).append((b, n))
    got = {}
    for r in baskets.products_bought_together(m, k=3).orderBy("product_id", "rank").collect():
        got.setdefault(r["product_id"], []).append((r["partner_product_id"], r["orders_together"]))
        assert r["rank"] == len(got[r["product_id"]])
        assert abs(float(r["together_pct"]) - 100 * r["orders_together"] / sold[r["product_id"]]) <= 0.005 + 1e-9
    assert got == {a: p[:3] for a, p in want.items()}


def test_order_facts_multiply_nothing(spark, scratch_dir, odd):
    m = market(
        spark,
        customers=[{"customer_id": 1, "customer_unique_id": 11, "customer_state": "AA"}],
        market_orders=[
            {"order_id": 1, "customer_id": 1, "order_status": "delivered", "order_purchase_timestamp": datetime(2024, 1, 1), "order_delivered_customer_date": datetime(2024, 1, 2, 1, 12)},
            {"order_id": 2, "customer_id": 9, "order_status": "canceled"},
        ],
        order_items=[
            {"order_id": 1, "order_item_id": 1, "product_id": 1, "seller_id": 1, "price": D("10"), "freight_value": D("1")},
            {"order_id": 1, "order_item_id": 2, "product_id": 1, "seller_id": 2, "price": D("5"), "freight_value": None},
        ],
        order_payments=2 * [{"order_id": 1, "payment_sequential": 1, "payment_value": D("7")}] + [{"order_id": 1, "payment_sequential": 2, "payment_value": D("7")}],
        order_reviews=2 * [{"review_id": 1, "order_id": 1, "review_score": 5}] + [{"review_id": 2, "order_id": 1, "review_score": 4}, {"review_id": 3, "order_id": 1}],
    )
    got = [tuple(r) for r in order_level.order_fact_rows(m).orderBy("order_id").collect()]
    assert got == [
        (1, "delivered", datetime(2024, 1, 1), 11, "AA", 2, 2, D("15.00"), D("11.00"), D("14.00"), 3, D("4.50"), D("1.1")),
        (2, "canceled", None, None, None, 0, 0, None, None, None, 0, None, None),
    ]
    facts = order_level.order_facts(spark, odd, "order_facts_test", scratch_dir)
    assert facts.count() == spark.table("order_facts_test").count() == spark.read.parquet(f"{odd}/market_orders.parquet").count()
    monthly = facts.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).agg(F.sum("gross_revenue").alias("revenue"))
    want = {r[0] and r[0].date(): r[1] for r in trends.monthly_revenue(spark, odd).collect()}
    assert {r[0]: r[1] for r in monthly.where("revenue IS NOT NULL").collect()} == {k: v for k, v in want.items() if v is not None}


def test_words_are_letters_and_marks_of_any_script(spark):
    # Made-up comments.
    rows = [(1, 1, 5, "Ótimo, ótimo!  PRAZO 10/10 👍"), (1, 1, 5, "Ótimo, ótimo!  PRAZO 10/10 👍"), (2, 1, 2, "otimo prazo\r\n"), (3, 2, None, "prazo"), (4, 2, 1, None), (5, 2, 4, "é 日本x2y"), (1, 7, 2, " Prazo ")]
    m = market(spark, order_reviews=[dict(zip(("review_id", "order_id", "review_score", "review_comment_message"), r)) for r in rows])
    assert {tuple(r) for r in comments.review_word_scores(m).collect()} == {
        ("ótimo", 1, D("5.00")), ("otimo", 1, D("2.00")), ("prazo", 3, D("3.00")), ("é", 1, D("4.00")), ("日本x", 1, D("4.00")), ("y", 1, D("4.00")),
    }


def test_spellings_of_a_city_share_its_commonest_name(spark):
    spelled = {"São Paulo": 2, "Sao Paulo": 2, " SÃO  PAULO": 1, "sao\tpaulo ": 1, "São Paulo": 1, "Santos": 1, "  ": 3, None: 2, "Łódź": 1, "ŁÓDŹ": 2}
    rows = [{"customer_id": 1, "customer_state": "SP", "customer_city": c} for c, n in spelled.items() for _ in range(n)]
    m = market(spark, customers=[*rows, {"customer_id": 1, "customer_state": "RJ", "customer_city": "SAO PAULO"}], sellers=[{"seller_id": 1, "seller_state": "SP", "seller_city": " Sao  Paulo"}])
    got = {(r["state"], r["city_spelling"]): (r["city"], r["row_count"]) for r in places.city_crosswalk(m).collect()}
    name = "Sao Paulo"  # three rows, one of them with more white space
    assert got == {
        **{("SP", c): (name, spelled[c]) for c in ("São Paulo", "Sao Paulo", " SÃO  PAULO", "sao\tpaulo ", "São Paulo")}, ("SP", " Sao  Paulo"): (name, 1),
        ("SP", "Santos"): ("Santos", 1), ("SP", "Łódź"): ("ŁÓDŹ", 1), ("SP", "ŁÓDŹ"): ("ŁÓDŹ", 2), ("RJ", "SAO PAULO"): ("SAO PAULO", 1),
    }


def test_equally_common_names_go_to_the_lowest(spark):
    m = market(spark, customers=[{"customer_id": 1, "customer_state": "A", "customer_city": c} for c in ("é", "E", "e")], sellers=[])
    assert {r["city"] for r in places.city_crosswalk(m).collect()} == {"E"}


def test_shipments_by_distance(spark):
    zips = {"a": (0.0, 0.0), "b": (0.0, 0.8), "c": (0.0, 4.0), "d": (0.0, -8.0), "e": (17.0, 0.0), "f": (0.0, 180.0), "g": (999.0, 999.0), "h": (None, None), "i": (float("nan"), 0.0)}
    start, buyers = datetime(2024, 1, 1), [*"aabcdefghiz", None]
    m = market(
        spark,
        zip_coordinates=[{"zip_code_prefix": z, "latitude": a, "longitude": b} for z, (a, b) in zips.items()],
        sellers=[{"seller_id": 1, "seller_zip_code_prefix": "a"}],
        customers=[{"customer_id": i, "customer_zip_code_prefix": z} for i, z in enumerate(buyers) if z],
        market_orders=[{"order_id": i, "customer_id": i, "order_status": "delivered", "order_purchase_timestamp": start, "order_delivered_customer_date": start + timedelta(days=i) if i else None} for i in range(len(buyers))]
        + [{"order_id": 99, "customer_id": 0, "order_status": "shipped"}, {"order_id": 98, "customer_id": 0, "order_status": "delivered"}],
        order_items=[{"order_id": i, "order_item_id": n, "product_id": n, "seller_id": 1} for i in [*range(len(buyers)), 99] for n in (1, 2)] + [{"order_id": 98, "order_item_id": 1, "product_id": 1, "seller_id": 7}],
    )
    assert {tuple(r) for r in places.seller_buyer_zip_distance(m).collect()} == {
        ("0-100 km", 3, D("1.5")), ("100-500 km", 1, D("3.0")), ("500-1000 km", 1, D("4.0")), ("1000-2000 km", 1, D("5.0")), ("2000+ km", 1, D("6.0")), ("unknown", 6, D("9.0")),
    }


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_as_many_repeat_purchases_are_predicted_as_happen(spark, data_root, size):
    m = Marketplace.read(spark, os.path.join(data_root, size))
    last = m.orders.where("order_status = 'delivered'").agg(F.max("order_purchase_timestamp")).first()[0]
    as_of = last - timedelta(days=180)
    got = retention.repeat_purchase_prediction(m, as_of).checkpoint()
    truth = retention.purchase_history(m, as_of, 180).select("customer_unique_id", "again")
    both = got.join(truth, "customer_unique_id").toPandas()
    assert len(both) == got.count() == truth.count() and both.repeat_probability.between(0, 1).all()
    assert both.repeat_probability.mean() == pytest.approx(both.again.mean(), rel=0.3)


def test_persons_who_buy_every_month_are_likely_to_return(spark):
    # Made-up buyers: even ones order every 30 days, odd ones ordered once.
    start, orders = datetime(2023, 1, 1), []
    for person in range(300):
        for month in range(16) if person % 2 == 0 else [person % 16]:
            orders.append({"order_id": len(orders), "customer_id": person, "order_status": "delivered", "order_purchase_timestamp": start + timedelta(days=30 * month + person % 25)})
    m = market(spark, market_orders=orders, order_items=[], customers=[{"customer_id": i, "customer_unique_id": i} for i in range(300)])
    chance = {r[0]: r[1] for r in retention.repeat_purchase_prediction(m, start + timedelta(days=420), 60).collect()}
    assert min(p for i, p in chance.items() if i % 2 == 0) > 0.8 and max(p for i, p in chance.items() if i % 2) < 0.2


def test_later_orders_do_not_change_a_prediction(spark, sf001):
    m = Marketplace.read(spark, sf001)
    as_of = datetime(2023, 9, 1)
    earlier = Marketplace.of(spark, customers=m.customers, order_items=m.items, market_orders=m.orders.where(F.col("order_purchase_timestamp") <= F.lit("2023-09-01").cast("timestamp_ntz")))
    ask = lambda market: {r[0]: round(r[1], 9) for r in retention.repeat_purchase_prediction(market, as_of).collect()}
    assert ask(m) == ask(earlier)


def test_few_or_no_purchases_still_give_a_chance(spark):
    order = {"order_id": 1, "customer_id": 1, "order_status": "delivered", "order_purchase_timestamp": datetime(2024, 1, 1)}
    tables = {"customers": [{"customer_id": 1, "customer_unique_id": 5}], "order_items": []}
    assert [tuple(r) for r in retention.repeat_purchase_prediction(market(spark, market_orders=[order], **tables)).collect()] == [(5, 0.5)]
    assert retention.repeat_purchase_prediction(market(spark, market_orders=[], **tables)).collect() == []
