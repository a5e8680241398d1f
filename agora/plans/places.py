"""Cities and distances: one name for every spelling of a city, and how far shipments go."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.measures import micros_between, rounded_days
from agora.plans.common import delivered_orders
from agora.sources.tables import Marketplace, analysis

EARTH_RADIUS_KM = 6371
#: Upper ends of the distance bands in km, both of them included.
BANDS = ((100, "0-100 km"), (500, "100-500 km"), (1000, "500-1000 km"), (2000, "1000-2000 km"))


def tidy_and_plain(city: str) -> dict[str, str]:
    """The city with single spaces, and that without case and accents."""
    tidy = " ".join(city.split())
    plain = "".join(c for c in unicodedata.normalize("NFD", tidy.lower()) if not unicodedata.category(c).startswith("M"))
    return {"tidy": tidy, "plain": unicodedata.normalize("NFC", plain)}


def city_names(cities: pa.Array) -> pa.Array:
    return pa.array([tidy_and_plain(c) for c in cities.to_pylist()], pa.struct([("tidy", pa.string()), ("plain", pa.string())]))


@analysis
def city_crosswalk(m: Marketplace) -> DataFrame:
    """The standard name for every spelling of a city in the customer and seller tables, by state.

    Spellings that differ only in case, accents and white space name one city. Its standard
    name is the spelling, white space tidied, that most rows use, ties to the lowest by code
    point. Blank and missing cities are left out. Rows are counted per spelling first, so names
    are compared once for each spelling and not for each row."""
    named = m.customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city_spelling"))
    named = named.unionAll(m.sellers.select("seller_state", "seller_city")).where("city_spelling IS NOT NULL")
    spellings = named.groupBy("state", "city_spelling").agg(F.count(F.lit(1)).alias("row_count"))
    names = spellings.withColumn("name", F.arrow_udf(city_names, "struct<tidy:string,plain:string>")("city_spelling")).where("name.tidy <> ''")
    rows = names.withColumn("used", F.sum("row_count").over(Window.partitionBy("state", "name.plain", "name.tidy")))
    best = F.min(F.struct(-F.col("used"), F.col("name.tidy").alias("city"))).over(Window.partitionBy("state", "name.plain"))
    return rows.select("state", "city_spelling", best["city"].alias("city"), "row_count")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere, by the haversine formula; NULL if any part is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


@analysis
def seller_buyer_zip_distance(m: Marketplace) -> DataFrame:
    """Delivered shipments and their mean delivery time by the distance between seller and buyer.

    A shipment is what one seller sends for one order. Where the account, the seller or a
    usable coordinate of either is missing, the band is 'unknown'.

    Shipments are summed per seller and account, then per pair of zip prefixes, before they
    meet the tables that describe these, so a busy seller or account is never a hot key."""
    sold = m.items.select("order_id", "seller_id").distinct()
    orders = delivered_orders(m.orders, "customer_id", micros_between("order_purchase_timestamp", "order_delivered_customer_date").alias("micros"))
    sums = [F.sum("shipments").alias("shipments"), F.sum("total").alias("total"), F.sum("timed").alias("timed")]
    lanes = sold.join(orders, "order_id").groupBy("seller_id", "customer_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum(F.col("micros").cast("decimal(38,0)")).alias("total"), F.count("micros").alias("timed")
    )
    buyers = m.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("buyer_zip"))
    sellers = m.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))
    lanes = lanes.join(buyers, "customer_id", "left").groupBy("seller_id", "buyer_zip").agg(*sums)
    lanes = lanes.join(sellers, "seller_id", "left").groupBy("seller_zip", "buyer_zip").agg(*sums)

    placed = m.zips.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    for end in ("seller", "buyer"):
        place = placed.select(F.col("zip_code_prefix").alias(f"{end}_zip"), F.col("latitude").alias(f"{end}_lat"), F.col("longitude").alias(f"{end}_lon"))
        lanes = lanes.join(place, f"{end}_zip", "left")
    km = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lon", "buyer_lat", "buyer_lon")))
    band = F.when(F.col("km").isNull(), "unknown")
    for limit, name in BANDS:
        band = band.when(F.col("km") <= limit, name)
    banded = lanes.withColumn("km", km).withColumn("distance_band", band.otherwise("2000+ km")).groupBy("distance_band").agg(*sums)
    return banded.select("distance_band", "shipments", rounded_days("total", "timed").alias("avg_delivery_days"))


SELLER_BUYER_ZIP_DISTANCE_SQL = """
WITH shipment AS (
  SELECT DISTINCT o.order_id, i.seller_id, c.customer_zip_code_prefix AS b, s.seller_zip_code_prefix AS a,
         date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)::HUGEINT AS us
  FROM order_items i JOIN market_orders o USING (order_id) LEFT JOIN customers c USING (customer_id) LEFT JOIN sellers s USING (seller_id)
  WHERE order_status = 'delivered'
), placed AS (SELECT * FROM zip_coordinates WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
far AS (
  SELECT us, x.latitude + y.latitude AS known, 6371 * acos(greatest(-1, least(1, sin(radians(x.latitude)) * sin(radians(y.latitude))
           + cos(radians(x.latitude)) * cos(radians(y.latitude)) * cos(radians(x.longitude - y.longitude))))) AS km
  FROM shipment LEFT JOIN placed x ON x.zip_code_prefix = a LEFT JOIN placed y ON y.zip_code_prefix = b
)
SELECT CASE WHEN known IS NULL THEN 'unknown' WHEN km <= 100 THEN '0-100 km' WHEN km <= 500 THEN '100-500 km' WHEN km <= 1000 THEN '500-1000 km'
            WHEN km <= 2000 THEN '1000-2000 km' ELSE '2000+ km' END AS distance_band,
       COUNT(*) AS shipments,
       CASE WHEN COUNT(us) > 0 THEN (((20 * SUM(us) + 86400000000 * COUNT(us)) // (172800000000 * COUNT(us)))::DECIMAL(30,0) * 0.1)::DECIMAL(18,1) END AS avg_delivery_days
FROM far GROUP BY 1
"""
