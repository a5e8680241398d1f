"""The seven marketplace tables: declared schemas and a lazy reader.

Every analysis in :mod:`agora.plans` takes a :class:`Marketplace`, a bundle of
the seven DataFrames.  Tables are read with their declared schema, so no
schema inference job runs and Catalyst can prune columns and push filters
into each Parquet scan.  A table is only opened when an analysis touches it.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Declared column names and types of the stored tables, in stored order.
TABLE_SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id BIGINT, customer_unique_id BIGINT, customer_zip_code_prefix STRING, "
        "customer_city STRING, customer_state STRING"
    ),
    "market_orders": (
        "order_id BIGINT, customer_id BIGINT, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "order_items": (
        "order_id BIGINT, order_item_id INT, product_id BIGINT, seller_id BIGINT, "
        "shipping_limit_date TIMESTAMP_NTZ, price DECIMAL(12,2), freight_value DECIMAL(12,2)"
    ),
    "products": (
        "product_id BIGINT, product_category_name STRING, product_name_length INT, "
        "product_description_length INT, product_photos_qty INT, product_weight_g INT, "
        "product_length_cm INT, product_height_cm INT, product_width_cm INT"
    ),
    "sellers": (
        "seller_id BIGINT, seller_zip_code_prefix STRING, seller_city STRING, seller_state STRING"
    ),
    "order_reviews": (
        "review_id BIGINT, order_id BIGINT, review_score INT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date TIMESTAMP_NTZ, "
        "review_answer_timestamp TIMESTAMP_NTZ"
    ),
    "order_payments": (
        "order_id BIGINT, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DECIMAL(12,2)"
    ),
}

# Lookup tables that come with the marketplace but are not loaded with it.
LOOKUP_SCHEMAS: dict[str, str] = {
    "zip_coordinates": "zip_code_prefix STRING, latitude DOUBLE, longitude DOUBLE",
}

# Columns that must be present for a row to be usable by the analyses.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "customer_unique_id", "customer_state"),
    "market_orders": ("order_id", "customer_id", "order_status"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_reviews": ("review_id", "order_id"),
    "order_payments": ("order_id", "payment_sequential", "payment_type"),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


def table_path(location: str, name: str) -> str:
    """Path of one stored table: ``<location>/<name>.parquet`` if that file
    layout is used, else the ``<location>/<name>`` directory."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, path: str | None = None) -> DataFrame:
    """Read one table with its declared schema (no inference pass)."""
    return spark.read.schema((TABLE_SCHEMAS | LOOKUP_SCHEMAS)[name]).parquet(path or table_path(location, name))


@dataclass
class Marketplace:
    """The seven marketplace DataFrames.

    Build it from stored tables with :meth:`read`, or from DataFrames already
    in hand with :meth:`of`.  Attribute names are short: ``orders`` is the
    ``market_orders`` table, ``items`` is ``order_items``, and so on.
    """

    spark: SparkSession
    _loader: object = field(repr=False, default=None)
    _frames: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, location: str, layout: str = "file") -> "Marketplace":
        """Lazily read the tables stored under ``location``.

        ``layout='file'`` expects ``<name>.parquet`` (a file or a folder of
        part files); ``layout='folder'`` expects ``<name>/``.
        """
        base = location.rstrip("/")

        def load(name: str) -> DataFrame:
            path = f"{base}/{name}.parquet" if layout == "file" else f"{base}/{name}"
            return read_table(spark, base, name, path)

        return cls(spark=spark, _loader=load)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Marketplace":
        """Wrap DataFrames keyed by stored table name (``market_orders=...``)."""
        unknown = set(frames) - set(TABLE_NAMES) - set(LOOKUP_SCHEMAS)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        return cls(spark=spark, _frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("market_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def zips(self) -> DataFrame:
        return self.table("zip_coordinates")


def analysis(fn):
    """Let an analysis over a :class:`Marketplace` also be called as
    ``fn(spark, location, **params)``, reading the stored tables lazily."""

    @functools.wraps(fn)
    def wrapper(first, *args, **kwargs):
        if isinstance(first, SparkSession):
            location, *rest = args
            return fn(Marketplace.read(first, location), *rest, **kwargs)
        return fn(first, *args, **kwargs)

    return wrapper
