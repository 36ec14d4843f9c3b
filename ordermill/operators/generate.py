"""Synthetic customers, products and orders at any scale. The same seed produces the same rows on any cluster."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.draws import SeededRandom
from ordermill.functions.times import timestamp_literal
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.ordering import number_rows
from ordermill.schemas import ORDER_RECORD, PRICE

DEFAULT_SEED = 42
FIRST_PRODUCT_ID = 1000
SALES_START = datetime(2024, 1, 1)
SALES_END = datetime(2025, 9, 1)

# Base price and product nouns for each category, and the adjectives used to prefix product names.
CATALOG = {
    "Apparel": (39, ["T-Shirt", "Hoodie", "Jeans", "Sneakers", "Jacket"]),
    "Electronics": (
        299,
        ["Headphones", "Smartphone", "Tablet", "Smartwatch", "Charger"],
    ),
    "Home & Kitchen": (79, ["Mug", "Kettle", "Blender", "Vacuum", "Toaster"]),
    "Beauty": (25, ["Shampoo", "Conditioner", "Face Cream", "Perfume", "Lipstick"]),
    "Grocery": (12, ["Coffee Beans", "Olive Oil", "Pasta", "Granola", "Tea"]),
}
ADJECTIVES = [
    "Classic",
    "Premium",
    "Eco",
    "Urban",
    "Sport",
    "Comfort",
    "Pro",
    "Lite",
    "Max",
    "Essential",
]

# Sampling weights for sales channels and order quantities.
CHANNEL_WEIGHTS = {"online": 0.65, "store": 0.35}
QUANTITY_WEIGHTS = {1: 0.60, 2: 0.20, 3: 0.12, 4: 0.06, 5: 0.02}

# Id ranges used when there is no customer or product table, and the price range for unknown products.
FALLBACK_CUSTOMER_IDS = (1, 1000)
FALLBACK_PRODUCT_IDS = (1000, 1249)
FALLBACK_PRICES = (5, 500)

# Components of synthetic names, cities and email addresses. The email domains are reserved for examples.
_GIVEN_NAMES = """Ada Amir Bea Bruno Chen Clara Dara Diego Edith Emil Farah Felix Greta Hugo Ines Ivan Jonas June Kofi
Lena Luca Mara Mateo Nadia Noor Olga Omar Priya Quinn Rosa Sami Sven Tessa Uma Vera Wim Yara Zeno""".split()
_STEMS = """Alder Ash Birch Black Bright Cold Elm Fair Fern Glen Green Hart Hazel High Holly Kings Lang Marsh Moss North
Oak Red River Silver South Stone Thorn West White Winter""".split()
_FAMILY_ENDINGS = "beck brook by cott croft dale er field ford hall hurst ley man more shaw son well wood".split()
_TOWN_ENDINGS = (
    "borough bridge bury gate ham haven minster mouth port stead ton wick".split()
)
_MAIL_DOMAINS = ["example.com", "example.net", "example.org"]


def generate_customers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers with ids starting at 1 and synthetic names, emails and cities."""
    rng = SeededRandom(seed, "customer_id")

    def build_full_name(separator: str, convert_case: Callable[[str], str]) -> Column:
        given_name = rng.choice("given name", map(convert_case, _GIVEN_NAMES))
        stem = rng.choice("family stem", map(convert_case, _STEMS))
        return F.concat(
            given_name,
            F.lit(separator),
            stem,
            rng.choice("family ending", _FAMILY_ENDINGS),
        )

    local_part = F.concat(build_full_name(".", str.lower), "customer_id")
    return (
        spark.range(1, count + 1)
        .toDF("customer_id")
        .select(
            "customer_id",
            build_full_name(" ", str.title).alias("name"),
            F.concat_ws(
                "@", local_part, rng.choice("mail domain", _MAIL_DOMAINS)
            ).alias("email"),
            F.concat(
                rng.choice("town stem", _STEMS),
                rng.choice("town ending", _TOWN_ENDINGS),
            ).alias("city"),
            rng.weighted("channel", CHANNEL_WEIGHTS).alias("channel"),
        )
    )


def generate_inventory(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate products with ids starting at 1000, priced around their category's base price."""
    rng = SeededRandom(seed, "product_id")
    categories = [
        F.struct(
            F.lit(category).alias("category"),
            F.lit(base_price).alias("base_price"),
            F.lit(nouns).alias("nouns"),
        )
        for category, (base_price, nouns) in CATALOG.items()
    ]
    products = spark.range(FIRST_PRODUCT_ID, FIRST_PRODUCT_ID + count).toDF(
        "product_id"
    )
    products = products.withColumn(
        "shelf", rng.element("category", F.array(*categories))
    )
    name = F.concat_ws(
        " ",
        rng.choice("adjective", ADJECTIVES),
        rng.element("noun", F.col("shelf.nouns")),
    )
    price = F.col("shelf.base_price") * rng.clamped_normal(
        "price", mean=1, deviation=0.25, low=0.4, high=1.8
    )
    stock = rng.clamped_normal("stock", mean=80, deviation=60, low=0, high=400)
    return products.select(
        "product_id",
        name.alias("product_name"),
        "shelf.category",
        price.cast(PRICE).alias("unit_price"),
        stock.cast("bigint").alias("stock_quantity"),
    )


def generate_orders(
    spark: SparkSession,
    count: int,
    customers: DataFrame | None = None,
    inventory: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    start: datetime = SALES_START,
    end: datetime = SALES_END,
) -> DataFrame:
    """Generate orders with ids starting at 1, sold at list price between ``start`` and ``end``.

    Customers and products are sampled uniformly. If a dimension is missing or empty, fallback ids and prices are used.
    """
    rng = SeededRandom(seed, "id")
    if inventory is None or inventory.isEmpty():
        product_cols = {
            "product_id": rng.integer("product", *FALLBACK_PRODUCT_IDS),
            "unit_price": _fallback_price(rng),
        }
        orders = spark.range(1, count + 1).withColumns(product_cols)
    else:
        orders = _with_random_dimension_row(
            spark.range(1, count + 1), rng, inventory.select("product_id", "unit_price")
        )
    if customers is None or customers.isEmpty():
        orders = orders.withColumn(
            "customer_id", rng.integer("customer", *FALLBACK_CUSTOMER_IDS)
        )
    else:
        orders = _with_random_dimension_row(
            orders, rng, customers.select("customer_id")
        )

    offset_seconds = rng.integer("second", 0, int((end - start).total_seconds()))
    sold_at = timestamp_literal(start) + offset_seconds.cast("interval second")
    quantity = rng.weighted("quantity", QUANTITY_WEIGHTS).cast("bigint")
    orders = orders.withColumns({"quantity": quantity, "sold_at": sold_at})
    return orders.select(*ORDER_RECORD.names)


def with_list_prices(
    df: DataFrame, inventory: DataFrame, id_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Look up prices in the inventory. Unknown products get a deterministic fallback price based on the row's id."""
    prices = inventory.select("product_id", F.col("unit_price").alias("list_price"))
    return skew_aware_join(df, prices, "product_id", "left").select(
        *df.columns,
        "list_price",
        F.when(F.isnull("list_price"), "fallback")
        .otherwise("inventory")
        .alias("price_source"),
        F.coalesce("list_price", _fallback_price(SeededRandom(seed, id_column))).alias(
            "unit_price"
        ),
    )


def _fallback_price(rng: SeededRandom) -> Column:
    low, high = FALLBACK_PRICES
    return (rng.integer("fallback price", low * 100, high * 100) / 100).cast(PRICE)


def _with_random_dimension_row(
    orders: DataFrame, rng: SeededRandom, dimension: DataFrame
) -> DataFrame:
    """Assign each order a uniformly sampled row of a dimension, whose first column must be its unique id.

    Each order samples a position in id order. Contiguous ids are computed directly from that position; ids with gaps
    require a join on row number.
    """
    key, *attributes = dimension.columns
    row_count, min_id, max_id = dimension.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    position = rng.integer(key, 1, row_count)
    if max_id - min_id + 1 > row_count:
        return (
            orders.withColumn("position", position)
            .join(number_rows(dimension, [key]), "position")
            .drop("position")
        )
    keyed_orders = orders.withColumn(key, position - 1 + min_id)
    return keyed_orders.join(dimension, key) if attributes else keyed_orders
