"""Synthetic order feeds of any size, for demos and load tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Product catalogue: product ID, name and list price in yen.
CATALOGUE = (
    ("P001", "Rice cooker", 8800),
    ("P002", "Espresso machine", 24800),
    ("P003", "Cast-iron teapot", 3980),
    ("P004", "Bamboo steamer", 2480),
    ("P005", "Carving knife", 6800),
    ("P006", "Stock pot", 9800),
    ("P007", "Pepper mill", 3200),
    ("P008", "Bread maker", 12800),
    ("P009", "Copper pan", 14800),
    ("P010", "Chopping board", 4500),
)
# Common Japanese family and given names, combined at random.
_FAMILY_NAMES = (
    "佐藤",
    "鈴木",
    "高橋",
    "田中",
    "伊藤",
    "渡辺",
    "山本",
    "中村",
    "小林",
    "加藤",
)
_GIVEN_NAMES = ("葵", "蓮", "陽菜", "湊", "結衣", "大輝", "美咲", "翔太", "凛", "悠真")


@dataclass(frozen=True)
class FeedProfile:
    """Configuration for a synthetic feed.

    Attributes:
        statuses: Sampled uniformly, so repeating a status increases its frequency.
        stable_names: Whether a customer has the same name on every order.
    """

    products: int
    customers: int
    first_date: date
    last_date: date
    statuses: tuple[str, ...]
    stable_names: bool
    id_digits: int


DEMO_PROFILE = FeedProfile(
    products=5,
    customers=200,
    first_date=date(2024, 1, 1),
    last_date=date(2024, 12, 30),
    statuses=("completed", "pending", "cancelled"),
    stable_names=False,
    id_digits=5,
)
LOAD_TEST_PROFILE = FeedProfile(
    products=10,
    customers=1000,
    first_date=date(2020, 1, 1),
    last_date=date(2024, 12, 31),
    statuses=("completed", "completed", "completed", "pending", "cancelled"),
    stable_names=True,
    id_digits=6,
)


def generate_orders(
    spark: SparkSession, count: int, profile: FeedProfile = DEMO_PROFILE, seed: int = 42
) -> DataFrame:
    """Generate ``count`` typed orders with unique IDs.

    Values are derived by hashing the order number and seed, so the output is deterministic
    regardless of partitioning or task retries.
    """
    order_number = F.col("id")

    def sample_index(
        field: str, num_choices: int, key: Column = order_number
    ) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(field), key), F.lit(num_choices)
        ).cast("int")

    def sample(field: str, values: Sequence, key: Column = order_number) -> Column:
        return F.get(F.lit(list(values)), sample_index(field, len(values), key))

    customer_number = sample_index("customer", profile.customers) + 1
    name_key = customer_number if profile.stable_names else order_number
    name_parts = sample("family", _FAMILY_NAMES, name_key), sample(
        "given", _GIVEN_NAMES, name_key
    )
    product_ids, product_names, prices = zip(*CATALOGUE[: profile.products])
    num_days = (profile.last_date - profile.first_date).days + 1
    return spark.range(1, count + 1).select(
        F.format_string(f"ORD-%0{profile.id_digits}d", order_number).alias("order_id"),
        F.format_string("C-%04d", customer_number).alias("customer_id"),
        F.concat_ws(" ", *name_parts).alias("customer_name"),
        sample("product", product_ids).alias("product_id"),
        sample("product", product_names).alias("product_name"),
        (sample_index("quantity", 5) + 1).alias("quantity"),
        sample("product", prices).alias("unit_price"),
        F.date_add(F.lit(profile.first_date), sample_index("date", num_days)).alias(
            "order_date"
        ),
        sample("status", profile.statuses).alias("status"),
    )
