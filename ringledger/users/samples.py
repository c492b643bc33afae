"""Generate random users and products to seed an empty installation.

Each random value is derived from a hash of the seed, the row id and a per-column salt, so the output
is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.functions.time import seconds, timestamp_literal
from ringledger.sources.frames import conform_to_schema
from ringledger.sources.tables import ParquetTable

# Sample product catalogue, ordered by product id starting at 1.
PRODUCT_NAMES = (
    "books",
    "films",
    "magazine",
    "games",
    "manga",
    "newspaper",
    "file",
    "yellow pages",
)

GIVEN_NAMES = tuple(
    "Aiko Amara Anton Bao Boris Chiara Dara Dmitri Elif Emeka Farid Freya Galina Hana Ilya Imani Ingrid Jun Kamal "
    "Lena Luca Mateo Mira Nadia Nikolai Olga Omar Priya Rustam Sanna Soren Tariq Vera Wei Yara Yusuf Zoya".split()
)

# Inclusive bounds for the generated values.
AGE_RANGE = (18, 80)
INCOME_CENTS_RANGE = (50_000, 5_000_000)
ADDED_EPOCH_SECONDS_RANGE = (1_234_567_891, 1_634_567_891)


def _random_int(seed: int, salt: str, low: int, high: int) -> Column:
    return (
        F.pmod(F.xxhash64("id", F.lit(seed), F.lit(salt)), F.lit(high - low + 1)) + low
    )


def _random_choice(seed: int, salt: str, options: Sequence[str]) -> Column:
    options_array = F.split(F.lit(",".join(options)), ",")
    return F.get(
        options_array, _random_int(seed, salt, 0, len(options) - 1).cast("int")
    )


def _random_date_added(seed: int, salt: str) -> Column:
    return timestamp_literal(date(1970, 1, 1)) + seconds(
        _random_int(seed, salt, *ADDED_EPOCH_SECONDS_RANGE)
    )


def generate_sample_products(spark: SparkSession, seed: int) -> DataFrame:
    """Generate the sample product catalogue with a random ``date_added`` for each product."""
    column_exprs = {
        "id_products": F.col("id"),
        "name_product": F.element_at(
            F.lit(list(PRODUCT_NAMES)), F.col("id").cast("int")
        ),
        "date_added": _random_date_added(seed, "product added"),
    }
    return conform_to_schema(
        spark.range(1, len(PRODUCT_NAMES) + 1, numPartitions=1).withColumns(
            column_exprs
        ),
        schemas.PRODUCTS,
    )


def generate_sample_users(
    spark: SparkSession, first_id: int, count: int, seed: int
) -> DataFrame:
    """Generate ``count`` users with consecutive ids and independent, uniformly distributed values."""
    column_exprs = {
        "id_user": F.col("id"),
        "id_products": _random_int(seed, "product", 1, len(PRODUCT_NAMES)),
        "name": F.concat_ws(
            " ",
            _random_choice(seed, "first name", GIVEN_NAMES),
            _random_choice(seed, "second name", GIVEN_NAMES),
        ),
        "age": _random_int(seed, "age", *AGE_RANGE),
        "sex": _random_choice(seed, "sex", ("M", "F")),
        "income": _random_int(seed, "income", *INCOME_CENTS_RANGE) / 100,
        "date_added": _random_date_added(seed, "user added"),
    }
    return conform_to_schema(
        spark.range(first_id, first_id + count).withColumns(column_exprs), schemas.USERS
    )


def append_sample_users(users_table: ParquetTable, count: int, seed: int) -> DataFrame:
    """Append random users with ids above the current maximum and return the new rows from the table."""
    max_id = users_table.read().agg(F.zeroifnull(F.max("id_user"))).first()[0]
    users_table.append(
        generate_sample_users(users_table.spark, max_id + 1, count, seed)
    )
    return users_table.read().filter(F.col("id_user") > max_id)
