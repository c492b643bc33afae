"""Detect duplicate user records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.text import fold_case_and_spacing
from ringledger.operators.joins import join_null_safe
from ringledger.sources.workspace import materialise

_PERSON_KEY = ("person", "age", "sex", "income", "date_added")


def find_duplicate_users(users: DataFrame) -> DataFrame:
    """Return each duplicate user record with the id of the original record as ``first_id``.

    Records are duplicates if their names match after normalising case and whitespace, and their age,
    sex, income and date added match exactly. The product may differ.
    """
    normalised_users = users.withColumn("person", fold_case_and_spacing("name"))
    # Materialise as a table so that Spark can split skewed join partitions for heavily duplicated users.
    duplicate_groups = materialise(
        normalised_users.groupBy(*_PERSON_KEY)
        .agg(F.min("id_user").alias("first_id"), F.count("*").alias("entries"))
        .filter("entries > 1")
    )
    duplicates = join_null_safe(normalised_users, duplicate_groups, _PERSON_KEY).filter(
        "id_user > first_id"
    )
    return duplicates.select("id_user", "name", "first_id", "entries")
