"""Allow or block URLs using host and path rules.

With its labels reversed (``com.example.``), a host is a prefix of all its subdomains. One range
join (:mod:`~ringledger.llm.prefix_join`) matches each distinct host to the rules for that host and
its parent domains. A second join then finds, for each matched host, the rule paths that are a prefix
of the URL's path. Neither the rules nor the URLs of a single host need to fit in one task.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ringledger.llm import tasks
from ringledger.llm.lookups import prepare_lookup_table
from ringledger.llm.prefix_join import join_prefixes
from ringledger.operators.joins import join_null_safe
from ringledger.sources.frames import create_literal_df
from ringledger.sources.workspace import ScratchSpace, materialise

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that :func:`apply_url_rules` expects."""
    schema = StructType([StructField(name, StringType()) for name in Rule._fields])
    return create_literal_df(spark, schema, (rule._asdict() for rule in rules))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def extract_url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(reversed_host: Column) -> Column:
    return F.concat(reversed_host, F.lit("/"), F.col("path")).alias("key")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Return the id, ``host``, ``path``, matching ``rule`` and ``verdict`` for the ``url`` of each row in ``pages``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence; ties
    go to the longer host, then to a block. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A port or user
    name counts as part of the host. Null ids and duplicate rows are preserved. A null rule path is
    treated as empty, and rules with an invalid host or verdict are ignored. Either DataFrame may be
    empty. Other columns are ignored.
    """
    host = _ascii_lower(tasks.sanitize_utf8("host"))
    path = F.coalesce(tasks.sanitize_utf8("path"), F.lit(""))
    rules = rules.select("verdict", host.alias("host"), path.alias("path"))
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").rlike(r"\A[^/]+\z")
    ).distinct()
    reversed_host = _reverse_host(F.col("host"))
    rule_text = F.concat("host", "path")
    lengths = (
        F.length(rule_text).alias("rule_length"),
        F.length("host").alias("host_length"),
    )
    rule_priority = F.struct(*lengths, "verdict", rule_text.alias("rule"))

    with ScratchSpace(pages.sparkSession) as scratch:
        url = tasks.sanitize_utf8("url")
        urls = pages.select(
            F.col(id_column).alias("id"),
            extract_url_host(url).alias("host"),
            extract_url_path(url).alias("path"),
        )
        urls = scratch.table(urls.withColumn("row", F.monotonically_increasing_id()))

        hosts = urls.select("host").distinct().withColumn("key", reversed_host)
        rule_hosts = rules.select(
            reversed_host.alias("key"), reversed_host.alias("match")
        ).distinct()
        host_matches = scratch.table(
            join_prefixes(hosts, rule_hosts, scratch)
            .filter("size(matches) > 0")
            .drop("key")
        )

        scoped_urls = urls.join(host_matches, "host", "left").withColumn(
            "scope", F.explode_outer("matches")
        )
        keyed_urls = scoped_urls.select(
            *urls.columns, _path_key(F.coalesce("scope", F.lit("")))
        )
        path_matches = join_prefixes(
            keyed_urls,
            rules.select(_path_key(reversed_host), rule_priority.alias("match")),
            scratch,
        )
        best_matches = materialise(
            path_matches.groupBy(*urls.columns).agg(
                F.max(F.array_max("matches")).alias("best")
            )
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_matches.select(
        F.col("id").alias(id_column), "host", "path", "best.rule", verdict
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows of ``pages`` that :func:`apply_url_rules` allows, preserving all columns."""
    blocked_urls = apply_url_rules(
        pages.select("url").distinct(), rules, "url", default
    ).filter(F.col("verdict") == BLOCK)
    nested_pages = pages.select(F.struct("*").alias("row"), "url")
    return join_null_safe(
        nested_pages, prepare_lookup_table(blocked_urls.select("url")), ["url"], "anti"
    ).select("row.*")
