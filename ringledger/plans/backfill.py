"""Backfills of mart partitions outside the refresh window, for late-arriving records and dimension edits."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from ringledger.functions.time import timestamp_literal
from ringledger.mart.days import calls_of_days, report_days
from ringledger.mart.edits import Dimensions, get_edited_dimensions, find_affected_days
from ringledger.mart.storage import rebuild_days
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.session import run_concurrently
from ringledger.sources.inputs import Inputs
from ringledger.sources.tables import Partition, TimePartitionedTable
from ringledger.sources.workspace import ScratchSpace


def backfill_mart(
    inputs: Inputs,
    mart: TimePartitionedTable,
    loaded_since: datetime,
    rules: Rules = DEFAULT_RULES,
) -> set[Partition]:
    """Rebuild every daily partition, regardless of age, with records loaded at or after ``loaded_since``.

    No other day is read from the source or rewritten in the mart. Returns the rebuilt partitions.
    """
    calls = inputs.dated_calls()
    days = report_days(
        calls.filter(F.col("loaded_at") >= timestamp_literal(loaded_since)), rules
    )
    if days:
        rebuild_days(
            mart,
            days,
            calls_of_days(calls, days, rules),
            inputs.dictionary,
            inputs.targets,
            rules,
        )
    return days


def backfill_edits(
    inputs: Inputs,
    mart: TimePartitionedTable,
    built_at: datetime,
    rules: Rules = DEFAULT_RULES,
) -> set[Partition]:
    """Rebuild every daily partition affected by dictionary or target edits made at or after ``built_at``.

    Affected partitions are rebuilt regardless of age, and no others are rewritten. Returns the rebuilt partitions.
    """
    calls = inputs.dated_calls()
    with ScratchSpace(inputs.spark) as scratch:
        snapshots = (
            *get_edited_dimensions(inputs, built_at),
            *get_edited_dimensions(inputs),
        )
        materialised = run_concurrently(
            inputs.spark, *(partial(scratch.table, df) for df in snapshots)
        )
        old_dimensions = Dimensions(*materialised[:2])
        new_dimensions = Dimensions(*materialised[2:])
        days = find_affected_days(calls, old_dimensions, new_dimensions, rules)
        if days:
            rebuild_days(
                mart, days, calls_of_days(calls, days, rules), *new_dimensions, rules
            )
    return days
