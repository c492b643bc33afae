"""Apply edits to the service dictionary and client targets, and find the affected report days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.functions.calls import report_time, service_key
from ringledger.functions.time import truncate_to_day, timestamp_literal
from ringledger.mart import enrichment
from ringledger.mart.days import report_days
from ringledger.mart.enrichment import (
    REPORT_NAME_COLUMNS,
    SERVICE_ATTRIBUTES,
    TARGET_VALUE_COLUMNS,
)
from ringledger.operators.joins import join_null_safe
from ringledger.operators.ranking import first_per_group
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.inputs import Inputs
from ringledger.sources.workspace import ScratchSpace

_VERSION_EDIT_KEY = ("tenant_name", "service_name", "date_start")
_TARGET_EDIT_KEY = ("client", "call_type", "media_type", "date_start")
# All columns that determine which service versions and targets a record joins to.
_JOIN_INPUT_COLUMNS = (
    "tenant_name",
    "service_name",
    "start_time",
    "media_type",
    "caller_phone_type",
    "callee_phone_type",
)


class Dimensions(NamedTuple):
    dictionary: DataFrame
    targets: DataFrame


def apply_edits(
    df: DataFrame,
    edits: DataFrame,
    key_columns: Sequence[str],
    before: datetime | None = None,
) -> DataFrame:
    """Apply ``edits`` to ``df``, optionally only those made earlier than ``before``.

    Only the latest edit per key applies: 'delete' removes all rows for the key, and 'put' upserts,
    replacing them with the edit's row. Any other action is a draft and is ignored.
    """
    edits = edits.filter("action IN ('put', 'delete')")
    if before is not None:
        edits = edits.filter(F.col("changed_at") < timestamp_literal(before))
    latest_edits = first_per_group(
        edits, key_columns, [F.desc("changed_at"), F.desc("edit_id")]
    )
    unchanged_rows = join_null_safe(
        df, edits.select(*key_columns), key_columns, "left_anti"
    )
    return unchanged_rows.union(
        latest_edits.filter("action = 'put'").select(*df.columns)
    )


def get_edited_dimensions(inputs: Inputs, before: datetime | None = None) -> Dimensions:
    """Return the current dictionary and targets, or their state just prior to ``before``."""
    dictionary = inputs.read("service_dictionary", schemas.SERVICE_DICTIONARY)
    targets = inputs.read("client_targets", schemas.CLIENT_TARGETS)
    return Dimensions(
        apply_edits(dictionary, inputs.dictionary_edits, _VERSION_EDIT_KEY, before),
        apply_edits(targets, inputs.target_edits, _TARGET_EDIT_KEY, before),
    )


class EditedInputs(Inputs):
    """Input tables with all edits applied. After edits are backfilled, refreshes must use these to avoid reverting them."""

    @property
    def dictionary(self) -> DataFrame:
        return get_edited_dimensions(self).dictionary

    @property
    def targets(self) -> DataFrame:
        return get_edited_dimensions(self).targets


def _symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between ``old`` and ``new``."""
    signed_rows = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    return (
        signed_rows.groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign <> 0")
        .drop("_sign")
    )


def _find_changed_intervals(old: Dimensions, new: Dimensions) -> DataFrame:
    """Return changed service versions, plus versions whose client has a changed target, with that target's date range."""
    versions = [
        enrichment.prepare_service_versions(dimensions.dictionary).drop(
            *SERVICE_ATTRIBUTES
        )
        for dimensions in (old, new)
    ]
    changed_periods = _symmetric_difference(
        *(
            enrichment.prepare_target_periods(dimensions.targets)
            for dimensions in (old, new)
        )
    )
    changed_periods = changed_periods.selectExpr(
        "target_client AS client", "valid_from AS first_day", "valid_to AS last_day"
    ).dropna()
    intervals = _symmetric_difference(*versions).unionByName(
        versions[0].join(changed_periods, "client"), allowMissingColumns=True
    )
    return intervals.drop(*REPORT_NAME_COLUMNS).distinct()


def find_affected_days(
    calls: DataFrame, old: Dimensions, new: Dimensions, rules: Rules = DEFAULT_RULES
) -> set[int | None]:
    """Return the report days on which a contact's report names, targets or match count differ under ``new``.

    A single scan of six columns selects the records within a changed interval, and only those are
    joined to both the old and new dimensions. Reverted edits, and edits that change only contract
    details, therefore affect no days.
    """
    in_changed_interval = (
        F.expr(
            "tenant_name = version_tenant AND start_time BETWEEN valid_from AND valid_to"
        )
        & (service_key() == F.col("version_service"))
        & (
            F.col("first_day").isNull()
            | truncate_to_day(report_time(rules)).between(
                F.col("first_day"), F.col("last_day")
            )
        )
    )
    with ScratchSpace(calls.sparkSession) as scratch:
        changed_intervals = scratch.table(_find_changed_intervals(old, new))
        candidate_calls = scratch.table(
            calls.select(*_JOIN_INPUT_COLUMNS).join(
                changed_intervals, in_changed_interval, "left_semi"
            )
        )

        def join_dimensions(dimensions: Dimensions) -> DataFrame:
            contacts = enrichment.match_contacts(
                candidate_calls, dimensions.dictionary, rules
            )
            contacts_with_targets = enrichment.attach_targets(
                contacts, dimensions.targets
            )
            return contacts_with_targets.select(
                *_JOIN_INPUT_COLUMNS, *REPORT_NAME_COLUMNS, *TARGET_VALUE_COLUMNS
            )

        return report_days(
            _symmetric_difference(join_dimensions(old), join_dimensions(new)), rules
        )
