"""Incrementally update first-contact resolution (FCR) results as contacts arrive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ringledger.deliveries import CALL_ORDER
from ringledger.functions.time import is_in_days
from ringledger.legacy.first_contact import (
    ISSUE_KEY,
    filter_timestamped_contacts,
    with_first_contact_flag,
)
from ringledger.operators.joins import semi_join
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.schemas import INT, LONG, TEXT, TIME, columns
from ringledger.sources.warehouse import Warehouse
from ringledger.sources.workspace import ScratchSpace
from ringledger.streaming.runtime import StreamJob, expand_days

_CONTACT_COLUMNS = (*CALL_ORDER, *ISSUE_KEY)
_FCR_RESULTS_SCHEMA = columns(
    call_id=LONG,
    start_time=TIME,
    flag_fcr=INT,
    repeat_call_id=LONG,
    from_phone=TEXT,
    custom1=TEXT,
)


def first_contact_verdicts(
    legacy_calls: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Build a job that maintains ``first_contact_verdicts`` for every contact that has a subject.

    A contact counts as resolved until a repeat contact arrives. A new contact can only affect results
    for the same caller and subject within the preceding repeat window, so only those are recomputed.
    """
    table = warehouse.partitioned(
        "first_contact_verdicts", _FCR_RESULTS_SCHEMA, "start_time"
    )
    window_days = math.ceil(rules.repeat_hours / 24)

    def upsert_batch(batch: DataFrame, _: str) -> None:
        batch_days = table.partitions_of(batch)
        affected_days = expand_days(batch_days, window_days, 0)
        existing_results = table.read(expand_days(affected_days, 0, window_days))
        with ScratchSpace(batch.sparkSession) as scratch:
            related_results = semi_join(existing_results, batch, ISSUE_KEY, scratch)
            contacts = scratch.table(
                related_results.select(*_CONTACT_COLUMNS).union(batch).distinct()
            )
            updated_results = with_first_contact_flag(contacts, rules).filter(
                is_in_days("start_time", affected_days)
            )
            table.upsert(scratch.table(updated_results), ["call_id"])

    return StreamJob(
        filter_timestamped_contacts(legacy_calls)
        .filter("custom1 IS NOT NULL")
        .select(*_CONTACT_COLUMNS),
        table,
        upsert_batch,
    )
