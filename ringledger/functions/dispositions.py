"""Disposition codes written by the telephone switch, grouped by caller outcome."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = ("CALLER_TERMINATED", "CALLEE_TERMINATED", "REPLIED", "SENT")
TRANSFERRED = ("TRANSFERRED", "CALLER_TRANSFERRED", "FORWARDED")
ABANDONED_IN_IVR = ("ABANDONED",)
LOST_IN_QUEUE = ("ABANDONED_QUEUE",)
LOST_RINGING = ("ABANDONED_RINGING", "NO_ANSWER")
BUSY = ("CALLED_PARTY_BUSY", "NETWORK_BUSY")
SELF_SERVED = ("SELF_SERVICE",)
CALLBACK = ("CALLBACK_REQUESTED",)
CONFERENCE = ("CONFERENCED",)
UNREPLIED = ("CLOSED_WITHOUT_REPLY",)
SYSTEM = ("SYSTEM_DISCONNECTED", "UNDEFINED")

ANSWERED = COMPLETED + TRANSFERRED
LOST_WHILE_WAITING = LOST_IN_QUEUE + LOST_RINGING + BUSY
# Callback requests and conference legs accompany another record, so they are excluded from volume counts.
COUNTED_DISPOSITIONS = (
    ANSWERED + ABANDONED_IN_IVR + LOST_WHILE_WAITING + SELF_SERVED + UNREPLIED + SYSTEM
)
KNOWN_DISPOSITIONS = COUNTED_DISPOSITIONS + CALLBACK + CONFERENCE

DISPOSITION_SQL = "coalesce(disposition, 'UNDEFINED')"


def has_disposition_sql(codes: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether the disposition is in ``codes``. It never evaluates to null."""
    quoted_codes = ", ".join(f"'{code}'" for code in codes)
    return f"{DISPOSITION_SQL} IN ({quoted_codes})"


def has_disposition(codes: Iterable[str]) -> Column:
    return F.expr(has_disposition_sql(codes))
