"""The 22 row-level flags that classify an inbound or outbound record.

Most dispositions identify the outcome of a contact. System dispositions do not, so those records
are *inconclusive* and are classified by their stage durations instead. Conferenced chats for the
clients in ``Rules.chat_clients`` are treated the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions import dispositions as codes
from ringledger.functions.calls import total_seconds
from ringledger.functions.dispositions import DISPOSITION_SQL, has_disposition
from ringledger.rules import DEFAULT_RULES, Rules

# Encode each record's disposition once as a single bit, so that each flag is a bitmask test
# instead of a series of string comparisons. Unknown dispositions map to 0.
_END_CODE_BITS = {
    code: 1 << position for position, code in enumerate(codes.KNOWN_DISPOSITIONS)
}
_END_CODE_BIT_SQL = " ".join(
    [
        f"CASE {DISPOSITION_SQL}",
        *(f"WHEN '{code}' THEN {bit}" for code, bit in _END_CODE_BITS.items()),
        "ELSE 0 END",
    ]
)


def _has_end_code(end_codes: Iterable[str]) -> str:
    return f"(_ending & {sum(_END_CODE_BITS[code] for code in end_codes)}) > 0"


_HAS_SYSTEM_END_CODE = _has_end_code(codes.SYSTEM)
_HAS_NO_TALK = f"({_HAS_SYSTEM_END_CODE} OR _counted_chat) AND talk_time = 0"

DISPOSITION_FLAGS = {
    "flag_new_disposition": f"NOT {_has_end_code(codes.KNOWN_DISPOSITIONS)}",
    "flag_callback": _has_end_code(codes.CALLBACK),
    "flag_conferenc": _has_end_code(codes.CONFERENCE),
    "call_all": f"{_has_end_code(codes.COUNTED_DISPOSITIONS)} OR _counted_chat",
    "flag_answer": _has_end_code(codes.ANSWERED),
    "flag_answer_ivr": _has_end_code(codes.SELF_SERVED),
    "flag_not_reply": _has_end_code(codes.UNREPLIED),
    "flag_lost_ivr": _has_end_code(codes.ABANDONED_IN_IVR),
    "flag_lost_que": _has_end_code(codes.LOST_IN_QUEUE),
    "flag_lost_ring": _has_end_code(codes.LOST_RINGING),
    "flag_not_reach": _has_end_code(codes.BUSY),
    "flag_transfer": _has_end_code(codes.TRANSFERRED),
    "flag_disconnect": _HAS_SYSTEM_END_CODE,
}

TIMING_FLAGS = {
    "flag_with_talk": f"talk_time > 0 AND (_counted_chat OR {_HAS_SYSTEM_END_CODE} AND media_type IS DISTINCT FROM 'EMAIL')",
    "flag_no_talk": _HAS_NO_TALK,
    "flag_no_talk_no_ring_no_que": f"{_HAS_NO_TALK} AND pending_time = 0 AND queue_time = 0",
    "flag_no_talk_no_ring_with_que": f"{_HAS_NO_TALK} AND pending_time = 0 AND queue_time > 0",
    "flag_no_talk_with_ring": f"{_HAS_NO_TALK} AND pending_time > 0",
    "flag_no_talk_with_que_short": f"{_HAS_NO_TALK} AND _short_wait AND wait_time > 0",
    "flag_lost_que_short": f"_short_wait AND {_has_end_code(codes.LOST_WHILE_WAITING)}",
    "flag_out_autodial": (
        f"{_has_end_code(codes.ABANDONED_IN_IVR + codes.SYSTEM)}"
        " AND talk_time = 0 AND caller_login_id IS NULL AND call_type = 'out'"
    ),
    "flag_out_manual_call": "caller_login_id IS NOT NULL AND call_type = 'out'",
}


def with_flags(contacts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``wait_time`` and a 0/1 column for each flag. Conditions that evaluate to null yield 0."""
    wait_time = total_seconds("queue_time", "pending_time")
    is_listed_chat = (F.col("media_type") == "CHAT") & F.col("client").isin(
        *rules.chat_clients
    )
    temp_columns = {
        "_ending": F.expr(_END_CODE_BIT_SQL),
        "_short_wait": wait_time < rules.short_abandon_seconds,
        "_counted_chat": has_disposition(codes.CONFERENCE) & is_listed_chat,
    }
    flag_exprs = (
        f"IF({condition}, 1, 0) AS {name}"
        for name, condition in (DISPOSITION_FLAGS | TIMING_FLAGS).items()
    )
    return (
        contacts.withColumns({"wait_time": wait_time, **temp_columns})
        .selectExpr("*", *flag_exprs)
        .drop(*temp_columns)
    )
