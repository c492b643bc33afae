"""Business rules that are configurable per contact centre."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Time zone offsets and thresholds shared by all jobs.

    Attributes:
        report_offset_hours: UTC offset of the reporting time zone. Calls are recorded in UTC.
        log_offset_hours: UTC offset of the timestamps in registries and audit logs.
        short_abandon_seconds: Calls abandoned sooner than this do not count against the centre.
        repeat_hours: A follow-up contact within this window is treated as a repeat of the same issue.
        chat_clients: Clients whose conferenced chats count as regular contacts.
        subtract_set_aside: Subtract calls that ended in the IVR and short abandons from the service-level
            denominator. The published mart has always added them, so that is the default.
    """

    report_offset_hours: int = 3
    log_offset_hours: int = 7
    short_abandon_seconds: int = 5
    repeat_hours: int = 24
    chat_clients: tuple[str, ...] = ("Brelvika",)
    subtract_set_aside: bool = False


DEFAULT_RULES = Rules()
