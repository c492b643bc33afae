"""Fault injection helpers that simulate a process crash in the middle of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(BaseException):
    """An injected crash that bypasses cleanup in ``except Exception`` handlers."""


@contextmanager
def killed_after(
    monkeypatch: pytest.MonkeyPatch,
    owner: object,
    name: str,
    calls: int = 1,
    counts: Callable[..., bool] | None = None,
) -> Iterator[None]:
    """Crash the enclosed block after ``owner.name`` has returned ``calls`` times.

    If ``counts`` is given, only calls whose positional arguments satisfy that predicate are counted.
    """
    original = getattr(owner, name)
    counted_results = []

    def crashing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if counts is None or counts(*args):
            counted_results.append(result)
            if len(counted_results) == calls:
                raise SimulatedCrash
        return result

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, crashing_wrapper)
        yield
