"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 0) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` instead of running on the given zero-based call."""
    original_method = getattr(owner, method)
    call_counter = count()

    def failing_method(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, failing_method)
        yield
