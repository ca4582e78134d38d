"""Fault injection helpers that simulate a node failure at chosen points in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from airtrace.sources.files import Files


class Stopped(Exception):
    """A failure injected by a test."""


@contextmanager
def stop_at_move(
    should_fail: Callable[[str], bool], after: bool = False
) -> Iterator[None]:
    """Raise `Stopped` just before (or `after`) each move whose target matches `should_fail`."""
    original_move = Files.move

    def failing_move(files: Files, source: str, target: str) -> None:
        inject_failure = should_fail(target)
        if after or not inject_failure:
            original_move(files, source, target)
        if inject_failure:
            raise Stopped(target)

    with mock.patch.object(Files, "move", failing_move):
        yield


def match_nth_move(move_index: int) -> Callable[[str], bool]:
    """Return a predicate that matches the move at the zero-based `move_index`."""
    counter = count()
    return lambda _: next(counter) == move_index


def stop_before_seal(job: str = ""):
    """Fail after a load has written its files but before it changes any table."""
    return stop_at_move(lambda target: f"{job}/sealed/" in target)


def stop_after_seal(job: str = ""):
    """Fail after a load is committed but before any of its files are moved."""
    return stop_at_move(lambda target: f"{job}/sealed/" in target, after=True)


def stop_after_publishing(job: str = ""):
    """Fail after a load completes but before its stream records that, forcing a batch retry."""
    return stop_at_move(lambda target: f"{job}/published/" in target, after=True)
