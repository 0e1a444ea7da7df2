"""Utilities for half-open intervals within a text."""

from collections.abc import Iterable, Mapping

SPAN_SCHEMA = "struct<start: int, end: int>"


def merged(spans: Iterable[Mapping[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint intervals."""
    intervals: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if intervals and start <= intervals[-1][1]:
            intervals[-1] = (intervals[-1][0], max(intervals[-1][1], end))
        else:
            intervals.append((start, end))
    return intervals


def find_gaps(intervals: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Return the ranges between 0 and `length` that the sorted, disjoint `intervals` do not cover."""
    bounds = [0, *(bound for interval in intervals for bound in interval), length]
    return [
        (start, end)
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        if start < end
    ]
