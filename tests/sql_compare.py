"""Comparison of a Spark result with rows from another engine, as multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _cell(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 6) if abs(value) < 1e12 else float(f"{value:.12g}"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, int) and not isinstance(value, bool):
        return ("f", float(value)) if abs(value) < 2**53 else ("i", value)
    return ("v", value)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, other_rows, label: str = "") -> None:
    ours, theirs = normalise(spark_rows), normalise(other_rows)
    if ours != theirs:
        only_ours = [r for r in ours if r not in theirs][:5]
        only_theirs = [r for r in theirs if r not in ours][:5]
        raise AssertionError(
            f"{label}: {len(ours)} rows vs {len(theirs)}; only in Spark {only_ours}; only in the other {only_theirs}"
        )
