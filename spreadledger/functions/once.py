"""Keeping an expensive column computed once per row.

Catalyst inlines a projected column into every expression that reads it, and into filters pushed
below the projection. For cheap columns that is free; for a JSON parse or a long chain of checks it
repeats the work once per reference. Fencing the column behind a condition on the task's partition
id, always true but not deterministic, stops both rewrites for that column only: it stays one
computed value that later projections and filters read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(expr: Column) -> Column:
    return F.when(F.spark_partition_id() >= F.lit(0), expr)
