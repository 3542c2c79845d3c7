"""Applying change records (inserts, updates, deletes) to the journey table.

The newest change per key is found with ``max`` over a struct led by the
change sequence, which combines map-side, so an id with very many changes
never gathers in one task. Untouched rows are kept with an anti join on the
key; the planner broadcasts the changed keys while they are small and
otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schemas import JOURNEY_DATA_COLUMNS


def latest_changes(changes: DataFrame, key: str = "journey_id", sequence: str = "change_seq",
                   columns: Sequence[str] = JOURNEY_DATA_COLUMNS) -> DataFrame:
    """The deciding change per key: its operation and its new image."""
    values = [c for c in columns if c != key]
    newest = F.max(F.struct(F.col(sequence), F.col("op"), *[F.col(c) for c in values]))
    return (changes.where(F.col(key).isNotNull())
            .groupBy(key).agg(newest.alias("c"))
            .select(key, F.col(f"c.{sequence}").alias(sequence), F.col("c.op").alias("op"),
                    *[F.col(f"c.{c}").alias(c) for c in values]))


def apply_changes(base: DataFrame, changes: DataFrame, key: str = "journey_id",
                  sequence: str = "change_seq",
                  columns: Sequence[str] = JOURNEY_DATA_COLUMNS) -> DataFrame:
    """Rows after applying changes: the newest change per key wins, D removes.

    Rows whose key has no change, and rows with a NULL key, stay unchanged.
    """
    return apply_latest(base, latest_changes(changes, key, sequence, columns), key, columns)


def apply_latest(base: DataFrame, latest: DataFrame, key: str = "journey_id",
                 columns: Sequence[str] = JOURNEY_DATA_COLUMNS) -> DataFrame:
    """As ``apply_changes``, from the one deciding change per key."""
    kept = base.select(*columns).join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.where(F.col("op").isin("I", "U")).select(*columns))


def touched_days(base: DataFrame, latest: DataFrame, key: str = "journey_id") -> DataFrame:
    """Days that gain, lose or change rows: old days of changed keys and new days of upserts."""
    old = (base.join(latest.select(key), key, "left_semi")
           .select(F.make_date("year", "month", "day").alias("date")))
    new = latest.where(F.col("op").isin("I", "U")).select(F.to_date("timestamp").alias("date"))
    return old.unionByName(new).where(F.col("date").isNotNull()).distinct()
