"""Totals and lookups of sales lines, in tasks whose memory does not grow with the sales."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sales lines per task where lines are gathered by key; what a task then holds is a small part of its memory.
GATHERED_LINES = 250_000


def gathering_tasks(lines: int) -> int:
    """How many tasks gather so many sales lines by key."""
    return max(1, -(-lines // GATHERED_LINES))


#: Rows of a lookup that every task may hold whole, at about 100 bytes each.
WHOLE_LOOKUP_ROWS = 1_000_000


def hashed_lookup(lookup: DataFrame, rows: int) -> DataFrame:
    """A lookup of so many rows for a join that never sorts the other side, and leaves it where it is if the lookup is small.

    Nothing is sent whole to all tasks if the session forbids that (``spark.sql.autoBroadcastJoinThreshold`` below zero).
    """
    allowed = not lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return F.broadcast(lookup) if allowed and rows <= WHOLE_LOOKUP_ROWS else lookup.hint("shuffle_hash")


def dealt_out(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows with equal keys in the same one of ``tasks`` tasks; without a number Spark deals them out where it needs to."""
    return rows.repartition(tasks, *keys) if tasks else rows


def totals_by(
    lines: DataFrame,
    keys: list[str],
    distinct: Mapping[str, str],
    totals: Mapping[str, tuple[Callable[[str], Column], Column]],
    tasks: int | None = None,
) -> DataFrame:
    """One row per combination of ``keys``: distinct values of some columns, and totals over its lines.

    ``distinct`` gives the columns to count and the names of the counts; ``totals`` gives names, an aggregate that may be
    taken in two steps (``F.sum``, ``F.min`` or ``F.max``) and what it is taken of.  Each line is dealt out once
    per counted column, by keys and value: no task holds more values than it was dealt, and a hot key
    is shared by many tasks.
    """
    given = lines.select(*keys, *distinct, *(column.alias(name) for name, (_, column) in totals.items()))

    def only(name: str, wanted: bool) -> Column:
        return (F.col(name) if wanted else F.lit(None).cast(given.schema[name].dataType)).alias(name)

    first = next(iter(distinct))
    copies = [F.struct(*(only(name, name == own) for name in distinct), *(only(name, own == first) for name in totals)) for own in distinct]
    dealt = dealt_out(given.select(*keys, F.inline(F.array(*copies))), tasks, *keys, *distinct)
    steps = [how(name).alias(name) for name, (how, _) in totals.items()]
    once = dealt.groupBy(*keys, *distinct).agg(*steps) if steps else dealt.distinct()
    return once.groupBy(*keys).agg(*(F.count(column).alias(name) for column, name in distinct.items()), *steps)
