"""Folding change requests per key and applying them to a table.

A change request writes some target columns. Per target column it either *replaces* the value
(a sent null overwrites) or *patches* it (only a sent non-null value writes). Several changes for
one key apply in sequence order, so the result for each column is the value of the last change
that writes it, or the stored value when none does.

That rule needs no ordered replay: per key and column it is ``max_by(value, seq)`` over the
changes that write the column, an aggregate that combines map-side, so a key with very many
changes never gathers them in one place. The folded changes (one row per key) are then joined to
the table; the join is a left join from the table, so lines without changes pass unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Write:
    """One way a change writes ``column``: ``value`` is written when ``when`` holds."""

    column: str
    value: Column
    when: Column


def replace(column: str, source: str | None = None, when: Column | None = None) -> Write:
    """The change's value (nulls included) overwrites ``column``."""
    cond = F.lit(True) if when is None else when
    return Write(column, F.col(source or column), cond)


def patch(column: str, source: str | Column | None = None, when: Column | None = None) -> Write:
    """A non-null value sent by the change overwrites ``column``; a null keeps the stored value."""
    value = F.col(source or column) if not isinstance(source, Column) else source
    cond = value.isNotNull() if when is None else (value.isNotNull() & when)
    return Write(column, value, cond)


def fold_writes(
    changes: DataFrame, key: str | Sequence[str], writes: Sequence[Write], seq: str = "change_seq"
) -> DataFrame:
    """One row per key: for each target column, the last written value and its sequence number.

    Writes to the same column from different change kinds are merged: the column gets the value
    of whichever write comes last in sequence order.
    """
    by_column: dict[str, list[Write]] = {}
    for w in writes:
        by_column.setdefault(w.column, []).append(w)
    aggs = []
    for column, ws in by_column.items():
        value = None
        cond = None
        for w in ws:
            value = F.when(w.when, w.value) if value is None else value.when(w.when, w.value)
            cond = w.when if cond is None else (cond | w.when)
        order = F.when(cond, F.col(seq))
        aggs.append(F.max_by(value, order).alias(f"_v_{column}"))
        aggs.append(F.max(order).alias(f"_s_{column}"))
    keys = [key] if isinstance(key, str) else list(key)
    return changes.groupBy(*keys).agg(*aggs)


def apply_folded(
    table: DataFrame,
    table_key: Column | Sequence[Column],
    folded: DataFrame,
    key: str | Sequence[str],
    columns: Iterable[str],
) -> DataFrame:
    """Overwrite ``columns`` of ``table`` where the folded changes wrote them; keep all table columns.

    ``table_key`` is the (normalised) key expression of the table; ``folded`` holds one row per key,
    so the join never multiplies rows. The adaptive planner broadcasts ``folded`` when its measured
    size is small and splits skewed keys of ``table`` otherwise.
    """
    columns = list(columns)
    keys = [key] if isinstance(key, str) else list(key)
    table_keys = [table_key] if isinstance(table_key, Column) else list(table_key)
    renamed = folded.select(
        *[F.col(k).alias(f"_fold_key{i}") for i, k in enumerate(keys)], *[c for c in folded.columns if c not in keys]
    )
    cond = None
    for i, tk in enumerate(table_keys):
        part = tk == F.col(f"_fold_key{i}")
        cond = part if cond is None else (cond & part)
    joined = table.join(renamed, cond, "left")
    types = {f.name: f.dataType for f in table.schema.fields}
    updates = {
        c: F.when(F.col(f"_s_{c}").isNotNull(), F.col(f"_v_{c}")).otherwise(F.col(c)).cast(types[c])
        for c in columns
    }
    return joined.withColumns(updates).select(*table.columns)


# Folded changes of up to so many keys are sent to every task.
FEW_KEYS = 20_000


def joined_unsorted(folded: DataFrame) -> DataFrame:
    """Checkpointed ``folded`` changes, marked so that a wide table joined to them is never sorted.

    Few changes are sent to every task, and the table stays where it is. Otherwise the table is shuffled
    by key, and each task looks its rows up in the changes of its keys: one row per key, so a key with
    very many table rows takes no more memory than any other.
    """
    return folded.hint("broadcast" if folded.count() <= FEW_KEYS else "shuffle_hash")


def only_newer(folded: DataFrame, key: str, last_writes: DataFrame) -> DataFrame:
    """Drop from ``folded`` the writes to columns that a later change has already written.

    ``last_writes`` has one row per ``invoice_no`` with the sequence number of the last write per column.
    """
    written = [c for c in folded.columns if c.startswith("_s_")]
    stored = last_writes.select(
        F.col("invoice_no").alias("_stored_key"), *[F.col(c).alias(f"_last{c}") for c in written]
    )
    joined = folded.join(stored, folded[key] == stored["_stored_key"], "left")
    newer = {
        c: F.when(F.col(f"_last{c}").isNull() | (F.col(c) > F.col(f"_last{c}")), F.col(c))
        for c in written
    }
    return joined.withColumns(newer).select(*folded.columns)


def for_kind(kind: str, writes: Sequence[Write], kind_col: str = "kind") -> list[Write]:
    """Restrict writes to the changes of one kind (used when a batch mixes kinds)."""
    is_kind = F.col(kind_col) == kind
    return [Write(w.column, w.value, w.when & is_kind) for w in writes]
