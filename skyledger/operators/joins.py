"""Joins to small lookup tables.

Every join of the flight model is a left outer equi-join of the (large) leg
table to a lookup whose size does not grow with the legs: registries, the code
seed, or the airport dimension (bounded by the number of airports in the
world). A lookup is broadcast only after its row count is checked against a
bound; above the bound the hint is dropped and Spark plans a shuffle join,
with AQE free to re-plan from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for broadcasting a lookup table. A few hundred thousand
# narrow rows stay well under executor memory.
MAX_BROADCAST_ROWS = 500_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``lookup`` with a broadcast hint when it holds at most ``max_rows`` rows.

    ``rows`` is a proven upper bound on its size (for instance the row count of
    the registry it derives from); without one, a count runs on the lookup
    alone, so callers pass a small stored table or a written result, never a
    lazy plan over the legs.
    """
    if rows is None:
        rows = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if rows <= max_rows else lookup


def maybe_broadcast(lookup: DataFrame, broadcast: bool) -> DataFrame:
    """Hint ``lookup`` for broadcast when the caller has proven its size bound."""
    return F.broadcast(lookup) if broadcast else lookup


def row_counts(
    tables: dict[str, DataFrame], keys: dict[str, Sequence[str]] | None = None
) -> dict[str, tuple[int, int | None]]:
    """(rows, distinct keys) of several small tables from a single job over
    their union; distinct keys only for tables named in ``keys`` (NULLs equal)."""
    keys = keys or {}
    union = None
    for name, df in tables.items():
        key = F.to_json(F.struct(*keys[name])) if name in keys else F.lit(None).cast("string")
        part = df.select(F.lit(name).alias("t"), key.alias("k"))
        union = part if union is None else union.unionByName(part)
    stats = union.groupBy("t").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("k").alias("keys")).collect()
    found = {r["t"]: (r["rows"], r["keys"] if r["t"] in keys else None) for r in stats}
    return {name: found.get(name, (0, 0 if name in keys else None)) for name in tables}


def distinct_codes(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct values of ``column`` that are neither NULL nor empty (exact text,
    no trimming or case folding)."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != "")).select(c.alias(alias or column)).distinct()


def existence_flags(
    df: DataFrame,
    checks: Sequence[tuple[str, DataFrame, str]],
    broadcast: bool = False,
) -> DataFrame:
    """Add one non-NULL boolean per ``(flag, keys, fk)``: whether ``df[fk]`` equals
    a key of the one-column table ``keys``. Keys must be distinct, so the row
    count never changes."""
    out = df
    for i, (flag, keys, fk) in enumerate(checks):
        key_col = keys.columns[0]
        marker = f"__hit_{i}"
        lookup = maybe_broadcast(
            keys.select(F.col(key_col).alias(f"__key_{i}"), F.lit(True).alias(marker)), broadcast
        )
        out = (
            out.join(lookup, out[fk] == lookup[f"__key_{i}"], "left")
            .withColumn(flag, F.coalesce(F.col(marker), F.lit(False)))
            .drop(f"__key_{i}", marker)
        )
    return out
