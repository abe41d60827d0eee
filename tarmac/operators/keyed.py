"""One row per key under a total order: deduplication and latest-per-key.

Both are expressed as a grouped ``min``/``max`` of one struct that lists the
ordering columns first and every other column after them.  Compared with
``row_number()`` over a window this

* is repeatable: the struct is a total order over the row, so the survivor never
  depends on input order or partitioning;
* aggregates partially before the shuffle, so a hot key (one id repeated on a
  third of the rows, one hub airport) is reduced to one row per map task instead
  of being sorted in full by a single reducer.

NULL placement is encoded with an ``isNull`` flag in front of each value, so
"NULLs last" holds whatever the direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def ranking_struct(df: DataFrame, keys: list[str], order: list[str], descending: bool = False) -> tuple[Column, list[str]]:
    """A struct that sorts as ``pick_one`` ranks rows, and the columns behind its fields ``v0``, ``v1``..."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = list(order) + rest
    fields: list[Column] = []
    for i, name in enumerate(ranked):
        column = F.col(name)
        # ascending/min: NULL flag True sorts after False -> NULLs last.
        # descending/max: NOT NULL flag False sorts below True -> NULLs rank lowest.
        flag = column.isNotNull() if descending else column.isNull()
        fields.append(flag.alias(f"n{i}"))
        fields.append(column.alias(f"v{i}"))
    return F.struct(*fields), ranked


def pick_one(df: DataFrame, keys: list[str], order: list[str], descending: bool = False) -> DataFrame:
    """One row per ``keys``: the first under ``order`` then all remaining columns.

    ``descending=False``: lowest values first, NULLs last.
    ``descending=True``: highest values first, NULLs rank below every value.
    NULL keys form one group, as in ``GROUP BY``.  Columns keep their order.
    """
    ranking, ranked = ranking_struct(df, keys, order, descending)
    pick = F.max(ranking) if descending else F.min(ranking)
    grouped = df.groupBy(*keys).agg(pick.alias(_PICK))
    position = {name: i for i, name in enumerate(ranked)}
    return grouped.select(
        *(
            F.col(name) if name in keys else F.col(f"{_PICK}.v{position[name]}").alias(name)
            for name in df.columns
        )
    )


def deduplicate(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the lowest under ``order``, then remaining columns, NULLs last."""
    return pick_one(df, keys, order, descending=False)


def latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the highest under ``order``; NULLs rank below all values."""
    return pick_one(df, keys, order, descending=True)


def surplus_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``surplus``: rows beyond the first of each key (NULL keys form one key).

    Counted from the rows themselves, not as a difference of table counts, so a
    reconciliation built on it can actually fail.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("surplus"))
