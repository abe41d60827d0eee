"""Column-by-column standardization of a raw feed.

A feed is described by an ordered list of ``ColumnSpec``: the output column, the
raw column it comes from and how it is treated.  ``standardize`` turns that into
one ``select`` of built-in expressions, so Catalyst prunes unused raw columns
and the whole projection runs in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    normalize_code,
    parse_date_prefix,
    parse_utc_timestamp,
    parse_whole_number,
    to_int,
    to_int_truncated,
    to_long,
    trim_spaces,
)

# Treatment name -> expression builder.
TREATMENTS: dict[str, Callable[[Column], Column]] = {
    "keep": lambda c: c,
    "id": trim_spaces,
    "code": normalize_code,
    "timestamp": parse_utc_timestamp,
    "int_text": parse_whole_number,
    "int": to_int,
    "int_truncated": to_int_truncated,
    "long": to_long,
    "double": lambda c: c.try_cast("double"),
    "date_prefix": parse_date_prefix,
    "as_timestamp": lambda c: c.cast("timestamp"),
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    treatment: str = "keep"
    source: str | None = None

    def expression(self) -> Column:
        build = TREATMENTS[self.treatment]
        return build(F.col(self.source or self.name)).alias(self.name)


def standardize(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """Project ``df`` to the spec's columns, in spec order, applying each treatment."""
    return df.select(*(spec.expression() for spec in specs))
