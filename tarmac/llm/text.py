"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root

#: ASCII white space, which separates words.
WHITESPACE = " \t\n\v\f\r"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; an empty array for NULL."""
    spaced = F.coalesce(text, F.lit(""))
    for character in WHITESPACE[1:]:  # several times faster than one translate()
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], start: int, block: int = 500) -> Column:
    """What ``combine`` makes of the elements before each element of an integer array, from ``start`` on.

    Arrays are taken in blocks, as appending to one long array would copy it once per element.
    """
    first = F.lit(start).cast("bigint")

    def before(numbers: Column, begin: Column) -> Column:
        state = F.struct(begin.alias("so_far"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(
            numbers,
            state,
            lambda s, x: F.struct(combine(s["so_far"], x).alias("so_far"), F.concat(s["before"], F.array(s["so_far"])).alias("before")),
            lambda s: s["before"],
        )

    def blocks(longs: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(longs) / block).cast("int"))
        return F.transform(starts, lambda b: F.slice(longs, b * block + 1, block))

    def joined(parts: Column) -> Column:
        of_blocks = F.transform(parts, lambda numbers: F.aggregate(numbers, first, lambda a, b: combine(a, b)))
        return F.flatten(F.zip_with(parts, before(of_blocks, first), before))

    return bind(bind(F.transform(values, lambda x: x.cast("bigint")), blocks), joined)


def running_total(lengths: Column) -> Column:
    """Sums of the elements before each element of an integer array."""
    return running(lengths, lambda a, b: a + b, 0)


#: Characters before a match that ``matches`` returns with it.
CONTEXT = 24


def matches(text: Column, pattern: str, group: int = 0, holds: str = "") -> Column:
    """Non-overlapping matches of a regular expression, leftmost first.

    An array of structs ``start``, ``end`` (code points, end exclusive), ``match``,
    ``part`` (the text of ``group``) and ``before`` (what stands just before, from the last match on).  The pattern must not match the empty string.
    ``holds`` is a string that every match contains; texts without it are passed by.
    """

    def located(m: Column) -> Column:
        steps = F.zip_with(m["gaps"], m["found"], lambda g, x: F.length(g) + F.coalesce(F.length(x), F.lit(0)))
        starts = F.zip_with(running_total(steps), m["gaps"], lambda before, g: before + F.length(g))
        rows = F.arrays_zip(F.slice(starts, F.lit(1), F.size(m["found"])).alias("start"), m["found"].alias("match"), m["parts"].alias("part"), F.slice(m["gaps"], F.lit(1), F.size(m["found"])).alias("gap"))
        return F.transform(
            rows,
            lambda r: F.struct(r["start"], (r["start"] + F.length(r["match"])).alias("end"), r["match"], r["part"], F.right(r["gap"], F.lit(CONTEXT)).alias("before")),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    split = F.struct(found.alias("found"), parts.alias("parts"), F.split(text, pattern).alias("gaps"))
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,match:string,part:string,before:string>>")
    return F.when(F.contains(text, F.lit(holds)) & F.regexp_like(text, F.lit(pattern)), bind(split, located)).otherwise(nothing)


def spans_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of structs with those fields, by start and then by place in ``kinds``, joined by commas."""
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"].alias("kind")))
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
