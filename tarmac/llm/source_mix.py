"""Mixes sources to target weights, repeating documents as little as possible.

A document may belong to several sources.  Documents with the same membership are alike
for the plan, so they are summed by membership pattern.  A min-cost flow then routes
words from patterns to the sources' targets: the first use of a word is free, a second
costs 1, a third 2 and so on, so that repetition is spread thin.  The plan says how many
words of each pattern the mix takes; documents are then chosen in a seeded order.

The flow runs over sums: its size is the number of patterns, not of documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import checkpointed, free_name, words

#: Documents of a pattern are summed in 2**12 slices of the seeded order.
SLICE_BITS = 12


def source_targets(sizes: dict, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2) -> dict:
    """Words to take from each source.

    Sources in code-point order, NULL last, have the ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most_repeats`` times its source; what
    is over is shared out again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), list(order), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] > most_repeats * sizes[s] * total]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        for s in full:
            targets[s] = float(most_repeats * sizes[s])
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def route_words(patterns: dict[tuple, int], targets: dict, most_repeats: int = 2) -> dict[tuple, int]:
    """Words to take of each membership pattern, by successive cheapest paths.

    Arcs run from a start to the patterns (one for each use of their words, at rising
    cost), on to their sources, and from these to an end, up to their targets.
    """
    arcs: list[list] = []  # to, room, cost; the arc back is at the index with the last bit flipped
    out: dict = {}

    def connect(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, r, c])

    for pattern, size in patterns.items():
        for use in range(most_repeats):
            connect("start", ("pattern", pattern), size, use)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), most_repeats * size, 0)
    for source, target in targets.items():
        connect(("source", source), "end", round(target), 0)
    while True:
        cost, came, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            at = queue.popleft()
            for i in out.get(at, ()):
                to, room, price = arcs[i]
                if room > 0 and cost[at] + price < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[at] + price, i
                    queue.append(to)
        if "end" not in cost:
            break
        path, at = [], "end"
        while at != "start":
            path.append(came[at])
            at = arcs[came[at] ^ 1][0]
        words_moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= words_moved
            arcs[i ^ 1][1] += words_moved
    taken = dict.fromkeys(patterns, 0)
    for i in out.get("start", ()):
        taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def _order_key(key: str, text: str, seed: int) -> Column:
    """A document's place in the seeded order, 0 to 2**63 - 1; only rows with the same key and text share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)


def _plan(sized: DataFrame, seed_targets: dict, most_repeats: int) -> DataFrame:
    """``pattern``, ``whole`` (copies of every document) and ``last`` (highest order key with one more).

    If the cut falls among rows that share an order key, ``edge`` is that key and ``some``
    the number of its rows with one more; otherwise they are NULL and 0.

    ``sized`` has ``pattern``, ``order_key`` and ``size``.
    """
    spark = sized.sparkSession
    sizes = {tuple(r["pattern"]): r["size"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    taken = route_words(sizes, seed_targets, most_repeats)
    rows = [(list(p), taken[p] // size if size else 0, taken[p] % size if size else 0) for p, size in sizes.items()]
    parts = F.broadcast(spark.createDataFrame(rows, "pattern array<string>, whole int, room bigint"))
    # The cut lies in one slice of each pattern; only that slice is looked at closely.
    sliced = sized.withColumn("piece", F.shiftright("order_key", 63 - SLICE_BITS))
    by_piece = sliced.groupBy("pattern", "piece").agg(F.sum("size").alias("size")).join(parts, "pattern")
    so_far = Window.partitionBy("pattern").orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        by_piece.withColumn("total", F.sum("size").over(so_far))
        .filter("total > room")
        .groupBy("pattern")
        .agg(F.min_by(F.struct("piece", (F.col("room") - F.col("total") + F.col("size")).alias("room")), "piece").alias("cut"))
        .select("pattern", "cut.piece", "cut.room")
    )
    close = sliced.join(cut, ["pattern", "piece"]).groupBy("pattern", "piece", "room", "order_key").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")
    )
    before = F.sum("size").over(Window.partitionBy("pattern").orderBy("order_key")) - F.col("size")
    # Rows that share an order key are equally long; one is taken if at least half of it fits.
    fitting = F.floor((F.col("room") - F.col("before")) * F.col("rows") / F.col("size") + 0.5)
    fitting = F.when(F.col("size") > 0, fitting).when(F.col("before") <= F.col("room"), F.col("rows")).otherwise(0)
    counted = close.withColumn("before", before).withColumn("some", F.least(fitting, "rows"))
    split = F.when(F.col("some") < F.col("rows"), F.struct("order_key", "some"))
    last = counted.filter("some > 0").groupBy("pattern").agg(
        F.max(F.when(F.col("some") == F.col("rows"), F.col("order_key"))).alias("last"), F.max(split).alias("split")
    )
    before_piece = F.shiftleft("piece", 63 - SLICE_BITS) - 1
    return parts.join(cut.select("pattern", "piece"), "pattern", "left").join(last, "pattern", "left").select(
        "pattern", "whole", F.coalesce("last", before_piece, F.lit(-1)).alias("last"),
        F.col("split.order_key").alias("edge"), F.coalesce("split.some", F.lit(0)).alias("some"),
    )


def plan_mix(
    docs: DataFrame, sources: Column, text: str = "text", key: str = "doc_id", seed: int = 7, most_repeats: int = 2, **options
) -> tuple[DataFrame, DataFrame, dict, dict]:
    """Measures documents and plans the mix.

    Returns the documents' ``key``, ``pattern``, ``order_key`` and ``size`` (words between
    ASCII white space), the plan by pattern, and words and targets by source.  A word of
    a document in several sources counts for each of them.
    """
    sized = checkpointed(docs.select(
        F.col(key), F.array_sort(F.array_distinct(sources)).alias("pattern"), _order_key(key, text, seed).alias("order_key"),
        F.size(words(F.col(text))).cast("bigint").alias("size"),
    ))
    by_source = sized.select(F.explode("pattern").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size"))
    sizes = {r["source"]: r["size"] for r in by_source.collect()}
    targets = source_targets(sizes, most_repeats=most_repeats, **options)
    return sized, checkpointed(_plan(sized, targets, most_repeats)), sizes, targets


def _with_copies(rows: DataFrame, plan: DataFrame, pattern: str, order_key: str, copies: str) -> DataFrame:
    """``rows`` whose pattern is planned, and ``copies``, how often each is taken."""
    names = of_pattern, planned, alike, before = [free_name(rows, n) for n in ("__of_pattern", "__planned", "__alike", "__before")]
    one_more = lambda yes: F.col(f"{planned}.whole") + yes.cast("int")
    parts = F.broadcast(plan.select(F.col("pattern").alias(of_pattern), F.struct("whole", "last", "edge", "some").alias(planned)))
    joined = rows.join(parts, F.col(pattern) == F.col(of_pattern))
    taken = joined.withColumn(copies, one_more(F.col(order_key) <= F.col(f"{planned}.last")))
    if plan.filter("edge IS NOT NULL").isEmpty():
        return taken.drop(*names)
    # Equal rows are counted, not numbered one by one, so that a great many of them are no burden.
    on_edge = F.coalesce(F.col(order_key) == F.col(f"{planned}.edge"), F.lit(False))
    equal = joined.filter(on_edge).groupBy(*[joined[c] for c in joined.columns]).agg(F.count(F.lit(1)).alias(alike))
    in_order = Window.partitionBy(of_pattern).orderBy(F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns])))
    so_far = F.sum(alike).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(alike)
    more = F.greatest(F.least(F.col(f"{planned}.some") - F.col(before), F.col(alike)), F.lit(0)).cast("int")
    flags = F.concat(F.array_repeat(F.lit(True), more), F.array_repeat(F.lit(False), F.col(alike).cast("int") - more))
    split = equal.withColumn(before, so_far).withColumn(copies, F.explode(flags)).withColumn(copies, one_more(F.col(copies)))
    return taken.filter(~on_edge).drop(*names).union(split.drop(*names))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", seed: int = 7, **options) -> DataFrame:
    """The mix, in the columns of ``docs``: a document taken twice has two rows.

    Reruns agree, as the order depends on ``key``, ``text`` and ``seed`` only.  NULL is a source
    of its own; NULL texts have no words, and whether they are taken changes no sum.
    """
    _, plan, _, _ = plan_mix(docs, F.array(source), text, key, seed, **options)
    pattern, order_key, copies = (free_name(docs, n) for n in ("__pattern", "__order_key", "__copies"))
    placed = docs.withColumn(pattern, F.array(source)).withColumn(order_key, _order_key(key, text, seed))
    counted = _with_copies(placed, plan, pattern, order_key, copies)
    return counted.withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies)))).drop(pattern, order_key, copies)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per row: its words, those of its source, the source's target, and the words taken."""
    sized, plan, sizes, targets = plan_mix(docs, F.array("source"))
    rows = [([s], sizes[s], float(targets[s])) for s in sizes]
    sums = F.broadcast(docs.sparkSession.createDataFrame(rows, "pattern array<string>, source_size bigint, target double"))
    taken = (F.col("size") * F.col("copies")).cast("bigint").alias("taken")
    counted = _with_copies(sized, plan, "pattern", "order_key", "copies")
    return counted.join(sums, "pattern").select("doc_id", "size", "source_size", "target", taken)
