"""Mines hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of whole-number vectors, and must be exact: ties and the edges of
a window decide which rows are taken.  Fast matrix products work on 32-bit floats, which are
exact up to 2**24 only.  So the matrices are taken modulo several small primes, one product
is made for each, and the Chinese remainder theorem puts the exact signed scores together.

Anchors are a part of all rows, and every anchor meets every row.  Anchors are taken in
blocks of bounded size.  Each block visits the partitions of the table twice, first for its
positives, then for the negatives in their windows.  A partition returns its best few rows
for each anchor, and a window function picks the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import checkpointed
from tarmac.llm.vectors import usable, whole_components

#: Anchors that visit the table together; 64 components take 8 MB for each 16,000.
BLOCK = 16_000
#: Anchors whose scores with a batch of rows are held at once.
AT_ONCE = 256
#: Components multiplied at once; more would leave too few primes.
SLICE = 4096
LOWEST = np.iinfo(np.int64).min


def moduli(width: int, bound: int) -> list[int]:
    """Primes whose product exceeds ``2 * bound``, each so small that ``width`` products of residues stay below 2**24."""
    primes: list[int] = []
    for p in range(2 * isqrt((1 << 24) // width) + 1, 2, -1):
        if prod(primes) > 2 * bound:
            break
        if all(p % d for d in range(2, isqrt(p) + 1)):
            primes.append(p)
    return primes


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for whole-number matrices, from 32-bit float products modulo primes."""
    if a.shape[1] > SLICE:
        cuts = range(0, a.shape[1], SLICE)
        return sum(exact_products(a[:, i : i + SLICE], b[:, i : i + SLICE]) for i in cuts)
    largest = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    found, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for p in moduli(a.shape[1] or 1, a.shape[1] * prod(largest)):
        half = p // 2
        left, right = (((m + half) % p - half).astype(np.float32) for m in (a, b))
        residues = (left @ right.T).astype(np.int64)
        # Keeps what is known modulo the earlier primes, and adds the multiple that fits this one too.
        residues -= found
        residues *= pow(modulus, -1, p)
        residues %= p
        residues *= modulus
        found += residues
        modulus *= p
    found[found > modulus // 2] -= modulus
    return found


def _first_of_each(found: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` rows of each ``group``, higher scores first, then smaller ids."""
    found = found[np.lexsort((found["id"], -found["score"], found["group"]))]
    starts = np.searchsorted(found["group"], found["group"])
    return found[np.arange(len(found)) - starts < count]


def _search(
    rows: DataFrame, key: str, vector: str, label: str, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same_label: bool, count: int
) -> DataFrame:
    """The best ``count`` rows for each anchor and window of scores: ``group``, ``id``, ``score``, ``rank``.

    ``low`` and ``high`` have a row for each anchor and a column for each window; groups
    number them row by row.
    """
    kind = np.dtype([("group", np.int64), ("id", np.int64), ("score", np.int64)])

    def scored(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[np.ndarray]:
        order = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        place = np.arange(len(ids))[::-1]
        for first in range(0, len(anchors["id"]), AT_ONCE):
            block = slice(first, first + AT_ONCE)
            scores = exact_products(anchors["vector"][block], vectors)
            fits = (anchors["label"][block, None] == labels) == same_label
            fits &= anchors["id"][block, None] != ids
            for window in range(low.shape[1]):
                inside = fits & (scores >= low[block, window, None]) & (scores <= high[block, window, None])
                # One number per row that sorts by score, then by id.
                ranked = np.where(inside, scores * len(ids) + place, LOWEST)
                best = np.argpartition(ranked, -min(count, len(ids)), axis=1)[:, -count:]
                anchor, column = np.nonzero(np.take_along_axis(inside, best, axis=1))
                column = best[anchor, column]
                found = np.empty(len(anchor), kind)
                found["group"] = (anchor + first) * low.shape[1] + window
                found["id"], found["score"] = ids[column], scores[anchor, column]
                yield found

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty(0, kind)
        for batch in batches:
            if batch.num_rows:
                ids, vectors, labels = batch.columns
                components = whole_components(vectors, anchors["vector"].shape[1])
                parts = scored(ids.to_numpy(), labels.to_numpy(zero_copy_only=False), components)
                kept = _first_of_each(np.concatenate([kept, *parts]), count)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(kept[f])) for f in kind.names], names=list(kind.names))

    found = rows.select(F.col(key).cast("bigint"), vector, label).mapInArrow(searched, "group bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are its ``positives`` best other rows of the same label.  For each,
    the best ``negatives`` rows of other labels follow whose score lies within ``window``
    percent of the positive's, both edges included.  Higher scores come first, ties by id.

    Components are rounded down to multiples of 1/256, and scores count those.  Rows without
    an id, a label or a vector of finite numbers take no part.  Short vectors end in zeros.
    Rows that share an id never pair up with each other; of anchors that do, one counts.
    An empty table gives an empty result.
    """
    rows = rows.filter(usable(vector) & F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, vector, label)
    chosen = rows.filter(is_anchor).groupBy(key).agg(F.min(F.struct(label, vector)).alias("row")).select(key, f"row.{label}", f"row.{vector}")
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0
    blocks = max(1, -(-chosen.count() // BLOCK))
    found = []
    for block in range(blocks):
        own = chosen.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, labels, vectors = (c.combine_chunks() for c in own.columns)
        anchors = {
            "id": ids.to_numpy().astype(np.int64),
            "label": labels.to_numpy(zero_copy_only=False),
            "vector": whole_components(vectors, width),
        }
        everything = np.full((len(ids), 1), LOWEST), np.full((len(ids), 1), -LOWEST - 1)
        best = _search(rows, key, vector, label, anchors, *everything, True, positives).toArrow()
        group, place = best["group"].to_numpy(), best["rank"].to_numpy() - 1
        positive_id, score = np.zeros((2, len(ids), positives), np.int64)
        positive_id[group, place], score[group, place] = best["id"].to_numpy(), best["score"].to_numpy()
        # Places without a positive get a window that nothing fits.
        low, high = np.full_like(score, 1), np.zeros_like(score)
        low[group, place] = -(-window[0] * score[group, place] // 100)
        high[group, place] = window[1] * score[group, place] // 100
        near = _search(rows, key, vector, label, anchors, low, high, False, negatives)
        found.append(checkpointed(_named(near, np.repeat(anchors["id"], positives), positive_id.ravel(), score.ravel())))
    return reduce(DataFrame.unionByName, found)


def _named(near: DataFrame, anchor_id: np.ndarray, positive_id: np.ndarray, positive_score: np.ndarray) -> DataFrame:
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, negative_id, negative_score, rank = batch.columns
            of_group = [pa.array(values[group.to_numpy()]) for values in (anchor_id, positive_id, positive_score)]
            yield pa.RecordBatch.from_arrays([*of_group[:2], rank, negative_id, of_group[2], negative_score], names)

    return near.mapInArrow(named, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
