"""Removes long passages that occur more than once in a corpus.

A word goes if it lies in a window of ``window_words`` words that also starts
anywhere else, in another document or the same.  The reference is the corpus itself,
so it has no bounded size and is never broadcast.  Documents are dealt into parts, and
parts tell each other what they hold, in two steps:

1. Every window has an anchor, the least hash of the short word runs inside it.  Equal
   windows have equal anchors, and a dozen neighbours mostly share one.  Anchors that
   only one part has rule out most of the corpus.
2. Hashes of the windows with a shared anchor are exchanged in the same way.

Then every part knows which of its windows occur elsewhere.  A passage that stands in
every document is told once by each part, not once by each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import free_name

ANCHOR_WORDS = 12
PART_BYTES = 8_000_000

#: ASCII white space by byte, and a fixed random number for each byte.
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTES = np.random.default_rng(35).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    return (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values, put together from runs of 1, 2, 4... values."""
    count = max(0, len(values) - size + 1)
    out, run, width, at = np.zeros(count, np.uint64), values, 1, 0
    while count:
        if size & width:
            out = _mixed(out, run[at : at + count])
            at += width
        if 2 * width > size:
            break
        run = _mixed(run[:-width], run[width:])
        width *= 2
    return out


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one after another, and the number of words of each text.

    A word's hash sums up a random number for each byte times a power for its place.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = ~SPACES[data]
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1]))) if len(data) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    places = np.flatnonzero(inside)
    firsts = np.searchsorted(places, starts)
    lengths = np.diff(firsts, append=len(places))
    powers = np.multiply.accumulate(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    sums = np.add.reduceat(BYTES[data[places]] * powers[places - np.repeat(starts, lengths)], firsts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return _mixed(sums, lengths.astype(np.uint64)), np.diff(np.searchsorted(starts, ends), prepend=0)


class _Part:
    """Windows of a part's documents: their hashes, anchors and first words, counted through the part."""

    def __init__(self, texts: pa.ChunkedArray, window_words: int) -> None:
        self.texts = [x.as_py() or b"" for x in texts]
        anchor_words = min(ANCHOR_WORDS, window_words)
        found, at, words = [], 0, 0
        while at < len(self.texts):
            end, size = at, 0
            while end < len(self.texts) and size < 1_000_000:
                size += len(self.texts[end])
                end += 1
            hashes, counts = word_hashes(self.texts[at:end])
            windows = window_hashes(hashes, window_words)
            left = np.repeat(np.cumsum(counts), counts)[: len(windows)] - np.arange(len(windows))
            whole = np.flatnonzero(left >= window_words)
            if len(windows):
                anchors = least_of(window_hashes(hashes, anchor_words), window_words - anchor_words + 1)
                found.append((windows[whole], anchors[whole], whole + words, counts))
            else:
                found.append((windows, windows, whole, counts))
            at, words = end, words + len(hashes)
        self.windows, self.anchors, self.starts, self.counts = (np.concatenate(x) for x in zip(*found, strict=True))


def _values(table: pa.Table) -> np.ndarray:
    return table.column("value").to_numpy().astype(np.int64).view(np.uint64)


def _unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    known = np.sort(known)
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def _told(part: int, values: np.ndarray) -> pa.Table:
    values = _unique(values).view(np.int64)
    return pa.table({"part": pa.array(np.full(len(values), part, np.int32)), "value": pa.array(values)})


def _held_elsewhere(told: DataFrame, buckets: int) -> DataFrame:
    """The rows ``part``, ``value`` whose value several parts have told.

    A part tells a value once, so a value can have no more rows than there are parts.
    """

    def repeated(bucket: pa.Table) -> pa.Table:
        values = bucket.column("value").to_numpy()
        order = np.argsort(values, kind="stable")
        same = values[order[1:]] == values[order[:-1]]
        return bucket.select(["part", "value"]).take(order[np.append(same, False) | np.append(False, same)])

    return told.groupBy(F.pmod("value", F.lit(buckets)).alias("bucket")).applyInArrow(repeated, told.schema)


def remove_repeated_passages(docs: DataFrame, text: str = "text", window_words: int = 35) -> DataFrame:
    """``docs`` with the remaining words of ``text``, joined by single spaces, ``n_words`` and ``n_removed``.

    Words are split at ASCII white space and compared as they are.  Windows are judged on
    the texts as given, not on what is left of them, so every copy of a passage goes.
    NULL texts have no words and become empty.  Every row gives one row, repeated rows
    and empty tables included.  Two windows count as equal if their 64-bit hashes are.
    Columns that are already called ``n_words`` or ``n_removed`` stay; new ones get an underscore.
    """
    spark = docs.sparkSession
    part, raw, n_words, n_removed = (free_name(docs, n) for n in ("__part", "__raw", "n_words", "n_removed"))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (4 * PART_BYTES))
    row = F.monotonically_increasing_id()
    dealt = (
        docs.withColumns({raw: F.col(text).cast("binary"), part: F.pmod(F.xxhash64(row), F.lit(4 * partitions)).cast("int")})
        .drop(text)
        .repartition(partitions, part)
    )
    told_schema = "part int, value bigint"

    def tell_anchors(key: tuple, held: pa.Table) -> pa.Table:
        return _told(key[0].as_py(), _Part(held.column(raw), window_words).anchors)

    def tell_windows(key: tuple, held: pa.Table, shared: pa.Table) -> pa.Table:
        own = _Part(held.column(raw), window_words)
        return _told(key[0].as_py(), own.windows[_among(own.anchors, _values(shared))])

    def cut(held: pa.Table, shared: pa.Table) -> pa.Table:
        own = _Part(held.column(raw), window_words)
        ordered = np.sort(own.windows)
        known = np.concatenate((_values(shared), ordered[1:][ordered[1:] == ordered[:-1]]))
        starts = own.starts[_among(own.windows, known)]
        change = np.zeros(own.counts.sum() + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window_words, -1)
        gone = np.cumsum(change) > 0
        left, removed, at = [], [], 0
        for value, count in zip(own.texts, own.counts.tolist(), strict=True):
            words, cut_words = value.split(), gone[at : at + count]
            removed.append(int(cut_words.sum()))
            if removed[-1]:
                words = [w for w, g in zip(words, cut_words.tolist(), strict=True) if not g]
            left.append(b" ".join(words).decode())
            at += count
        out = {text: pa.array(left, pa.string()), n_words: pa.array(own.counts, pa.int64()), n_removed: pa.array(removed, pa.int64())}
        return pa.table({c: out[c] if c in out else held.column(c) for c in schema.names})

    schema = docs.withColumns({text: F.lit(""), n_words: F.lit(0).cast("bigint"), n_removed: F.lit(0).cast("bigint")}).schema
    anchors = _held_elsewhere(dealt.groupBy(part).applyInArrow(tell_anchors, told_schema), 4 * partitions)
    windows = _held_elsewhere(dealt.groupBy(part).cogroup(anchors.groupBy("part")).applyInArrow(tell_windows, told_schema), 4 * partitions)
    return dealt.groupBy(part).cogroup(windows.groupBy("part")).applyInArrow(cut, schema)


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per row: words, words removed, and a digest of those that stay."""
    kept = remove_repeated_passages(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
