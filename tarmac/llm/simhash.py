"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each bit of a 64-bit hash: set if more than half of the
document's word shingles have it set.  Documents whose fingerprints differ in few
bits belong together, and so do chains of such documents.

Pairs are found by multi-index hashing.  A fingerprint is cut into two segments of 32
bits.  If two fingerprints differ in at most 3 bits, one of their segments differs in
at most one.  So every fingerprint looks up, for each segment, the 33 values within one
bit, and checks the whole distance of what it meets.  Equal fingerprints are one entry,
however many documents have them, so large groups of copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tarmac.llm.text import checkpointed, free_name

MOST_BITS = 3


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash; 0 for a text without words.

    Words are split at ASCII white space and A-Z are lowered.  A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(count)), np.uint64, count
    )
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, count // 100_000 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, text: str, shingle_words: int, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``fingerprint``."""
    raw = "__raw"
    narrow = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("binary").alias(raw))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(raw)], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], values], [*keep, "fingerprint"])

    schema = docs.select(*[F.col(f"`{c}`") for c in keep], F.lit(0).cast("bigint").alias("fingerprint")).schema
    return narrow.mapInArrow(hashed, schema)


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct values of ``fingerprint`` that differ in at most ``max_bits`` (0 to 3) bits."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}")
    value = F.col("fingerprint")
    segments = F.array(F.shiftrightunsigned(value, 32), value.bitwiseAND(0xFFFFFFFF))
    table = prints.select(value.alias("a"), F.posexplode(segments).alias("segment", "key"))
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << bit).cast("bigint") for bit in range(32)])
    probes = prints.select(value.alias("b"), F.posexplode(segments).alias("segment", "own")).select(
        "b", "segment", F.explode(F.transform(flips, lambda flip: flip.bitwiseXOR(F.col("own")))).alias("key")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, ["segment", "key"]).filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest value it is linked to, for every value in pairs ``a``, ``b``.

    Each round hangs every value's neighbours on the smallest among them, first the
    larger ones, then the smaller ones, until all hang on their root; the number of
    rounds grows with the logarithm of the longest chain.
    """

    def smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
        return edges.groupBy(node).agg(F.least(F.min(other), F.first(node)).alias("least"))

    def signature(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = checkpointed(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = signature(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = both.join(smallest(both, "a", "b"), "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a != b").distinct()
        least = smallest(larger, "a", "b")
        hung = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = checkpointed(hung.union(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct())
        after = signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()


def _rooted(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Each distinct ``fingerprint``, the ``root`` of those it is linked to, and the least ``first`` of its own rows."""
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min(first).alias("first")))
    roots = components(close_pairs(distinct.select("fingerprint"), max_bits))
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among linked documents.

    Every row gives one row.  NULL and empty texts have fingerprint 0, which links like
    any other.  Rows without an id take part; a group of only such rows has component NULL.
    """
    prints = checkpointed(with_fingerprints(docs, text, shingle_words, [doc_id]))
    rooted = _rooted(prints, F.col(doc_id), max_bits)
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id, in the columns of ``docs``.

    Id and text together tell rows apart, so documents without an id, or with the same
    one, stay if their texts differ enough.  A row without an id stands for its group only
    if none has one.  Of rows with the same id and text any one stays.
    """
    digest = free_name(docs, "__digest")
    named = F.when(F.col(doc_id).isNotNull(), F.concat(F.lit("id "), F.col(doc_id).cast("string")))
    keyed = docs.withColumn(digest, F.sha2(F.concat_ws("\0", named, F.coalesce(F.col(text), F.lit(""))).cast("binary"), 256))
    prints = with_fingerprints(keyed, text, shingle_words, [doc_id, digest])
    first = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(digest).alias("digest"))
    chosen = _rooted(prints, first, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    # Joined and made distinct by one and the same key, so that texts move once.
    return keyed.join(chosen.select(F.col("first.digest").alias(digest)), digest, "left_semi").dropDuplicates([digest]).drop(digest)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per row: the fingerprint in hexadecimal and the smallest id it is linked to."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
