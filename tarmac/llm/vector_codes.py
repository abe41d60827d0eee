"""Compresses embedding vectors to a few bytes with learned codebooks (product quantization).

Vectors are cut into parts.  Each part position has a codebook of entries, and a part is
stored as the number of its nearest entry.  Codebooks are learned by turns: assign every
part, then move each entry to the mean of its parts.

Most parts keep their entry from round to round, and bounds prove it without a new search.
A search leaves the distance to the second-nearest entry and a stamp of its round.  All
codebooks so far are kept, so in a later round each entry's net displacement since that
stamp is known: the norm of the sum of its moves, which is never more than the sum of their
norms.  No other entry can have come closer than the old distance less the largest
displacement.  Only where the part's own entry isn't nearer than that, all entries are
searched again.  Components are whole numbers and distances exact, so bounds never change
a result.

Vectors stay with their codes and bounds from round to round; only sums per entry are
shuffled, and only codebooks reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import checkpointed, free_name
from tarmac.llm.vectors import usable, whole_components


def _packed(rows: np.ndarray) -> pa.Array:
    """A binary value per row."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * rows.shape[1]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width).copy()


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the lowest number, and the distance to the nearest of the others."""
    squares = np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    best = squares.argmin(axis=1)
    squares[np.arange(len(parts)), best] = np.iinfo(np.int64).max
    return best, np.sqrt(squares.min(axis=1))


def reassign(parts: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, history: np.ndarray) -> int:
    """Bring one part position's ``codes`` up to the last codebook of ``history``; returns how many were searched again.

    ``bounds`` holds distances to the second-nearest entry in the round of ``stamps``; all
    three arrays change in place.
    """
    now = len(history) - 1
    moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=2))
    # The largest displacement among the other entries: the largest of all, or the second where an entry holds that itself.
    others = np.where(np.eye(moved.shape[1], dtype=bool), 0.0, moved[:, None, :]).max(axis=2)
    own = np.sqrt(((parts - history[-1][codes]) ** 2).sum(axis=1))
    # The margin covers rounding of the square roots; a tie is searched, as a lower number would win it.
    open_ = own * (1 + 1e-9) + 1e-6 >= bounds - others[stamps, codes]
    codes[open_], bounds[open_] = nearest(parts[open_], history[-1])
    stamps[open_] = now
    return int(open_.sum())


def _assigned(state: DataFrame, history: list[np.ndarray], ids: list[str]) -> DataFrame:
    """``state`` with codes, bounds and stamps for the last codebooks in ``history``, and the squared ``error``."""
    books = np.stack(history, axis=1)  # position, round, entry, component
    positions, _, _, size = books.shape
    names = [*ids, "vector", "codes", "bounds", "stamps", "error"]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpacked(batch["vector"], np.int32, positions * size).astype(np.int64)
            if batch["codes"].null_count:  # never searched: no bound, which forces a search
                codes, stamps = np.zeros((2, len(vectors), positions), np.uint8)
                bounds = np.full(codes.shape, -1.0)
            else:
                codes, stamps = (_unpacked(batch[c], np.uint8, positions) for c in ("codes", "stamps"))
                bounds = _unpacked(batch["bounds"], np.float64, positions)
            error = np.zeros(len(vectors), np.int64)
            for position, book in enumerate(books):
                parts = vectors[:, position * size : (position + 1) * size]
                own = [np.ascontiguousarray(a[:, position]) for a in (codes, bounds, stamps)]
                reassign(parts, *own, book)
                codes[:, position], bounds[:, position], stamps[:, position] = own
                error += ((parts - book[-1][own[0]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ids), batch["vector"], _packed(codes), _packed(bounds), _packed(stamps), pa.array(error)], names
            )

    schema = state.select(*ids, "vector", "codes", "bounds", "stamps", F.lit(0).cast("bigint").alias("error")).schema
    return state.mapInArrow(assigned, schema)


def _moved(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    positions, entries, size = book.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(book), np.zeros(book.shape[:2], np.int64)
        for batch in batches:
            vectors = _unpacked(batch["vector"], np.int32, positions * size)
            codes = _unpacked(batch["codes"], np.uint8, positions)
            for position in range(positions):
                np.add.at(sums[position], codes[:, position], vectors[:, position * size : (position + 1) * size])
                counts[position] += np.bincount(codes[:, position], minlength=entries)
        used = counts.ravel() > 0
        place = np.arange(positions * entries).repeat(size)[used.repeat(size)]
        component = np.tile(np.arange(size), int(used.sum()))
        columns = place * size + component, sums.ravel()[used.repeat(size)], counts.ravel()[place]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "total", "parts"])

    partial = state.select("vector", "codes").mapInArrow(summed, "place bigint, total bigint, parts bigint")
    found = partial.groupBy("place").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).toArrow()
    moved = book.copy().ravel()
    moved[found["place"].to_numpy()] = found["total"].to_numpy() // found["parts"].to_numpy()
    return moved.reshape(book.shape)


def compress_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (), positions: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``key``, the ``keep`` columns, ``code`` and ``error`` of every vector, and the codebooks.

    ``code`` has a byte for each of ``positions`` parts.  ``error`` is the squared distance
    between a vector and what its code stands for.  Codebooks start as the vectors of the
    ``entries`` (at most 256) smallest keys, in that order, and are moved ``rounds`` times.

    Components are rounded down to multiples of 1/256, and errors and codebooks count those.
    Rows without a vector of finite numbers are left out.  Rows without a key come last and
    rows with the same one by their vectors.  Vectors are filled up with zeros to equal parts.
    An empty table gives an empty result and codebooks without entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so codebooks have 1 to 256 entries")
    ids = [key, *keep]
    rows = rows.filter(usable(vector)).select(*dict.fromkeys([*ids, vector]))
    size = -(-(rows.agg(F.max(F.size(vector))).first()[0] or positions) // positions)
    first = rows.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toArrow().combine_chunks()
    starts = whole_components(first[vector].combine_chunks(), positions * size) if first.num_rows else np.zeros((0, positions * size), np.int64)
    history = [starts.reshape(-1, positions, size).transpose(1, 0, 2)]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _packed(whole_components(batch[vector], positions * size).astype(np.int32))
            nothing = pa.nulls(len(whole), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ids), whole, nothing, nothing, nothing], [*ids, "vector", "codes", "bounds", "stamps"])

    unknown = [F.lit(None).cast("binary").alias(c) for c in ("vector", "codes", "bounds", "stamps")]
    schema = rows.select(*ids, *unknown).schema
    state = rows.mapInArrow(packed, schema)
    if first.num_rows:
        for _ in range(rounds):
            state = checkpointed(_assigned(state, history, ids))
            history.append(_moved(state, history[-1]))
        state = checkpointed(_assigned(state, history, ids).drop("vector", "bounds", "stamps"))
    else:
        state = state.withColumn("error", F.lit(0).cast("bigint"))
    return state.select(*ids, F.col("codes").alias("code"), "error"), history[-1]


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compression_report(rows: DataFrame, key: str = "vec_id", label: str = "label") -> DataFrame:
    """Per vector: its code in hexadecimal, its error, that of its label as a whole, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(rows, key, keep=(label,))
    of_label = free_name(coded, "__label")
    sums = coded.groupBy(F.col(label).alias(of_label)).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col(label).eqNullSafe(F.col(of_label))).select(
        key, F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
