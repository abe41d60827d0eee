"""Counts the tokens of each section of a document.

Tokenising sections one by one gives other tokens than the document has, as merges stop
at every cut.  Here whole documents are encoded once.  A byte-level vocabulary's tokens
join up to exactly the bytes of the text, so a running sum of their lengths gives each
token's place, and the tokens' and the sections' intervals are joined in order.

A token that crosses a boundary belongs to one section by a stated rule: ``first``, the
section with its first byte, or ``most``, the one with most of its bytes (the earlier in
a tie).  So the sections' counts always add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How text is cut before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Long runs of white space, as the pattern above understands it, without the last character before a word.
LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}+")

RULES = ("first", "most")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """A function that gives the token ids of a text.

    Where white space comes before a word, ``PATTERN`` takes all but its last character, and
    looks back over the run for that.  A million characters are too many for its stack, so
    long runs are cut out first and encoded as the one piece that they are; tokens stay the same.
    """
    import tiktoken

    pieces, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PATTERN, r"(?s).+"))

    def encode(text: str) -> np.ndarray:
        parts, place = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [(pieces, text[place : run.start()]), (whole, text[run.start() : end])]
            place = end
        parts.append((pieces, text[place:]))
        return np.concatenate([encoding.encode_to_numpy(part, disallowed_special=()) for encoding, part in parts])

    return encode


def line_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which lines begin; a line keeps its line break."""
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate(([0], starts[starts < len(text)]))


def allocate(lengths: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, from the tokens' lengths and the sections' first bytes."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    section = np.searchsorted(starts, begins, "right") - 1
    if rule == "most":
        last = np.searchsorted(starts, ends, "left") - 1
        for i in np.flatnonzero(last > section):
            edges = np.concatenate(([begins[i]], starts[section[i] + 1 : last[i] + 1], [ends[i]]))
            section[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(section, minlength=len(starts))


def attribute_tokens(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", rule: str = "first") -> DataFrame:
    """``key``, ``section``, ``start``, ``end`` (code points, end exclusive), ``n_tokens`` and ``doc_tokens``.

    Sections are lines, counted from 0.  ``vocabulary`` is a file of ranks that Spark's driver
    reads.  NULL and empty texts have one section without tokens, so that every row shows up.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = read_ranks(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        for batch in batches:
            rows, columns = [], [[np.zeros(0, np.int64)] for _ in range(5)]
            for i, value in enumerate(batch.column(1)):
                string = value.as_py() or ""
                raw = string.encode()
                tokens = encode(string)
                starts = line_starts(raw)
                counts = allocate(sizes[tokens], starts, rule)
                letters = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
                rows.append(np.full(len(starts), i))
                found = (np.arange(len(starts)), letters[starts], letters[np.append(starts[1:], len(raw))], counts, np.full(len(starts), len(tokens)))
                for column, values in zip(columns, found, strict=True):
                    column.append(values)
            if rows:
                keys = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([keys, *[pa.array(np.concatenate(c), pa.int64()) for c in columns]], names)

    counts = {c: F.lit(0).cast("bigint") for c in ("section", "start", "end", "n_tokens", "doc_tokens")}
    schema = docs.select(F.col(key)).withColumns(counts).schema
    names = schema.names
    return docs.select(key, text).mapInArrow(encoded, schema)


def token_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokens per line of every document, by the vocabulary in TOKENIZER_DIR unless another is named."""
    return attribute_tokens(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
