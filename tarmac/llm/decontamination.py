"""Removes benchmark passages from training documents.

Test items are normalised to lower-case words and put into one generalised suffix
automaton, which accepts every passage of every item.  Each document's words run
through it once; the automaton tells at every word how long the passage ending
there is that also stands in some item.  Passages of ``span_words`` words or more
are removed, and so are whole items that are shorter than that.

The automaton is sent to every executor, so its size is bounded: items are taken in
blocks of at most ``block_words`` words, and documents pass through once per block.
Test suites are small; one block is the usual case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import checkpointed, free_name

#: Bytes to bytes of the same length: capitals to small letters, separators to spaces.
#: Words are digits, letters and all characters beyond ASCII.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that hold each passage."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], span_words: int) -> None:
        self.span = span_words
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        #: Items by state: those in which the state's passage of ``span_words`` words
        #: occurs, or that are the state's passage as a whole and shorter.
        self.holders: dict[int, set[str]] = {}
        self.short: dict[int, set[str]] = {}
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._add(last, word)
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= span_words:
                    self.holders.setdefault(self._span_state(state), set()).add(name)
            if len(words) < span_words:
                self.short.setdefault(state, set()).add(name)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _add(self, last: int, word: bytes) -> int:
        """The state after ``last`` and ``word``, made if no item had that passage yet."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        """Gives the shorter passages of ``known`` a state of their own."""
        shorter = self._state(self.length[at] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = shorter
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def _span_state(self, state: int) -> int:
        """The state of the last ``span`` words of a passage at least that long."""
        while self.length[self.link[state]] >= self.span:
            state = self.link[state]
        return state

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words to remove (start, end exclusive) and the items found."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        nxt, link, length, span, short = self.next, self.link, self.length, self.span, self.short
        root = nxt[0]
        state = matched = 0
        for i, word in enumerate(words):
            if not state:
                state = root.get(word, 0)
                if not state:
                    continue
                matched = 1
            else:
                following = nxt[state].get(word)
                while following is None and state:
                    state = link[state]
                    matched = length[state]
                    following = nxt[state].get(word)
                if following is None:
                    continue
                state = following
                matched += 1
            start = i + 1
            if matched >= span:
                found |= self.holders[self._span_state(state)]
                start = i + 1 - matched
            if short:
                at = state
                while at > 0:
                    if at in short and length[at] <= matched:
                        found |= short[at]
                        start = min(start, i + 1 - length[at])
                    at = link[at]
            if start <= i:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found


def _item_blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with words, in lists of at most ``block_words`` words (or one longer item)."""
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("binary"))
    for name, raw in rows.toLocalIterator():
        words = normal_words(bytes(raw or b""))
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        if words:
            block.append((name, words))
            size += len(words)
    yield block


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    span_words: int = 10,
    block_words: int = 200_000,
) -> DataFrame:
    """``docs`` with ``benchmark_words`` (number of words), ``benchmark_spans`` and ``benchmark_items``.

    Spans are pairs of word positions, end exclusive, ascending and apart; items are the
    distinct ids, sorted as strings, with a passage of ``span_words`` words in the text,
    or, if shorter, found there as a whole.  NULL texts and items have no words.  Columns
    that have one of these names already stay, and the new one gets an underscore.
    """
    counted, spans, found = (free_name(docs, n) for n in ("benchmark_words", "benchmark_spans", "benchmark_items"))
    raw = free_name(docs, "__raw")
    marked = docs.withColumns({
        counted: F.lit(0).cast("bigint"),
        spans: F.array().cast("array<array<int>>"),
        found: F.array().cast("array<string>"),
    })
    for n, block in enumerate(_item_blocks(items, item_id, item_text, block_words)):
        automaton = ItemAutomaton(block, span_words)
        if n:
            marked = checkpointed(marked)
        schema = marked.schema

        def search(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, all_spans, all_items = [], [], []
                before = zip(batch.column(spans), batch.column(found), strict=True)
                for value, (old_spans, old_items) in zip(batch.column(raw), before, strict=True):
                    words = normal_words(value.as_py())
                    new_spans, new_items = automaton.search(words)
                    sizes.append(len(words))
                    all_spans.append(_merged(old_spans.as_py() + [list(s) for s in new_spans]))
                    all_items.append(sorted(new_items.union(old_items.as_py())))
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                del columns[raw]
                columns[counted] = pa.array(sizes, pa.int64())
                columns[spans] = pa.array(all_spans, pa.list_(pa.list_(pa.int32())))
                columns[found] = pa.array(all_items, pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        marked = marked.withColumn(raw, F.col(text).cast("binary")).mapInArrow(search, schema)
    return marked


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _without(text: str | None, spans: list[list[int]]) -> str | None:
    """``text`` without the words of ``spans``; what stands between other words stays."""
    if not len(spans):
        return text
    raw = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(NORMAL))]
    kept, last = [], 0
    for start, end in spans:
        kept.append(raw[last : places[start][0]])
        last = places[end - 1][1]
    return b"".join([*kept, raw[last:]]).decode()


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = 0.5, **options) -> DataFrame:
    """``docs`` without the passages of ``items``, in the same columns.

    Found spans are cut out of the text; documents of which they cover more than
    ``max_coverage`` go as a whole, since what is left of them is an item's frame.
    Clean documents, NULL texts included, stay as they are.
    """
    marked = find_benchmark_passages(docs, items, text=text, **options)
    counted, spans, found = marked.columns[-3:]
    covered = F.aggregate(spans, F.lit(0), lambda s, x: s + x[1] - x[0])
    kept = marked.filter(covered <= F.lit(max_coverage) * F.col(counted))
    cut = F.udf(_without, "string", useArrow=True)
    return kept.withColumn(text, cut(F.col(text), F.col(spans))).drop(counted, spans, found)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row: words, words in benchmark passages, number and digest of the items found."""
    marked = find_benchmark_passages(docs.select("doc_id", "text"), items)
    hit = F.aggregate("benchmark_spans", F.lit(0).cast("bigint"), lambda s, x: s + x[1] - x[0])
    return marked.select(
        "doc_id",
        F.col("benchmark_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("benchmark_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
