"""Spans and tokens of whole texts against plain versions, very long texts included; all data are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from tarmac.llm import personal_data, quality_rules, token_counts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _strict(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
        "card": 12 <= len(digits) <= 19 and _luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_strict_spans_match_a_plain_search(documents):
    random.seed(4)
    pieces = ["a.b@c.de", "x@y", "@", "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (0)30 123456", "+1 2", "é", " ", "\n", "7", "-", "1234567890123456789012"]
    texts = ["".join(random.choices(pieces, k=random.choice([3, 12, 40]))) for _ in range(400)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(texts)).collect()}
    for i, text in enumerate(texts):
        expected = sorted((m.start(), m.end(), kind) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if _strict(kind, m[0]))
        assert sorted((s.start, s.end, s.kind) for s in found[i].personal_spans if s.base) == expected, text


def test_numbers_with_a_wrong_check_digit_are_no_cards_without_a_word_for_it(documents):
    plain = [f"count {4000000000000000 + 7919 * i} items" for i in range(300)]
    cued = [f"card {4000000000000000 + 7919 * i}" for i in range(300)]
    found = {r.doc_id: r.personal_spans for r in personal_data.find_personal_data(documents([*plain, *cued])).collect()}
    assert all(s.base for i in range(300) for s in found[i])
    assert sum(len(found[i]) for i in range(300)) == sum(_luhn(t.split()[1]) for t in plain) > 0


def test_added_spans_never_overlap_strict_ones(documents):
    texts = ["call 212-555-7713 or 212-555-7713@example.com, call (212) 555-7713 " * 3] * 3 + ["call +44 20 7946 0001", "or +44 20 7946 0002"] * 100
    for row in personal_data.find_personal_data(documents(texts)).collect()[:3]:
        strict = [s for s in row.personal_spans if s.base]
        added = [s for s in row.personal_spans if not s.base]
        assert not any(a.start < s.end and s.start < a.end for a in added for s in strict)


@pytest.mark.parametrize("part", ["m{}@example.com ", "call 212-555-{:04} "])
def test_time_grows_with_the_length_of_a_text(documents, part):
    def seconds(count):
        start = time.monotonic()
        personal_data.personal_data_report(documents(["".join(part.format(i % 10_000) for i in range(count))])).collect()
        return time.monotonic() - start

    seconds(100)
    assert seconds(16_000) < 8 * max(seconds(4_000), 1.0)


def test_sections_have_the_tokens_of_the_whole_document(documents):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = token_counts.read_ranks(vocabulary)
    plain = tiktoken.Encoding("plain", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    blank = "x" + " " * 20_000 + "word\n" + "\t" * 15_000
    texts = [None, "", "one line", "Ünï 😀\n\n  two\nlines \n", blank, "a\n" * 500, " " * 2_000_000 + "word"]
    rows = {}
    for r in token_counts.token_report(documents(texts), vocabulary).collect():
        rows.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(map(lambda t: t or "", texts)):
        sections = sorted(rows[i], key=lambda r: r.section)
        assert [text[r.start : r.end] for r in sections] == (text.splitlines(keepends=True) if i != 4 else text.split("\n")[:1] and [blank[:20_006], blank[20_006:]]) or text == ""
        assert sum(r.n_tokens for r in sections) == sections[0].doc_tokens
        if len(text) < 1_000_000:
            tokens = plain.encode(text, disallowed_special=())
            ends = np.cumsum([len(plain.decode_single_token_bytes(t)) for t in tokens])
            begins = [0, *ends[:-1]]
            places = [len(text[: r.start].encode()) for r in sections] + [len(text.encode()) + 1]
            assert [r.n_tokens for r in sections] == [sum(a <= b < c for b in begins[: len(tokens)]) for a, c in zip(places, places[1:], strict=False)]


def test_small_groups_lean_on_their_language(documents):
    """A source with few documents of its own keeps to what its language does, whether it has 199 or 201."""
    clean = [" ".join(f"{chr(97 + j % 26)}{i}x{j}" for j in range(60)) for i in range(400)]
    cutoffs = {}
    for size in (199, 201):
        docs = documents(clean, source="big").union(documents([t.replace(" ", " & ") for t in clean[:size]], 1000, source="small"))
        measures = quality_rules._with_shares(quality_rules.text_measures(docs))
        rows = quality_rules.adaptive_cutoffs(measures, "lang", "source").collect()
        cutoffs[size] = {r["__source"]: r.max_symbol_share for r in rows}
    assert cutoffs[199]["small"] == pytest.approx(cutoffs[201]["small"], abs=0.01)
    assert cutoffs[201]["small"] > 2 * cutoffs[201]["big"]
