"""Finds personal data by letting several weak labelers vote.

Loose patterns propose candidate spans: mail addresses, IP addresses, card and phone
numbers.  Three labelers vote on each candidate or abstain:

* form: does it pass the strict rules of its kind (parts, length, check digit)?
* gazetteer: is its domain ending, network, card issuer, country or area code a known one?
* context: does a word such as "call" or "version" stand just before it?

No candidate has a true label.  Expectation-maximisation finds, for each kind, how
reliable each labeler is and how likely a candidate is real, from the counts of vote
patterns alone.  With those soft labels a final classifier is trained on what a span
looks like, so that it can also judge spans on which most labelers abstain.

Texts are read once; only candidates are kept.  What reaches Spark's driver are counts by
kind, votes and shape: a few hundred rows for any corpus.  No Python runs on executors.
"""

from __future__ import annotations

from collections import defaultdict
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import bind, checkpointed, matches, running, spans_text

KINDS = ["email", "ip", "card", "phone"]

# A run is entered at its first character or where the last match ended (\G), and
# possessive quantifiers never go back into it, so that long runs take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
NUMBER = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NATIONAL = r"(?<![0-9+.-])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![.-]?[0-9])"

#: Top-level domains in everyday use, and those reserved for examples and tests.
DOMAINS = "com org net edu gov io info biz de fr es it nl uk us ca au jp eu ch at".split()
#: First digits of payment cards, by issuer network.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6)"
#: First parts of IPv4 addresses that are private, local or reserved.
RESERVED = r"^(0|10|127|22[4-9]|23[0-9]|24[0-9]|25[0-5])\."
#: North American numbers: neither area nor exchange code starts with 0 or 1, and no exchange ends in 11.
NATIONAL_FORM = r"^\(?[2-9][0-9]{2}\)?[\x20.-](?![2-9]11)[2-9]"
#: Area codes that belong to nobody: service codes and those held back for later use.
UNASSIGNED = r"^\(?([01]|[2-9]11|[2-9]9|37|96|555)"
#: Words before personal data, and words before numbers that only look like it.
CUES = {
    "email": r"(?i)(mail|contact|write|reach)[^\n]{0,12}$",
    "ip": r"(?i)(\bip\b|address|host|from|login)[^\n]{0,12}$",
    "card": r"(?i)(card|visa|master|credit|paid|pay)[^\n]{0,12}$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|number)[^\n]{0,12}$",
}
AGAINST = r"(?i)(version|release|order|invoice|isbn|serial|section|id)\W{0,3}$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    digits = F.filter(F.split(F.reverse(number), ""), lambda d: d != "")

    def value(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda s, x: s + x) % 10 == 0


def _candidates(whole: Column) -> Column:
    """Structs ``start``, ``end``, ``kind``, ``base``, ``form``, ``known``, ``context``, ``shape``; votes are 1, 0 or -1."""
    vote = lambda yes, no=None: F.when(yes, 1).when(~yes if no is None else no, -1).otherwise(0)

    def built(found: Column, kind: str, base, known, form=None) -> Column:
        def one(m: Column) -> Column:
            before = m["before"]
            accepted = base(m["match"])
            digits = F.length(_digits(m["match"]))
            return F.struct(
                m["start"].alias("start"),
                m["end"].alias("end"),
                F.lit(kind).alias("kind"),
                accepted.alias("base"),
                vote(form(m["match"]) if form else accepted).alias("form"),
                known(m["match"]).alias("known"),
                vote(F.regexp_like(before, F.lit(CUES[kind])), F.regexp_like(before, F.lit(AGAINST))).alias("context"),
                F.concat_ws(
                    "/",
                    F.least(digits, F.lit(20)).cast("string"),
                    F.regexp_like(m["match"], F.lit(r"[\x20()-]")).cast("string"),
                ).alias("shape"),
            )

        return F.transform(found, one)

    parts_fit = lambda m: F.forall(F.split(m, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    card = lambda m: passes_luhn(_digits(m))
    phone = lambda m: m.startswith("+") & F.length(_digits(m)).between(9, 15)
    ending = lambda m: F.lower(F.regexp_extract(m, r"\.([A-Za-z0-9-]+)$", 1)).isin(DOMAINS)
    return F.concat(
        built(matches(whole, EMAIL, holds="@"), "email", lambda m: F.lit(True), lambda m: vote(ending(m), F.lit(False))),
        built(matches(whole, IP), "ip", parts_fit, lambda m: vote(~F.regexp_like(m, F.lit(RESERVED)))),
        built(matches(whole, NUMBER), "card", card, lambda m: vote(F.regexp_like(m, F.lit(ISSUERS)))),
        built(matches(whole, PHONE, holds="+"), "phone", phone, lambda m: vote(F.regexp_like(m, F.lit(r"^\+[1-9]")))),
        built(
            matches(whole, NATIONAL), "phone", lambda m: F.lit(False), lambda m: vote(~F.regexp_like(m, F.lit(UNASSIGNED))),
            lambda m: F.regexp_like(m, F.lit(NATIONAL_FORM)),
        ),
    )


def estimate_reliability(counts: dict[tuple[int, ...], int]) -> tuple[dict[tuple[int, ...], float], list[dict]]:
    """Chance that a candidate is real for each vote pattern, and each labeler's vote rates.

    Expectation-maximisation for labelers that err independently: the expectation
    weighs patterns by the current rates, the maximisation recounts the rates with
    those weights.  It starts from the majority vote; rates are smoothed by one
    made-up vote each, so that a labeler that always agrees is never certain.  It goes on until
    no chance changes by a millionth.
    """
    size = len(next(iter(counts), ()))
    real = {v: min(0.9, max(0.1, 0.5 + 0.25 * sum(v))) for v in counts}
    while True:
        total = sum(counts.values())
        share = (sum(n * real[v] for v, n in counts.items()) + 1) / (total + 2)
        rates = []
        for labeler in range(size):
            rate = defaultdict(lambda: [1.0, 1.0])
            for choice in (-1, 0, 1):
                rate[choice] = [1.0, 1.0]
            for v, n in counts.items():
                rate[v[labeler]][0] += n * real[v]
                rate[v[labeler]][1] += n * (1 - real[v])
            sums = [sum(r[side] for r in rate.values()) for side in (0, 1)]
            rates.append({choice: (r[0] / sums[0], r[1] / sums[1]) for choice, r in rate.items()})
        previous = real
        real = {}
        for v in counts:
            yes = share * prod(rates[i][x][0] for i, x in enumerate(v))
            no = (1 - share) * prod(rates[i][x][1] for i, x in enumerate(v))
            real[v] = yes / (yes + no)
        if all(abs(real[v] - previous[v]) < 1e-6 for v in counts):
            return real, rates


def train_span_classifier(rows: list) -> dict[str, float]:
    """Chance of being real by ``kind|form|known|context|shape``, from counted candidates.

    Soft labels come from the vote patterns; the shape's share of soft positives,
    smoothed towards its kind's, then moves the odds of each candidate.  A number with a
    wrong check digit is no card, whatever its form, unless a word before it says so.
    """
    scores: dict[str, float] = {}
    for kind in KINDS:
        own = [r for r in rows if r["kind"] == kind]
        votes: dict[tuple[int, ...], int] = defaultdict(int)
        for r in own:
            votes[r["form"], r["known"], r["context"]] += r["n"]
        if not votes:
            continue
        real, _ = estimate_reliability(dict(votes))
        total = sum(votes.values())
        share = (sum(n * real[v] for v, n in votes.items()) + 1) / (total + 2)
        by_shape: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
        for r in own:
            by_shape[r["shape"]][0] += r["n"] * real[r["form"], r["known"], r["context"]]
            by_shape[r["shape"]][1] += r["n"]
        for r in own:
            if kind == "card" and r["form"] < 0 and r["context"] < 1:
                continue
            yes, n = by_shape[r["shape"]]
            shaped = (yes + 10 * share) / (n + 10)
            p = min(max(real[r["form"], r["known"], r["context"]], 1e-9), 1 - 1e-9)
            odds = p / (1 - p) * (shaped / (1 - shaped)) / (share / (1 - share))
            scores["|".join(map(str, (kind, r["form"], r["known"], r["context"], r["shape"])))] = odds / (1 + odds)
    return scores


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), threshold: float = 0.5) -> DataFrame:
    """The ``keep`` columns and ``personal_spans``: structs ``kind``, ``start``, ``end``, ``base``.

    Spans that pass the strict form of their kind (``base``) always stay; the
    classifier adds others whose chance is at least ``threshold`` and that overlap no
    base span.  Offsets are code points, end exclusive.  NULL and empty texts have no
    spans, every row gives one row, and an empty table an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    proposed = checkpointed(docs.select(*keep, whole.alias("__whole")).select(*keep, _candidates(F.col("__whole")).alias("__candidates")))
    fields = ["kind", "form", "known", "context", "shape"]
    counted = (
        proposed.select(F.explode("__candidates").alias("c")).groupBy(*[F.col(f"c.{f}").alias(f) for f in fields]).agg(F.count(F.lit(1)).alias("n"))
    )
    scores = train_span_classifier(counted.orderBy(*fields).collect())
    good = [key for key, score in scores.items() if score >= threshold]
    far = 2**62

    def chosen(ordered: Column) -> Column:
        starts = F.transform(ordered, lambda c: F.when(c["base"], c["start"]).otherwise(far))
        reach = F.struct(
            running(F.transform(ordered, lambda c: F.when(c["base"], c["end"]).otherwise(0)), F.greatest, 0).alias("ends"),
            F.reverse(running(F.reverse(starts), F.least, far)).alias("starts"),
        )

        def kept(reach: Column) -> Column:
            """Base spans before a candidate reach up to ``ends``, and the next one starts at ``starts``."""

            def stays(c: Column, i: Column) -> Column:
                free = (F.get(reach["ends"], i) <= c["start"]) & (F.get(reach["starts"], i) >= c["end"])
                return c["base"] | (F.concat_ws("|", *[c[f].cast("string") for f in fields]).isin(good) & free)

            return F.transform(F.filter(ordered, stays), lambda c: F.struct(*[c[f].alias(f) for f in ("kind", "start", "end", "base")]))

        return bind(reach, kept)

    return proposed.select(*keep, F.array_distinct(bind(F.array_sort("__candidates"), chosen)).alias("personal_spans"))


def personal_data_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row: counts of the strict kinds, a digest of their spans, and all spans as text."""
    found = find_personal_data(docs, text)
    base = F.filter("personal_spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(spans_text(base, KINDS), 256).alias("base_sha256"),
        spans_text(F.col("personal_spans"), KINDS).alias("spans"),
    )
