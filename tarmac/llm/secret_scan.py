"""Finds credentials in text: known forms, and strings too random to be words.

Known forms (assignments to names such as ``token``, access key ids, long hex runs)
are found by pattern.  Other candidates are long runs of key characters.  A window
slides over each; the Shannon entropy of its characters is kept by adding and
taking away the terms of the character that enters and the one that leaves.  Each
character class has its own limit, as sixteen hex digits can never be as varied as
base64.  Strings of an allow-list (identifiers that look random but are public)
are suppressed.  Everything is DataFrame functions over one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import bind, free_name, matches, spans_text

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20

#: Character classes, most special first, and the bits a character of their windows must reach.
CLASSES = [("hex", r"^[0-9a-fA-F]+$", 3.0), ("upper", r"^[A-Z0-9]+$", 3.5), ("base64", r"", 3.8)]

#: Random-looking strings that are no secrets: UUIDs, and digests named as such.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^(sha1|sha256|sha384|sha512|md5)[-=]",
]


def highest_entropy(characters: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of an array of characters.

    With ``s`` the sum of ``c * log2(c)`` over the counts ``c`` of a window, its
    entropy is ``log2(window) - s / window``; a step changes two terms of ``s``.
    Arrays shorter than a window have entropy 0.
    """
    weight = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        entering, leaving = F.get(characters, i), F.get(characters, i - window)
        others = F.slice(characters, F.greatest(i - window + 2, F.lit(1)), F.least(i, F.lit(window - 1)))
        came = F.size(F.filter(others, lambda x: x == entering))
        left = F.size(F.filter(others, lambda x: x == leaving))
        change = weight(came + 1) - weight(came) - F.when(i >= window, weight(left + 1) - weight(left)).otherwise(0.0)
        s = state["s"] + change
        return F.struct(s.alias("s"), F.when(i >= window - 1, F.least(state["least"], s)).otherwise(state["least"]).alias("least"))

    most = window * F.log2(F.lit(float(window)))
    start = F.struct(F.lit(0.0).alias("s"), most.alias("least"))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(characters) - 1), start, step, lambda state: (most - state["least"]) / window
    )


def _is_random(candidate: Column) -> Column:
    """Digits and letters mixed, a window above the limit of its class, and not allowed."""
    entropy = bind(F.split(candidate, ""), highest_entropy)
    limit = F.lit(CLASSES[-1][2])
    for _, pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(F.regexp_like(candidate, F.lit(pattern)), F.lit(bits)).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.regexp_like(candidate, F.lit(pattern))
    mixed = F.regexp_like(candidate, F.lit("[0-9]")) & F.regexp_like(candidate, F.lit("[A-Za-z]"))
    return F.when(mixed & ~allowed, entropy >= limit).otherwise(False)


def _of_kind(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``: structs ``kind``, ``start``, ``end`` in code points, end exclusive.

    Kinds: ``assign`` (a credential name, a sign, a value of 6 or more characters),
    ``access`` (access key ids), ``hex`` (24 or more lower-case hex digits) and
    ``entropy`` (random strings that overlap none of the others).  NULL and empty
    texts have none; rows are judged on their own, so repeated rows give equal results.
    A column that is already called ``secret_spans`` stays; the new one gets an underscore.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(matches(whole, ASSIGN, 1), lambda m: F.length(m["part"]) >= 6)
    known = F.concat(_of_kind(assign, "assign"), _of_kind(matches(whole, ACCESS, holds="AKIA"), "access"), _of_kind(matches(whole, HEX), "hex"))
    known_name, found_name, out = (free_name(docs, n) for n in ("__known", "__found", "secret_spans"))
    scanned = docs.withColumns({known_name: known, found_name: matches(whole, CANDIDATE)})

    def new(m: Column) -> Column:
        overlaps = F.exists(F.col(known_name), lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
        return F.when(overlaps, False).otherwise(_is_random(m["match"]))

    random = _of_kind(F.filter(F.col(found_name), new), "entropy")
    return scanned.withColumn(out, F.concat(known_name, random)).drop(known_name, found_name)


def secret_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row: counts of the known kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(docs.select("doc_id", text), text)
    known = F.filter("secret_spans", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(spans_text(known, KINDS), 256).alias("base_sha256"),
        spans_text(F.col("secret_spans"), KINDS).alias("spans"),
    )
