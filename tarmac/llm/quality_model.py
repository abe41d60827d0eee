"""Judges documents by their words, helped by what is known of their site.

A document's own evidence comes from markers: words and signs that labelled documents
show to be much more common in unwanted texts.  Markers are counted in a bounded sample of
labels and kept only if chance can't explain them, so ordinary words say nothing and a
clean document stays clean.

Sites differ.  The share of unwanted documents is estimated for each site and for each
section of it, with an empirical Bayes prior at both levels: a section with few documents
leans on its site, a site with few on the corpus.  How strongly is read from how much
sites differ among each other.  The section's odds then move those of its documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import checkpointed, free_name

MOST_LABELS = 20_000
#: A marker stands in this share of the texts with one of the faults; the words of one text
#: and its many altered copies do not.
LEAST_SHARE = 0.01
#: What a document can be unwanted for.
FAULTS = ["low_quality", "toxic"]

#: Share of a text's words that a beginning must have to count.
STEM_SHARE = 0.01

TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def tokens(text: str | None) -> set[str]:
    """Distinct lower-case words, beginnings of words that the text keeps using, runs of signs, and marks for its form.

    The first four letters stand for a word's inflections and compounds.  They count where at
    least two words, and one in a hundred, begin with them: by chance, a clean text may have one.

    ``<repeated>``: few different words for their number.  ``<capitals>``: more capitals
    than small letters.
    """
    found = TOKEN.findall(text or "")
    words = Counter(map(str.lower, found))
    stems: Counter[str] = Counter()
    for word, times in words.items():
        if len(word) > 4:
            stems[word[:4] + "*"] += times
    distinct = words.keys() | {stem for stem, times in stems.items() if times >= max(2, STEM_SHARE * len(found))}
    if len(found) >= 50 and len(words) + len(stems) < 3 * len(found) ** 0.5:
        distinct.add("<repeated>")
    if 2 * sum(map(str.isupper, found)) > len(found):
        distinct.add("<capitals>")
    return distinct


def unwanted(labels: DataFrame) -> Column:
    """Whether a labelled document is of low quality or toxic; NULL if neither is known."""
    return F.coalesce((labels["quality"] == 0) | (labels["toxic"] == 1), labels["quality"] == 0, labels["toxic"] == 1)


def known_faults(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``unwanted`` and a boolean for each of ``FAULTS``, from ``quality`` and ``toxic`` (0 or 1)."""
    return labels.select(key, unwanted(labels).alias("unwanted"), (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))


def train_markers(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> tuple[float, dict[str, float]]:
    """Log odds of being unwanted without any marker, and what each marker adds.

    ``labels`` has ``key`` and a boolean ``unwanted``; at most ``MOST_LABELS`` of them are
    used, those with the least hash of their key.  If it also has ``FAULTS``, a rare fault
    has markers of its own, however many texts have another.
    """
    faults = ["unwanted", *[f for f in FAULTS if f in labels.columns]]
    chosen = labels.filter("unwanted IS NOT NULL").select(key, *faults).orderBy(F.xxhash64(key), key, *faults).limit(MOST_LABELS)
    distinct = F.udf(lambda t: sorted(tokens(t)), "array<string>", useArrow=True)
    sample = docs.select(key, text).join(F.broadcast(chosen), key).select(*faults, distinct(text).alias("tokens"))
    # Copies of a text are no further evidence.
    sample = checkpointed(sample.groupBy(F.col("unwanted").alias("verdict"), "tokens").agg(*[F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in faults]))
    all_docs, *with_fault = sample.agg(F.count(F.lit(1)), *[F.count_if(f) for f in faults]).first()
    bad_docs = with_fault[0]
    good_docs = all_docs - bad_docs
    counted = checkpointed(sample.select(*faults, F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count_if("unwanted").alias("bad"),
        F.count_if(~F.col("unwanted")).alias("good"),
        reduce(or_, [F.count_if(f) >= max(LEAST_SHARE * n, 1) for f, n in zip(faults, with_fault)]).alias("common"),
    ).filter("bad + good >= 5"))
    bad, good, both = F.col("bad"), F.col("good"), F.col("bad") + F.col("good")
    weight = F.log((bad + 0.5) / (bad_docs + 1)) - F.log((good + 0.5) / (good_docs + 1))
    surprise = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    shares = (bad_docs + 0.5) / (all_docs + 1), (good_docs + 0.5) / (all_docs + 1)
    ratio = 2 * (surprise(bad, both * shares[0]) + surprise(good, both * shares[1]))
    # So high that, of all tokens tried, less than one is expected to get there by chance.
    least = 2 * math.log(counted.count() + 1)
    rows = (
        counted.select("token", "bad", weight.alias("weight"), ratio.alias("ratio"))
        .filter((F.col("weight") >= 1.5) & (F.col("ratio") >= least) & F.col("common"))
        .collect()
    )
    markers = {r["token"]: r["weight"] for r in rows}
    plain = sample.filter(~F.arrays_overlap("tokens", F.array(*map(F.lit, markers)).cast("array<string>")))
    bad_plain, all_plain = plain.agg(F.count_if("unwanted"), F.count(F.lit(1))).first()
    log_odds = lambda some, rest: math.log((some + 0.5) / (rest + 1))
    # That a text has no other marker speaks for it, but not so much that no single marker counts.
    return max(log_odds(bad_plain, all_plain - bad_plain), log_odds(bad_docs, good_docs) - 3), markers


def marker_evidence(text: str, start: float, markers: dict[str, float]) -> Column:
    """Chance that a document is unwanted, by its own text."""

    def judged(texts: pd.Series) -> pd.Series:
        odds = [start + sum(markers[t] for t in sorted(tokens(x) & markers.keys())) for x in texts]
        return pd.Series([1 / (1 + math.exp(-min(max(o, -30), 30))) for o in odds], dtype="float64")

    return F.pandas_udf(judged, "double")(F.col(text))


def site_rates(judged: DataFrame, site: str, section: str) -> DataFrame:
    """``__site``, ``__section``, and ``shift``: log odds of the section less those of the corpus.

    ``judged`` has ``chance``, each document's own.  A prior counts as so many documents as
    make the groups' spread what it is (the method of moments), 1 to 10,000.
    """
    sections = judged.groupBy(F.col(site).alias("__site"), F.col(section).alias("__section")).agg(F.count(F.lit(1)).alias("docs"), F.sum("chance").alias("bad"))
    sections = checkpointed(sections)
    sites = sections.groupBy("__site").agg(F.sum("docs").alias("site_docs"), F.sum("bad").alias("site_bad"))
    docs, bad, spread = sites.agg(
        F.sum("site_docs"), F.sum("site_bad"),
        F.sum(F.pow(F.col("site_bad") / F.col("site_docs"), 2) * F.col("site_docs")) / F.sum("site_docs"),
    ).first()
    rate = min(max((bad or 0) / docs, 1e-6), 1 - 1e-6) if docs else 0.5
    variance = max((spread or 0) - rate * rate, 1e-9)
    prior = min(max(rate * (1 - rate) / variance - 1, 1.0), 10_000.0)
    site_rate = (F.col("site_bad") + prior * rate) / (F.col("site_docs") + prior)
    section_rate = (F.col("bad") + prior * site_rate) / (F.col("docs") + prior)
    renamed = sites.withColumnRenamed("__site", "__of_site")
    return sections.join(renamed, F.col("__site").eqNullSafe(F.col("__of_site"))).select(
        "__site", "__section", (F.log(section_rate / (1 - section_rate)) - math.log(rate / (1 - rate))).alias("shift")
    )


#: Sections whose rates, some 100 bytes each, may be sent to every executor.
MOST_SENT = 100_000


def _verdict(judged: DataFrame, rates: DataFrame, site: str, section: str, chance: str, out: str) -> DataFrame:
    rates = checkpointed(rates)
    rates = F.broadcast(rates) if rates.count() <= MOST_SENT else rates
    names = of_site, of_section, shift = [free_name(judged, n) for n in ("__site", "__section", "__shift")]
    odds = F.log(F.col(chance) / (1 - F.col(chance))) + F.coalesce(shift, F.lit(0.0))
    same_section = F.col(site).eqNullSafe(F.col(of_site)) & F.col(section).eqNullSafe(F.col(of_section))
    return judged.join(rates.toDF(*names), same_section, "left").withColumn(out, 1 / (1 + F.exp(-odds))).drop(*names)


def keep_wanted(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", site: str = "source", section: str = "lang", limit: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` whose chance of being unwanted is below ``limit``.

    NULL sites and sections are groups like any other.  NULL and empty texts have no
    markers and stay, and so does everything if there are no labels.
    """
    chance, final = free_name(docs, "__chance"), free_name(docs, "__final")
    # Kept with its chance, so that no text is judged twice.
    judged = checkpointed(docs.withColumn(chance, marker_evidence(text, *train_markers(docs, labels, text, key))))
    rates = site_rates(judged.select(site, section, F.col(chance).alias("chance")), site, section)
    return _verdict(judged, rates, site, section, chance, final).filter(F.col(final) < limit).select(*docs.columns)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row: the chance of being unwanted by its text, with its site's help, and the verdict."""
    start, markers = train_markers(docs, labels)
    judged = checkpointed(docs.select("doc_id", "source", "lang", marker_evidence("text", start, markers).alias("chance")))
    final = _verdict(judged, site_rates(judged, "source", "lang"), "source", "lang", "chance", "unwanted_chance")
    return final.select("doc_id", F.col("chance").alias("text_chance"), "unwanted_chance", (F.col("unwanted_chance") < 0.5).alias("kept"))
