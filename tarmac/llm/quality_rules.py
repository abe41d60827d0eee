"""Quality rules whose cutoffs follow each language and source.

A fixed cutoff ("at most 10 % symbols") is wrong for code, for poetry and for the
next language.  Here each measure's distribution is summed up in a mergeable
quantile sketch per language and source.  Merged sketches serve languages and the
corpus.  A group's quartiles are blended with its language's, and those with the
corpus's, the more so the fewer documents it has.  A document far outside the middle
half of its group fails.

Everything is DataFrame functions; texts are read once and only the measures of
each document, a few dozen bytes, are kept and joined with the cutoffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import WHITESPACE, bind, checkpointed, words

SYMBOLS = "#*$%&|<>"

#: Measures with a cutoff, and the least spread that counts: a group whose
#: documents are all alike must not reject the first that differs a little.
SHARES = {"symbol_share": 0.02, "dup_line_share": 0.1, "repeat_share": 0.1, "mean_word_chars": 1.0}


def _repeat_words(w: Column, n: Column, bits: Column, high: Column) -> Column:
    """Words that lie in a 3-word window found at least twice.

    Window hashes carry their position in the low ``bits``, so one sort of plain longs
    brings equal windows together; neighbours are then compared word by word.
    """
    starts = F.slice(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), F.lit(1), F.greatest(n - 2, F.lit(0)))
    packed = F.transform(
        starts,
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(high).bitwiseOR(i.cast("bigint")),
    )

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.bitwise_not(high)).cast("int")

    def covered(windows: Column) -> Column:
        def equals_next(x: Column, i: Column) -> Column:
            following = F.get(windows, i + 1)
            equal = F.call_function("shiftrightunsigned", x.bitwiseXOR(following), bits) == 0
            for k in range(3):
                equal = equal & (F.get(w, place(x) + k) == F.get(w, place(following) + k))
            return equal

        repeated = F.filter(F.transform(windows, lambda x, i: F.when(equals_next(x, i), i)), lambda i: i.isNotNull())
        places = F.transform(
            repeated,
            lambda i: F.flatten(F.transform(
                F.array(place(F.get(windows, i)), place(F.get(windows, i + 1))), lambda p: F.array(p, p + 1, p + 2)
            )),
        )
        return F.size(F.array_distinct(F.flatten(places)))

    return bind(F.sort_array(packed), covered)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts over the whole text.

    ``n_words`` words between ASCII white space, ``word_chars`` their characters,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_lines`` lines with a word,
    ``n_dup_lines`` those equal to an earlier line, ``n_repeat_words`` words in
    3-word windows found at least twice.  A NULL text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    split = docs.select(
        *kept,
        words(F.col(text)).alias("__words"),
        F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITESPACE))) > 0).alias("__lines"),
        F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
    ).withColumns({
        "__n": F.size("__words"),
        "__bits": F.length(F.bin(F.size("__words"))),
        "__high": F.expr("shiftleft(-1L, length(bin(size(__words))))"),
    })
    return split.select(
        *kept,
        F.col("__n").cast("bigint").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        F.size("__lines").cast("bigint").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(F.col("__words"), F.col("__n"), F.col("__bits"), F.col("__high")).cast("bigint").alias("n_repeat_words"),
    )


def _with_shares(measures: DataFrame) -> DataFrame:
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))
    return measures.withColumns({
        "symbol_share": ratio("n_symbols", "word_chars"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "mean_word_chars": ratio("word_chars", "n_words"),
    })


def adaptive_cutoffs(measures: DataFrame, lang: str, source: str, prior_docs: int = 50, reach: float = 3.0) -> DataFrame:
    """The highest accepted value of each measure, per language and source.

    ``upper quartile + reach * (upper - lower quartile)``, rounded up to three decimals so
    that sketches of other runs give the same cutoff.  Each level's quartiles (source,
    language, corpus) count as its documents, those of the level above as ``prior_docs``.
    """
    sketched = measures.groupBy(lang, source).agg(
        F.count(F.lit(1)).alias("docs"), *[F.kll_sketch_agg_double(c, 1000).alias(c) for c in SHARES]
    )
    sketched = checkpointed(sketched)

    def merged(*keys: str) -> DataFrame:
        return sketched.groupBy(*keys).agg(F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(c).alias(c) for c in SHARES])

    def renamed(df: DataFrame, level: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"__{level}_{c}") for c in df.columns])

    by_lang, overall = renamed(merged(lang), "lang"), renamed(merged(), "all")
    levels = sketched.join(by_lang, sketched[lang].eqNullSafe(by_lang[f"__lang_{lang}"])).join(F.broadcast(overall))

    def cutoff(measure: str, least: float) -> Column:
        def blended(share: float) -> Column:
            of = lambda sketch: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(share))
            value = of(f"__all_{measure}")
            for docs, sketch in (("__lang_docs", f"__lang_{measure}"), ("docs", measure)):
                value = (F.col(docs) * of(sketch) + prior_docs * value) / (F.col(docs) + prior_docs)
            return value

        low, high = blended(0.25), blended(0.75)
        return F.ceil((high + F.lit(reach) * F.greatest(high - low, F.lit(least))) * 1000) / 1000

    return levels.select(
        F.col(lang).alias("__lang"), F.col(source).alias("__source"), *[cutoff(c, least).alias(f"max_{c}") for c, least in SHARES.items()]
    )


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of them in repeated windows.  ``kept``: not ``base_failed`` and no measure
    above its group's cutoff; cutoffs are learned from documents that pass the base
    rules.  NULL languages and sources are groups like any other, repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    narrow = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", lang, source, text)])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measures = checkpointed(_with_shares(text_measures(narrow, text)).withColumn("base_failed", failed))
    cutoffs = adaptive_cutoffs(measures.filter(~F.col("base_failed")), lang, source)
    judged = measures.join(
        cutoffs, measures[lang].eqNullSafe(cutoffs["__lang"]) & measures[source].eqNullSafe(cutoffs["__source"]), "left"
    )
    within = F.lit(True)
    for c in SHARES:
        within = within & (F.col(c) <= F.col(f"max_{c}"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).drop("__lang", "__source")
