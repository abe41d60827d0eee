"""Main text of web pages; all pages are made up for the tests."""

import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tarmac.llm import main_text

MENU = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(9))
PAGE = (
    '<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t="<p>nor this</p>";</script></head><body>'
    "<nav><ul>" + MENU + '</ul></nav><!-- <p>nothing --><div class="{strange}">Buy one of these {i} things now, or two.</div>'
    "<{content}><h1>Title {i} &amp; more</h1><p><b>First   para&shy;graph<br>of {i}&nbsp;words.<p>Second\n\n one, <a href=x>linked</a>.</p></{end}>"
    "<footer>&copy; nobody</footer></body></html>"
)
TEXT = "Title {i} & more\nFirst para\xadgraph of {i} words.\nSecond one, linked."


@pytest.fixture(scope="module")
def pages(spark):
    labelled = [(i, PAGE.format(i=i, strange="zzz", content="article", end="article")) for i in range(40)]
    others = [(i, PAGE.format(i=i, strange="zzz", content="div id=story", end="div")) for i in range(40, 50)]
    return spark.createDataFrame([*labelled, *others, (50, None), (51, ""), (52, "<p>"), (53, "no markup & all"), (53, "no markup & all")], "page_id long, html string")


def test_weights_learned_from_labelled_pages_serve_all(pages):
    found = main_text.extract_main_text(pages.withColumns({"words": F.lit("mine"), "scores": F.lit(1)})).collect()
    texts = sorted((r.page_id, r.text) for r in found)
    assert texts[:50] == [(i, TEXT.format(i=i)) for i in range(50)]
    assert [t for _, t in texts[50:]] == ["", "", "", "no markup & all", "no markup & all"]
    assert {r.words for r in found} == {"mine"}


def test_clashing_names_and_empty_tables(pages):
    clashing = main_text.extract_main_text(pages.withColumn("text", F.lit("kept")))
    assert clashing.columns == ["page_id", "text", "_text"] and {r.text for r in clashing.collect()} == {"kept"}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_custom_alone_finds_the_content():
    page = (
        '<header><h1>Site</h1></header><div class="cookie-notice"><p>We use cookies on this site for a lot of things, all of them good.</p></div>'
        "<div><h2>A title</h2><p>Some words stand here before it.<aside>See also these other pages.</aside><form>Mail <input><button>Go</button></form>"
        "<p>Some more words stand after the form.</p></div>"
        '<div class="comments"><p>A long comment by a reader with a lot to say about all of this, and more to come.</p></div>'
    )
    assert main_text.main_text(page, {}) != main_text.main_text(page, main_text.custom_weights())
    assert main_text.main_text(page, main_text.custom_weights()) == "A title\nSome words stand here before it.\nSome more words stand after the form."


def test_best_region_matches_all_regions():
    scores = [1.0, -2.0, 3.0, -1.0, 2.0, -9.0, 4.0, 0.0, -1.0, 0.5]
    start, end = main_text.best_region(scores)
    assert (start, end) == (2, 5)
    assert sum(scores[start:end]) == max(sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2))
    assert main_text.best_region([-1.0, 0.0]) == (0, 0)


@pytest.mark.parametrize("part", ["<", "<!--", '<a x="', "<a '\"", "<b>x", "<li>x", "<article>x", "</", "&amp", "<script></scrip>", "word ", "<p class"])
def test_time_grows_with_length_for_broken_pages_too(part):
    def seconds(times):
        start = time.process_time()
        main_text.main_text(part * times, main_text.custom_weights())
        main_text.label_words(part * times)
        return time.process_time() - start

    assert seconds(80_000) < 20 * max(seconds(10_000), 0.02)
