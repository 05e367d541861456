"""Page extraction on invented pages."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from payrisk.llm.pages import common_lines, main_text

PAGES = "page_id long, url string, html string"


def test_common_lines_is_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(60):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(0, 7))] for _ in range(2))
        best = max(n for n in range(len(a) + 1) for x in itertools.combinations(a, n) if _within(x, b))
        pairs = common_lines(a, b)
        found = [a[i] for i, _ in pairs]
        assert found == [b[j] for _, j in pairs]
        assert len(found) == best and _within(found, b)


def _within(x, b):
    rest = iter(b)
    return all(c in rest for c in x)


def texts(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}


def test_article_without_what_surrounds_it(spark):
    page = ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>"
            "<div class='cookie-notice'>Cookies?</div><div class=ad>Buy</div><article><header><h1>Head&amp;line</h1></header><p><b>One\n two.<br><p>Three&nbsp;four"
            "<form><input>Mail</form><section id='comments'><p>First!</section></article><aside>More</aside><footer>&copy; us</footer>")
    assert texts(spark, [(1, "http://a.example/1", page)]) == {1: "Head&line\n\nOne two.\n\nThree four"}


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda body: f"<div>Welcome to the site</div>{body}<div>All rights reserved</div>"
    rows = [(i, f"http://a.example/x/{i}", page(f"<p>Story {i}</p><p>Its end {i}</p>")) for i in range(3)]
    rows += [(8, "http://b.example/x/1", page("<p>Alone</p>")), (9, "http://c.example/1", page("<p>Copy</p>")), (10, "http://c.example/2", page("<p>Copy</p>"))]
    got = texts(spark, rows)
    assert got[1] == "Story 1\n\nIts end 1"
    assert "Alone" in got[8] and got[9] == got[10] == "Welcome to the site\n\nCopy\n\nAll rights reserved"


def test_site_lines_inside_articles_go_and_copied_articles_stay(spark):
    page = lambda body: f"<nav>Menu</nav><main><p>Home &gt; News</p><article>{body}</article><p>Share this story</p></main><footer>Contact</footer>"
    story = lambda i: f"<h1>Story number {i}</h1><p>What happened in town {i} on that day, told at length.</p>"
    copy = "<h1>Agency report</h1><p>The same report stands on several pages.</p>"
    rows = [(i, f"http://a.example/x/{i}", page(story(i))) for i in range(3)]
    rows += [(7, "http://b.example/1", page(copy + "<p>Edited here.</p>")), (8, "http://b.example/2", page(copy + "<p>Edited there.</p>"))]
    got = texts(spark, rows)
    assert got[1] == "Story number 1\n\nWhat happened in town 1 on that day, told at length."
    assert "The same report stands on several pages." in got[7] and "Agency report" in got[8]


def test_only_what_nearly_all_pages_share_goes_from_articles(spark):
    quote = "<p>As the old saying goes, every town has its clock.</p>"
    story = lambda i: f"<h1>Story number {i}</h1><p>What happened in town {i} on that day, told at length and with care.</p>"
    rows = [(i, f"http://a.example/x/{i}", f"<article>{story(i)}{quote * (i in (4, 5))}<p>Share this story</p></article>") for i in range(10)]
    got = texts(spark, rows)
    assert all("old saying" in got[i] for i in (4, 5)) and not any("Share this" in t for t in got.values())
    assert got[7] == "Story number 7\n\nWhat happened in town 7 on that day, told at length and with care."


def test_thousands_of_equal_lines_are_quick():
    a, b = ["x"] * 30_000 + ["y"], ["x"] * 40_000 + ["y"]
    assert len(common_lines(a, b)) == 30_001


def test_odd_tables(spark):
    rows = [(1, None, None), (1, None, ""), (None, "no url", "<p>x"), (2, "http://a.example", "plain &lt;text&gt;")]
    df = spark.createDataFrame(rows, PAGES).withColumn("text", F.lit("clash")).withColumn("host", F.lit("kept"))
    got = main_text(df)
    assert got.columns == ["page_id", "url", "host", "text"]
    assert sorted(r.text for r in got.collect()) == ["", "", "plain <text>", "x"]
    assert main_text(df.limit(0)).count() == 0
