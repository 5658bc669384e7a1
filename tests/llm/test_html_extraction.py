"""Tests that extraction removes boilerplate and preserves articles. All pages are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.limits import BROADCAST_BYTES, ROWS_PER_TASK
from milepost.llm.html_extraction import extract_main_text, find_site_templates
from milepost.llm.main_text import PageText
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"
STORY = (
    "<h1>Title</h1><p>First paragraph of the story.</p><p>Second paragraph of it.</p>"
)
STORY_TEXT = "Title\nFirst paragraph of the story.\nSecond paragraph of it."


def _extract_texts(spark, pages: list[tuple[str, str]], **options) -> list[str]:
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p>a\n\t b<b>c</b> <i>d</i></p><p> </p><div>e<br>f</div>", "a bc d\ne\nf"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;1 < 2",
            "<p> &amp; ééé 1 < 2",
        ),
        ("<p><b>open<br><p>next</b></p></i></div>tail", "open\nnext\ntail"),
        (
            "<ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>a<td>b",
            "one\ntwo\nthree\na\nb",
        ),
        (
            '<script>s="</p>"</script><STYLE>p{}</STYLE><!-- <p>x --><p title="a>b">y<!-- z',
            "y",
        ),
        (
            "<html><head><title>T</title><meta charset=utf-8><p>no end of head",
            "no end of head",
        ),
        (
            '<p hidden>a<p style="DISPLAY: none">b<p>c<svg><path/><text>d</text></svg>',
            "c",
        ),
        (
            '<pre><span class="comment"># code</span></pre><h2 id="notice">N</h2>',
            "# code\nN",
        ),
        ("just text", "just text"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_parses_html_into_text_blocks(source, text):
    assert PageText(source).text() == text


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><nav>n</nav><article>{}</article><footer>f</footer>",
        "<main><article>{}<div id=comments><article>No!</article></div></article><p>x</p></main>",
        "<article>{}<div class='share-bar'>Share</div><form>Mail</form><aside>a</aside></article>",
        "<form><div class=sidebar-layout><div>{}</div><div class=sidebar>s</div></div></form>",
        "<table><tr><td><a href=a>Home</a> | <a href=b>News</a><td class=k1>{}<td class=k2>Buy",
        "<div class=k1>Sale now</div><div class=k2>{}<ul><li><a href=c>More</a></ul></div>",
        "<div role=dialog>Cookies</div><article>{}</article><aside><article>x</article></aside>",
        "<div class=k1>{}</div><div class=k2>"
        + "<div><p>A reader has a view on it.</p></div>" * 9,
        "<div id=CookieBar>OK?</div><div class='text tag-social has-ads'>{}<p class=topAd>Buy",
    ],
    ids=range(9),
)
def test_removes_boilerplate_from_single_page_using_markup(layout):
    assert PageText(layout.format(STORY)).text() == STORY_TEXT


def test_preserves_article_header_and_sections():
    assert (
        PageText("<article><header><h1>T</h1></header><p>a</p></article>").text()
        == "T\na"
    )
    sections = f"<section>{STORY}</section><section><p>End.</p></section>"
    assert PageText(sections).text() == STORY_TEXT + "\nEnd."


HTML_FRAGMENTS = "< > </ /> p b h1 li td a article script head = \" ' <!-- --> &# 1 ; x class=ad".split()


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "<p>", "</b>", "<h1>", "<main>"]),
        max_size=40,
    )
)
def test_handles_malformed_html(fragments):
    page = PageText("".join(fragments))
    assert all(
        line == " ".join(line.split()) != "" for line in page.text().splitlines()
    )
    page.delete_template(page.subtrees(), page.subtrees())
    assert page.text() == ""


def _generate_site(rng: random.Random, num_pages: int) -> tuple[list[str], list[str]]:
    """Return pages whose boilerplate has no identifying markup, and their article texts."""
    slogan, promo, footer = (corpus.prose(rng, 30) for _ in range(3))
    articles = [[corpus.prose(rng, 12) for _ in range(3)] for _ in range(num_pages)]
    pages = [
        f"<div data-page={n}><div>{slogan}</div><p>{a}<p>{b}</p><p>{promo}</p><p>{c}</p></div>"
        f"<div><span>{footer}</span></div>"
        for n, (a, b, c) in enumerate(articles)
    ]
    return pages, ["\n".join(article) for article in articles]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_removes_subtrees_repeated_within_host(spark, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    set_limit(ROWS_PER_TASK, 10)
    rng = random.Random(6)
    (big_site, big_texts), (small_site, small_texts) = _generate_site(
        rng, 60
    ), _generate_site(rng, 5)
    url_variants = [
        "http://big.example/",
        "HTTPS://me@BIG.example:8080?page=",
        "//big.example#",
    ]
    pages = [(f"{url_variants[n % 3]}{n}", page) for n, page in enumerate(big_site)]
    pages += [("http://small.example", page) for page in small_site]
    offsite_pages = [("http://other.example", big_site[0]), (None, big_site[0])]
    full_text = PageText(big_site[0]).text()
    assert full_text.count("\n") == 5
    assert _extract_texts(spark, pages + offsite_pages) == [
        *big_texts,
        *small_texts,
        full_text,
        full_text,
    ]


def test_duplicate_articles_and_quotes_are_not_treated_as_templates(spark):
    rng = random.Random(7)
    quote = corpus.prose(rng, 60)
    story = [corpus.prose(rng, 20), corpus.prose(rng, 20)]
    articles = [story] * 50 + [
        [corpus.prose(rng, 20), *[quote] * (n % 2)] for n in range(10)
    ]
    pages = [
        ("//a.example", f"<article><p>{'<p>'.join(article)}</article>")
        for article in articles
    ]
    assert _extract_texts(spark, pages) == ["\n".join(article) for article in articles]


def test_applies_precomputed_templates_to_new_page(spark):
    pages, texts = _generate_site(random.Random(8), 9)
    crawl_df = spark.createDataFrame(
        [(0, "//a.example", page) for page in pages[1:]], PAGE_SCHEMA
    )
    assert (
        _extract_texts(
            spark, [("//a.example", pages[0])], templates=find_site_templates(crawl_df)
        )
        == texts[:1]
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>word</p>" * 50_000
    rows = [
        (1, "//a", None),
        (2, "//a", ""),
        (None, "no url", nested_html),
        *[(3, "//a", long_html)] * 5,
    ]
    pages_df = corpus.with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    result = extract_main_text(
        pages_df.selectExpr("*", "'mine' AS host", "'old' AS text")
    )
    assert result.columns == [*pages_df.columns, "host", "text"]
    actual = sorted((row.page_id or 0, row.host, row.text) for row in result.collect())
    long_rows = [(3, "mine", "\n".join(["word"] * 50_000))] * 5
    assert actual == [(0, "mine", "deep"), (1, "mine", ""), (2, "mine", ""), *long_rows]
    assert extract_main_text(pages_df.limit(0)).count() == 0
