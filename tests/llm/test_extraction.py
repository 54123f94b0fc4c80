"""Test main text extraction on synthetic web pages, and the suffix array against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import prose
from tickyard.llm.extraction import BoilerplateConfig, extract_main_text
from tickyard.llm.markup import FURNITURE, extract_blocks
from tickyard.llm.suffix_array import count_pages_sharing_ngrams, build_suffix_array


def run_extraction(spark, pages: list[tuple], **options) -> list[str]:
    urls, htmls = zip(*pages)
    pages_df = spark.createDataFrame(
        pa.table({"page_id": range(len(pages)), "url": urls, "html": htmls})
    ).coalesce(2)
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup, a rotating ad and a footer that varies slightly between pages."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f"<div class=a><div>Home</div><div>About us</div></div><div class=b>{prose(900 + page_id % 4, 12)}</div>"
        f"<div class=c>{body}</div><div class=d>{prose(800, 20)} visit {page_id}</div>"
    )


@pytest.mark.parametrize("length", [1, 3, 8])
def test_suffix_array_and_ngram_page_counts_match_brute_force(length):
    tokens = np.random.default_rng(length).integers(2, size=400)
    pages = np.arange(400) // 40
    ngrams = [tuple(tokens[start : start + length]) for start in range(400)]
    assert [ngrams[start] for start in build_suffix_array(tokens, length)[0]] == sorted(
        ngrams
    )
    page_counts = [
        len({page for other, page in zip(ngrams, pages) if other == ngram})
        for ngram in ngrams
    ]
    expected = [
        max(page_counts[max(pos - length + 1, 0) : pos + 1]) for pos in range(400)
    ]
    assert count_pages_sharing_ngrams(tokens, pages, length).tolist() == expected


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a\n  b<b>c</b> &amp;&nbsp;&#x41;&lt;i&gt;<p>d<br>e",
            ["a bc & A<i>", "d", "e"],
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p>c -->x < y',
            ["x < y"],
        ),
        (
            '<P title="a > b">x</P></div><svg/>y<ul><li>1<li>2</ul><p class="cut',
            ["x", "y", "1", "2"],
        ),
        (
            "<header>h</header><nav>n</nav><form>f</form><aside>s</aside><p hidden>h<p>x <button>b</button>",
            ["x"],
        ),
        (
            '<div class="has-sidebar">x<div id="cookie_notice">c</div></div><p><a>1</a> | <a>2</a></p>',
            ["x"],
        ),
        (
            '<form><article><header>h</header>x<div class="comments"><article>c</article></div></article>',
            ["h", "x"],
        ),
        (
            "<div>" * 20_000 + "deep" + "</i>" * 20_000 + "<script>never closed",
            ["deep"],
        ),
    ],
    ids=range(7),
)
def test_extracts_visible_text_blocks_outside_boilerplate(html, blocks):
    assert [
        block.text for block in extract_blocks(html) if block.zone != FURNITURE
    ] == blocks


@pytest.mark.parametrize("group_bytes", [10**7, 300_000])
def test_repetition_alone_removes_template_but_keeps_shared_passages_and_duplicates(
    spark, group_bytes
):
    articles = [[prose(seed), prose(seed + 300, 9)] for seed in range(200)]
    articles += [[prose(1000 + seed), prose(700, 60)] for seed in range(10)] + [
        articles[0]
    ] * 100
    pages = [
        (f"https://WWW.site.example:80/{n}", make_non_semantic_page(n, text))
        for n, text in enumerate(articles)
    ]
    actual = run_extraction(
        spark,
        pages,
        rule=BoilerplateConfig(trust_markup=False),
        group_bytes=group_bytes,
    )
    assert actual == ["\n".join(article) for article in articles]


def test_removes_notice_only_from_host_where_it_repeats(spark):
    def make_page(seed: int) -> str:
        return f"<div>{prose(seed + 50)}</div><article><p>{prose(seed)}<p>Please tell your friends.</article>"

    pages = [(f"http://big.example/{seed}", make_page(seed)) for seed in range(8)] + [
        ("http://small.example/", make_page(8))
    ]
    assert run_extraction(spark, pages) == [
        *map(prose, range(8)),
        f"{prose(8)}\nPlease tell your friends.",
    ]


def test_edge_case_pages_return_non_null_text(spark):
    long_text = prose(1, 100_000)
    duplicate_html = f"<p>{prose(2)}</p>"
    pages = [(None, None), (None, ""), ("", "<nav>menu</nav>"), ("?", long_text)] + [
        ("a.example", duplicate_html)
    ] * 2
    assert run_extraction(spark, [*pages, ("empty.example", None)]) == [
        "",
        "",
        "",
        long_text,
        prose(2),
        prose(2),
        "",
    ]


@pytest.mark.parametrize("group_bytes", [10**7, 15_000, 1])
def test_counts_repeats_per_host_regardless_of_partitioning(spark, group_bytes):
    notice = prose(500, 15)
    rare_notice_pages = [
        f"<p>{prose(seed)}</p>" + f"<div class=n>{notice}</div>" * (seed % 20 == 0)
        for seed in range(60)
    ]
    articles = [f"<article><p>{prose(seed)}<p>{notice}</article>" for seed in range(8)]
    hosts = {
        "rare.example": rare_notice_pages,
        "everywhere.example": articles,
        "copies.example": articles[:5] * 4,
    }
    pages = [
        (f"http://{host}/", html) for host, htmls in hosts.items() for html in htmls
    ]
    with_notice = [f"{prose(seed)}\n{notice}" for seed in range(5)] * 4
    expected = [*map(prose, range(60)), *map(prose, range(8)), *with_notice]
    assert run_extraction(spark, pages, group_bytes=group_bytes) == expected


def test_handles_partition_with_no_blocks(spark):
    assert run_extraction(
        spark, [("a.example", ""), ("a.example", "<p>x"), (None, None)], group_bytes=1
    ) == ["", "x", ""]
