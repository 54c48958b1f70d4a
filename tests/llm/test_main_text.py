"""Test suffix arrays against a naive sort, and main text extraction against the source articles of synthetic pages."""

import html
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailfin.llm import run_sieve
from tailfin.llm.html_blocks import pack_html, parse_page, unpack_pages
from tailfin.llm.main_text import (
    BoilerplateRules,
    extract_main_text,
    extract_host_texts,
    page_texts,
)
from tailfin.llm.suffix_array import count_runs, repeat_support, suffix_array
from tests.llm.corpora import (
    PAGE_SCHEMA,
    make_df,
    sort_rows,
    make_prose,
    collect_sorted_rows,
)

streams = st.lists(st.integers(0, 2), max_size=30)


def make_unlabelled_page(article: str, site: int = 0) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    paragraphs = "".join(f"<div>{line}</div>" for line in article.splitlines())
    return f"<body><div>{make_prose(-1 - site, 12)}</div><div>Home</div>{paragraphs}<div>{make_prose(-100 - site, 25)}</div>"


def extract_page_texts(pages: list[str]) -> list[str]:
    return [
        text
        for text, _, _ in extract_host_texts(
            [parse_page(page) for page in pages], BoilerplateRules()
        )
    ]


def get_shuffle_bytes_written(plan) -> int:
    """Return the total shuffle bytes written by the Exchange nodes of an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_bytes_written(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_bytes_written(plan.plan())
    bytes_written = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return bytes_written + sum(
        get_shuffle_bytes_written(plan.children().apply(n))
        for n in range(plan.children().size())
    )


@settings(database=None, derandomize=True, deadline=None)
@given(streams)
def test_suffixes_are_sorted(tokens):
    assert suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(streams, min_size=1, max_size=5), st.integers(1, 5))
def test_repeat_support_counts_pages_sharing_a_long_substring(pages, length):
    page_bytes = [bytes(page) for page in pages]
    for page, actual in zip(
        page_bytes, repeat_support([np.array(page, np.int64) for page in pages], length)
    ):
        page_counts = [
            sum(page[pos : pos + length] in other for other in page_bytes)
            for pos in range(len(page) - length + 1)
        ]
        assert actual.tolist() == [
            max(page_counts[max(pos - length + 1, 0) : pos + 1], default=1)
            for pos in range(len(page))
        ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>A&amp;B &#233;\n\t&nbsp;<b>bo</b>ld <p><i>open<br>next</span>",
            "A&B é bold\nopen\nnext",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><![odd]>text',
            "text",
        ),
        (
            "<header>h</header><nav>n</nav><form>f</form><p class='ad top'>a<p>text<footer>f</footer>",
            "text",
        ),
        (
            "<p>note</p><article><header><h1>Title</h1></header>text<div id=comments><p>c</div></article>",
            "Title\ntext",
        ),
        (
            "<aside><article>teaser</article></aside><ul><li><a>link</a></ul><p>see <a>this</a><p hidden>h",
            "see this",
        ),
        (
            "<body class=sidebar><form><main><p>text <span class=share>share</span></main></form>",
            "text",
        ),
        ("<article class='post category-social tag-search'><p>text</article>", "text"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>only a menu", ""),
        (
            "<div class=layout-sidebar><nav>menu</nav><article>text<p class=ad>advert</article></div>",
            "text",
        ),
        (
            "<div><div><h1>Title</h1></div><p>First part<p>Second</div><div><p>Reader</div>",
            "Title\nFirst part\nSecond",
        ),
        (
            "<div><h1>A rather long title</h1><p>By someone</div><p>Text",
            "A rather long title\nBy someone\nText",
        ),
        (
            "<p>text &#" + "9" * 5000 + ";" + "<a " * 100_000,
            "text \N{REPLACEMENT CHARACTER}",
        ),
        ("<p>text" + "<!-- open >" * 100_000, "text"),
    ],
    ids=range(14),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_texts([page]) == [text]


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> <! <![ <? -- p div b svg script a & # x ; 9 ' = hidden".split()
            + [" "]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line and line == line.strip()
        for text in extract_page_texts(["".join(fragments)])
        for line in text.splitlines()
    )


def test_repetition_alone_removes_boilerplate_and_keeps_republished_articles():
    articles = [make_prose(seed) for seed in range(10)] + [
        make_prose(0),
        f"{make_prose(1)}\nCorrected on Monday.",
    ]
    assert (
        extract_page_texts([make_unlabelled_page(article) for article in articles])
        == articles
    )


def test_removes_only_site_wide_text_inside_articles():
    articles = [
        make_prose(seed) + f"\n{make_prose(99, 20)}" * (seed % 2) for seed in range(10)
    ]
    pages = [
        "<article><p>" + f"{article}\n{make_prose(98, 15)}".replace("\n", "<p>")
        for article in articles
    ]
    assert extract_page_texts(pages) == articles


@pytest.mark.parametrize("shard_pages", [1000, 40])
def test_handles_edge_case_pages_and_large_host(spark, shard_pages):
    urls = [f"https://{'aAAb'[n % 4]}.example/{n}" for n in range(160)]
    cases = [
        (n, url, make_unlabelled_page(make_prose(n), site=n % 4 // 3), make_prose(n))
        for n, url in enumerate(urls)
    ]
    cases += [
        cases[0],
        (None, None, None, ""),
        (201, "http://c.example", "", ""),
        (202, None, f"<p>{make_prose(1, 20)}<p>one", f"{make_prose(1, 20)}\none"),
        (
            203,
            "no address",
            f"<p>{make_prose(1, 20)}<p>\U0001f6eb",
            f"{make_prose(1, 20)}\n\U0001f6eb",
        ),
        (
            204,
            "http://d.example",
            "<p>" + make_prose(2, 90_000).replace("\n", "<p>"),
            make_prose(2, 90_000),
        ),
    ]
    result_df = extract_main_text(
        make_df(spark, cases, PAGE_SCHEMA), shard_pages=shard_pages
    )
    expected = sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert (
        collect_sorted_rows(result_df, "page_id", "url", "text", "n_chars") == expected
    )


@pytest.mark.parametrize("shard_pages", [1000, 250, 40])
def test_boilerplate_frequency_threshold_is_independent_of_shard_size(
    spark, shard_pages
):
    articles = [
        make_prose(n, 60) + f"\n{make_prose(5000, 30)}" * (n % 200 == 1)
        for n in range(1000)
    ]
    pages = [
        make_unlabelled_page(article + f"\n{make_prose(5001, 30)}" * (n % 100 == 0))
        for n, article in enumerate(articles)
    ]
    rows = [(n, f"https://a.example/{n}", page) for n, page in enumerate(pages)]
    actual = extract_main_text(
        make_df(spark, rows, PAGE_SCHEMA), shard_pages=shard_pages
    ).collect()
    assert len(actual) == len(rows)
    assert sum(row.text != articles[row.page_id] for row in actual) == 0


def test_duplicate_pages_are_counted_once_across_shards(spark):
    distinct_pages = [
        make_unlabelled_page(f"{make_prose(n, 60)}\n{make_prose(100 + n % 25, 20)}")
        for n in range(30)
    ]
    distinct_pages += [
        f"<nav>{make_prose(200 + n // 2, 12)}</nav><article>{make_prose(300 + n)}</article>"
        for n in range(10)
    ]
    duplicate_pages = [
        f"{make_unlabelled_page(make_prose(400))}<nav>{make_prose(401, 12)}</nav><!-- {n} -->"
        for n in range(30)
    ]
    pages_by_host = {
        "a": [*distinct_pages, *duplicate_pages, "", "<p>short"],
        "b": duplicate_pages,
        "c": [""] * 10,
    }
    rows, expected = [], []
    for host, pages in pages_by_host.items():
        for page, result in zip(
            pages,
            extract_host_texts(
                [parse_page(page) for page in pages], BoilerplateRules()
            ),
        ):
            expected.append((len(rows), *result))
            rows.append((len(rows), f"https://{host}.example/", page))
    result_df = extract_main_text(make_df(spark, rows, PAGE_SCHEMA), shard_pages=4)
    assert collect_sorted_rows(
        result_df, "page_id", "text", "repeated_chars", "labelled_chars"
    ) == sort_rows(expected)


@pytest.mark.parametrize("element", ["article", "div"])
def test_large_host_shuffle_size_is_close_to_compressed_input_size(spark, element):
    articles = [make_prose(n, 600) for n in range(600)]
    pages = [
        f"<p>{make_prose(-1, 20)}<{element}><p>" + article.replace("\n", "<p>")
        for article in articles
    ]
    rows = [(n, f"https://a.example/{n}", page) for n, page in enumerate(pages)]
    result_df = extract_main_text(make_df(spark, rows, PAGE_SCHEMA))
    assert [row.text for row in sorted(result_df.collect())] == articles
    compressed_size = sum(len(zlib.compress(page.encode())) for page in pages)
    assert (
        compressed_size / 2
        < get_shuffle_bytes_written(result_df._jdf.queryExecution().executedPlan())
        < 1.5 * compressed_size
    )


@pytest.mark.parametrize("shard_pages", [1, 40])
def test_rare_article_ngrams_are_counted_when_they_affect_extraction(
    spark, shard_pages
):
    notice = make_prose(900, 10)
    slogan = make_prose(901, 10)
    quote = make_prose(902, 20)
    # Half of the first article is frequent text, so keeping its slogan depends on the quote's support of three pages.
    pages = [f"<article><p>{notice}<p>{slogan}<p>{quote}"]
    for n in range(1, 100):
        shared_html = (
            f"<p>{notice}" * (n < 82)
            + f"<p>{slogan}" * (n < 84)
            + f"<p>{quote}" * (n > 97)
        )
        teaser = f"<aside>{make_prose(n + 1, 20)}</aside>"
        pages.append(f"{teaser}<article>{shared_html}<p>{make_prose(n)}</article>")
    expected = list(
        extract_host_texts([parse_page(page) for page in pages], BoilerplateRules())
    )
    assert [slogan in text for text, _, _ in expected] == [True] + [False] * 99
    assert [
        n for n, (_, _, labelled_chars) in enumerate(expected) if labelled_chars
    ] == [99]
    rows = [(n, f"https://a.example/{n}", page) for n, page in enumerate(pages)]
    actual = sorted(
        extract_main_text(
            make_df(spark, rows, PAGE_SCHEMA), shard_pages=shard_pages
        ).collect()
    )
    assert [
        (row.text, row.repeated_chars, row.labelled_chars) for row in actual
    ] == expected


@pytest.mark.parametrize("n_cells", [1, 50, 3 * run_sieve.BUCKET_CELLS])
@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.lists(streams, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_prefilter_keeps_all_frequent_or_requested_repeated_ngrams(
    n_cells, shards, length
):
    reports, shard_counts = [], []
    for shard_id, shard in enumerate(shards):
        pages = [np.array(page, np.int64) for page in shard]
        is_counted = np.ones(len(shard), bool)
        request_fn = (
            (lambda _, ngrams: np.zeros_like(ngrams))
            if shard_id
            else (lambda _, ngrams: np.ones_like(ngrams))
        )
        marked_cells = run_sieve.mark_cells(
            pages, length, is_counted, n_cells, request_fn
        )
        reports.append(
            run_sieve.report(
                run_sieve.ShardInfo("a", shard_id, len(shards), n_cells),
                len(pages),
                *marked_cells,
            )
        )
        shard_counts.append(count_runs(pages, length, is_counted))
    buckets = [
        pa.concat_tables(report.slice(n, 1) for report in reports)
        for n in range(len(reports[0]))
    ]
    responses = [
        run_sieve.grade_cells(bucket, lambda n_pages: n_pages / 2)
        for bucket in reversed(buckets)
    ]
    all_ngrams, all_counts, _ = map(np.concatenate, zip(*shard_counts))
    for shard_id, (ngrams, _, anchors) in enumerate(shard_counts):
        totals = np.array([all_counts[all_ngrams == ngram].sum() for ngram in ngrams])
        is_required = (totals > 1) & (
            np.isin(ngrams, shard_counts[0][0]) | (2 * totals > sum(map(len, shards)))
        )
        shard_responses = pa.concat_tables(
            response.slice(shard_id, 1) for response in responses
        )
        assert run_sieve.passes_sieve(anchors % n_cells, shard_responses)[
            is_required
        ].all()


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> <h1> <div> </div> <nav> <article> é x &#10;".split() + [" "]
            )
        )
    )
)
def test_page_serialisation_round_trips(fragments):
    pages = ["".join(page) for page in fragments]
    for actual, expected in zip(
        unpack_pages(pack_html(page)[1] for page in pages),
        map(parse_page, pages),
        strict=True,
    ):
        assert actual._replace(tokens=actual.tokens.tolist()) == expected._replace(
            tokens=expected.tokens.tolist()
        )


def test_word_hashes_are_consistent_and_collision_free():
    words = [
        f"{'a' * n_before}{char}{'a' * n_after}"
        for n_before in range(20)
        for n_after in range(20)
        for char in "abé\x00"
    ]
    hashes = parse_page(" ".join(words + words[::-1])).tokens.tolist()
    assert min(hashes) >= 0
    assert (
        len(set(zip(words + words[::-1], hashes, strict=True)))
        == len(set(hashes))
        == len(set(words))
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = sort_rows(
        (page["page_id"], extract_article(page["html"])) for page in pages
    )
    assert (
        collect_sorted_rows(page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []
