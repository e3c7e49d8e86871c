import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import samples
from tests.llm.sites import MARKUP_STYLES, Site
from zonetag.llm import jobs
from zonetag.llm.markup import Page
from zonetag.llm.templates import Template, infer_templates, extract_articles


def line(seed, n_words):
    return " ".join(samples.prose(seed, n_words).split())


def create_pages_df(spark, rows):
    return samples.with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def extract_without_template(markup):
    return Template().article(Page.parse(markup))


def make_unmarked_page(page_id):
    """Return a synthetic page with no semantic tags or classes, and its article text. Some articles are very short."""
    paragraphs = [
        line(f"p{page_id}/{i}", 4 if page_id % 5 == 0 else 90)
        for i in range(1 + page_id % 4)
    ]
    menu = "".join(
        f'<li><a href="/{i}">{line(i, 2)}</a>' for i in range(3 + page_id % 3)
    )
    replies = "".join(
        f'<div class="q"><div class="r">{line(f"r{page_id}/{i}", 2)}</div><p>{line(f"c{page_id}/{i}", 120)}</div>'
        for i in range(page_id % 7)
    )
    markup = (
        f'<html><body><div><ul>{menu}</ul></div><div class="k{page_id}">{line(f"a{page_id}", 25)}</div>'
        f'<div class="w"><div class="x"><p>{"<p>".join(paragraphs)}<div class="y">Tell a friend.</div></div>'
        f'<div class="z">{replies}</div></div><div class="l"><p>{line("law", 400)}<p>{line("more", 300)}</div>'
    )
    return markup, "\n".join(paragraphs)


def test_template_extracts_articles_where_single_page_extraction_fails(
    spark, no_broadcast
):
    examples = [make_unmarked_page(i) for i in range(40)]
    assert not any(
        extract_without_template(markup) == article for markup, article in examples
    )
    pages_df = create_pages_df(
        spark,
        [
            (i, f"https://News.example:80/{i}", markup)
            for i, (markup, _) in enumerate(examples)
        ],
    )
    templates_df = infer_templates(pages_df.where("page_id < 25"))
    assert [(row.host, len(row.boilerplate)) for row in templates_df.collect()] == [
        ("news.example", 2)
    ]
    assert [
        row.text for row in sorted(extract_articles(pages_df, templates_df).collect())
    ] == [text for _, text in examples]


def find_misextracted_pages(spark, examples):
    pages_df = create_pages_df(
        spark,
        [
            (i, f"http://big.example/{i}", markup)
            for i, (markup, _) in enumerate(examples)
        ],
    )
    extracted_rows = sorted(extract_articles(pages_df).collect())
    return [
        row.page_id
        for row, (_, article) in zip(extracted_rows, examples, strict=True)
        if row.text != article
    ]


@pytest.mark.parametrize("own_classes", ["wl", "l"])
def test_rare_layouts_on_large_host_get_separate_templates(spark, own_classes):
    examples = []
    for page_id, layout in enumerate(["rare"] * 40 + ["some"] * 240 + ["most"] * 520):
        markup, article = make_unmarked_page(page_id)
        examples.append(
            (
                re.sub(f'class="([{own_classes}])"', rf'class="\1{layout}"', markup),
                article,
            )
        )
    assert len(find_misextracted_pages(spark, examples)) == 0


def test_near_duplicates_with_distinct_markup_are_not_treated_as_layout(spark):
    def make_page(page_id, story_id, markup_format, *texts):
        texts = line(f"t{story_id}", 5), line(f"b{story_id}", 150), *texts
        return f'<div class="k">{line(f"a{page_id}", 25)}</div>' + markup_format.format(
            *texts
        ), "\n".join(texts)

    base_format = '<div class="x"><h1>{}</h1><p>{}'
    table_format = "<table><tr><td>{}</table>"
    examples = [make_page(i, i, base_format) for i in range(30)]
    examples += [
        make_page(i, "table", base_format + table_format, line("cell", 20))
        for i in range(30, 35)
    ]
    examples += [
        make_page(i, "wrapped", '<div class="u"><h1>{}</h1><p>{}')
        for i in range(35, 40)
    ]
    examples += [
        make_page(
            i, "dated", '<div class="v"><h1>{}</h1><p>{}<p class="d">{}', f"Day {i}"
        )
        for i in range(40, 45)
    ]
    assert find_misextracted_pages(spark, examples) == []


@pytest.mark.parametrize(
    ("naming", "least_exact"), list(zip(MARKUP_STYLES, (1, 1, 0.95, 0.9)))
)
def test_extraction_accuracy_across_site_layouts(spark, naming, least_exact):
    examples = [
        (site, *Site(site, naming).page(i)) for site in range(24) for i in range(25)
    ]
    pages_df = create_pages_df(
        spark,
        [
            (i, f"http://{site}.example/", markup)
            for i, (site, markup, _) in enumerate(examples)
        ],
    )
    pairs = [
        (row.text, examples[row.page_id][-1])
        for row in extract_articles(pages_df).collect()
    ]
    assert all(
        set(expected.split("\n")) <= set(actual.split("\n"))
        for actual, expected in pairs
    )
    assert sum(actual == expected for actual, expected in pairs) >= least_exact * len(
        examples
    )


def test_keeps_heading_next_to_boilerplate(spark):
    def make_page(page_id):
        lead, heading, body = (line(f"{part}{page_id}", 12) for part in "abc")
        return (
            f"<article><p>{lead}<div><h2>{heading}</h2>[edit]</div><p>{body}",
            f"{lead}\n{heading}\n{body}",
        )

    pages_df = create_pages_df(
        spark, [(i, "http://wiki.example/", make_page(i)[0]) for i in range(6)]
    )
    assert [row.text for row in sorted(extract_articles(pages_df).collect())] == [
        make_page(i)[1] for i in range(6)
    ]


def test_duplicate_pages_and_shared_paragraphs_are_not_boilerplate(spark):
    def make_page(*paragraphs):
        return f"<div><p>{'<p>'.join(paragraphs)}</div>", "\n".join(paragraphs)

    examples = [("copies", *make_page(line(0, 50)))] * 9
    examples += [
        ("shared", *make_page("Said on every page.", line(i, 50))) for i in range(9)
    ]
    pages_df = create_pages_df(
        spark,
        [
            (i, f"http://{host}.example/", markup)
            for i, (host, markup, _) in enumerate(examples)
        ],
    )
    assert [row.text for row in sorted(extract_articles(pages_df).collect())] == [
        text for *_, text in examples
    ]


def test_infers_no_template_when_element_order_varies(spark):
    parts = ['<div class="a">Left</div>', '<div class="b">Right</div>']
    rows = [
        (
            i,
            f"http://{host}.example",
            "".join(parts[:: step if i % 2 else 1]) + f"<p>{line(i, 9)}",
        )
        for i in range(8)
        for host, step in (("steady", 1), ("shuffled", -1))
    ]
    assert [
        row.host for row in infer_templates(create_pages_df(spark, rows)).collect()
    ] == ["steady.example"]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "no  tags\n at all, 1 < 2 &amp;&lt;b&gt; &#233;&#x41;&nbsp;x",
            "no tags at all, 1 < 2 &<b> éA x",
        ),
        (
            '<P title="a>b">in<B>line</b> <a href=x>link</a><br>next<li>item</LI></span></div>',
            "inline link\nnext\nitem",
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><svg/><p>kept<!-- open',
            "kept",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>Body<footer>f</footer>",
            "Title\nBody",
        ),
        (
            '<form><div class="has-sidebar"><main>Body</main><aside>a longer aside</aside></div></form>',
            "Body",
        ),
        (
            '<div><h1>Title</h1><div class="b"><p>one<p>two<p hidden>x</div></div><div>ad</div>',
            "Title\none\ntwo",
        ),
        (
            '<article>Body</article><div id="comments"><article>a much longer reply</article></div>',
            "Body",
        ),
        (
            "<div><p>some words here<table><tr><td>a cell that has more words<td>b</table></div>",
            "some words here\na cell that has more words\nb",
        ),
        (
            "<main><h1>T</h1><section><p>by far the longest part</section><section><p>end</main>",
            "T\nby far the longest part\nend",
        ),
        (
            '<div><h2>T</h2><p>lead</p><div class="b"><p>the body of the article, at some length</div></div><div>ad</div>',
            "T\nlead\nthe body of the article, at some length",
        ),
        (
            '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul><h1>T</h1><p><a href=1>all</a> <a href=2>links</a>',
            "T\nall links",
        ),
        (
            '<div id="header">Site</div><div class="x9ad4f"><header><h1>T</h1></header><p class="no-ads">Body</div>',
            "T\nBody",
        ),
        (
            "<table><tr><td><a href=1>One</a> | <a href=2>Two</a><td><h2>T</h2>line one<br>line two<td>ad</table>",
            "T\nline one\nline two",
        ),
        (
            "<article><p>Body<div><h3>2 replies</h3><ol><li><b>A</b><p>yes<li><b>B</b><p>no</ol></div>",
            "Body",
        ),
        (
            "<article><p>Lead<div><div><h2>A</h2><p>one</div><div><h2>B</h2><p>two</div></div>",
            "Lead\nA\none\nB\ntwo",
        ),
        (
            "<article><div><div><b>Q</b><p>why</div><div><b>A</b><p>because</div></div>",
            "Q\nwhy\nA\nbecause",
        ),
        ('<nav>menu</nav><div class="cookie-notice">notice</div><form>form</form>', ""),
    ],
)
def test_single_page_extraction(markup, text):
    assert extract_without_template(markup) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<h1>",
                "<nav>",
                "<td>",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_without_template("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize(
    "fragment",
    ["<div>x", "<", '<a b="', "<script ", "<!--", "</p>", "<b>x", "&#9", "9"],
)
def test_pathological_markup_takes_linear_time(fragment):
    start_time = time.process_time()
    extract_without_template("&#" + fragment * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_text = line(0, 200_000)
    rows = [
        *[(1, None, "<p>a")] * 2,
        (None, "", "b"),
        (2, "::", None),
        (3, "http://h/", ""),
        (4, "h", long_text),
    ]
    actual = extract_articles(create_pages_df(spark, rows)).collect()
    expected = [
        (page_id, url, (markup or "").removeprefix("<p>"))
        for page_id, url, markup in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert extract_articles(create_pages_df(spark, [])).collect() == []


def test_extract_main_text_job(spark, large_corpus):
    expected = []
    for page_id, url, markup in samples.read_table_rows(
        large_corpus, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(jobs.extract_main_text(spark, large_corpus).collect()) == sorted(
        expected
    )
