"""Tests for HTML main text extraction, using synthetic pages."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm.articles import ArticleExtractor
from quotemill.llm.html_extraction import extract_main_text, infer_wrappers
from quotemill.llm.markup import parse_page
from quotemill.llm.wrappers import wrapper_from_json, build_page_wrapper
from tests.llm.corpora import prose, to_row_multiset

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1>{noise}</header>
        {body}<aside>{noise}</aside><form>{noise}</form></article><section id="comments">{comments}</section></main>
        <footer>{noise}</footer>""",
    "named": """<div class="cookie-notice">{noise}</div><div class="page with-sidebar"><div id="sideBar">{noise}</div>
        <div class="post post-{number}"><h1>{title}</h1>{body}<div class="ad">{noise}</div></div>
        <div class="comments">{comments}</div></div>""",
    "opaque": """<div class="q1">{menu}</div><div class="q2"><div class="q3"><h1>{title}</h1>{body}
        <div class="q4">Thank you for reading.</div><ul>{menu}</ul></div><div class="q5">{comments}</div>
        <div class="q6"><p>{noise}</p></div></div><div class="q7">{legal}</div>""",
    "unnamed": """<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div>{legal}</div>""",
    "headline apart": """<div class="k"><div class="k1">{menu}</div><h1>{title}</h1><div class="k2">{body}</div>
        <div class="k3">{comments}</div></div><p>{noise}</p>""",
    "tables": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>{legal}</table></form>""",
    "headline in a header": """<div class="post"><div class="post-header"><h1>{title}</h1>{noise}</div>
        <div class="post-body">{body}</div></div>""",
    "headline in a box": """<div class=b><div class=t><h1>{title}</h1></div><div class=c>{body}</div></div>
        <div class=d>{comments}</div>""",
    "lesser headline apart": """<div class=a><h1>Site</h1>{menu}</div>
        <div class=b><h2 class=t>{title}</h2><div class=c>{body}</div></div><div class=d>{legal}</div>""",
    "topics as classes": """<article class="post category-social tag-cookies has-comments"><h1>{title}</h1>{body}
        </article><div class="comments">{comments}</div>""",
    "framed": """<div class="sidebar-layout"><div class="sidebar">{noise}</div>
        <div class="content"><h1>{title}</h1>{body}</div></div><footer>{legal}</footer>""",
    "all in a form": """<form><div class=a>{menu}</div><div class=b><h2 class=t>{title}</h2>{body}</div></form>""",
    "comments within": """<main><h1>{title}</h1>{body}<div class=z>{comments}</div></main><div>{noise}</div>""",
    "teasers": """<div class=x><h1>{title}</h1>{body}</div><div class=y>
        <article><h3><a href=x>{noise}</a></h3><p>{noise}</article><article><p>{noise}</article></div>""",
    "trail of links": """<div><p><a href=/>Home</a> &gt; <a href=/x>{noise}</a></p><h1>{title}</h1>{body}</div>""",
    "captioned": """<main><h1>{title}</h1>{body}<div class=u><small>Advertisement</small><p>{noise}</p></div>
        <section><h2>{number} comments</h2><p>{noise}</p></section></main>""",
    "compound names": """<article><h1>{title}</h1>{body}<ins class="adsbygoogle">{noise}</ins>
        <p class="adbox">{noise}</p><ol class=commentlist><li>{noise}</ol><p aria-hidden="true">{noise}</article>""",
    "slash in a value": """<div class=b data-url=/x/><h1>{title}</h1>{body}</div><div class=c><p>{noise}</p></div>""",
    "flat": """<div class=a>{menu}</div><h1>{title}</h1>{body}<hr><div class=c>{noise}</div>""",
}


def make_page(layout, page_id):
    rng = random.Random(page_id)
    blocks = [
        ("p", prose((page_id, i), rng.randint(15, 60)))
        for i in range(rng.randint(1, 6))
    ]
    blocks += [
        (rng.choice(["h2", "blockquote", "pre"]), prose((page_id, "x"), 5)),
        ("p", "The end."),
    ][: page_id % 3]
    comments = [
        f"<div class='r'><p>{prose((page_id, -i), 30)}</p></div>"
        for i in range(1, rng.randint(1, 12))
    ]
    template_values = {
        "number": page_id,
        "title": prose((page_id, "title"), 6),
        "body": "\n".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        "menu": "".join(
            f"<li><a href='/{word}'>{word}</a>"
            for word in prose((page_id, "menu"), 8).split()
        ),
        "comments": "".join(comments),
        "noise": prose((page_id, "noise"), 12),
        "legal": prose("legal", 300),
    }
    return LAYOUTS[layout].format(**template_values), " ".join(
        [template_values["title"], *(text for _, text in blocks)]
    )


def infer_wrapper(sources):
    wrapper, *others = (build_page_wrapper(parse_page(source)) for source in sources)
    for other in others:
        wrapper.absorb(other)
    return wrapper


def extract_pages(sources):
    extractor = ArticleExtractor(infer_wrapper(sources))
    return [extractor.read(parse_page(source)) for source in sources]


def token_stream(node):
    return (
        node.label
        if node.text
        else f"<{node.label}>{''.join(map(token_stream, node.children))}</{node.tag}>"
    )


def matches(wrapper, source):
    terms = [
        term if term[0] in "()" else re.escape(term.rstrip("="))
        for term in wrapper.expression().split()
    ]
    return re.fullmatch("".join(terms), token_stream(parse_page(source))) is not None


def test_mismatches_generalize_to_text_slots_optionals_and_repeats():
    wrapper = infer_wrapper(
        [
            "<h2>Books</h2><p>One</p><dl><dt>a<dd>b<dt>c<dd>d</dl>",
            "<h2>Books</h2><p>Two<p>Three",
        ]
    )
    assert wrapper.expression() == (
        "<page> <h2> #text= </h2> ( <p> #text </p> )+ "
        "( <dl> ( ( <dt> #text </dt> )? ( <dd> #text </dd> )? )+ </dl> )? </page>"
    )
    assert matches(wrapper, "<h2>Books</h2><p>1<p>2<p>3") and not matches(
        wrapper, "<p>1</p><h2>Books</h2>"
    )


TAG_SOUP_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<h1>",
    "<ul>",
    "<li>",
    "<article>",
    "<header>",
    "<a href=x>",
    "a",
    "b",
    "<",
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_merged_wrapper_matches_all_pages_and_extracts_same_text(sources):
    merged = wrapper_from_json(infer_wrapper(sources[1::2]).to_json())
    merged.absorb(infer_wrapper(sources[::2]))
    assert all(matches(merged, source) for source in sources)
    assert [
        ArticleExtractor(merged).read(parse_page(source)) for source in sources
    ] == extract_pages(sources)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    sources, articles = zip(
        *(make_page(layout, page_id) for page_id in range(30)), strict=True
    )
    assert extract_pages(sources) == list(articles)


@pytest.mark.parametrize(
    "layout",
    [
        "<h1>{}</h1><p>{}<p>{}<div class=code><pre>{}</pre></div><div class=grid><table><tr><td>{}<tr><td>{}</table>",
        "<h1>{}</h1><p>{}<p>{}<div class=s><div class=t><h2>{}</h2><p>{}</div><div class=t><h2>{}</h2></div></div>",
        "<h1>{}</h1><p>{}</p><div class=b><div>{}</div><div>{}</div><div>{}</div><div>{}</div></div>",
        "<h1>{}</h1><p>{}<p>{}<ul><li>{}<li>{}</ul><div class=commentary><p>{}</p></div>",
    ],
)
def test_keeps_article_content_in_nested_containers(layout):
    pages = [[prose((page_id, i), 20) for i in range(6)] for page_id in range(10)]
    sources = [
        f"<nav>Home</nav><div class=post>{layout.format(*blocks)}</div>"
        for blocks in pages
    ]
    assert extract_pages(sources) == [" ".join(blocks) for blocks in pages]


def test_wrapper_ignores_topic_and_state_css_classes():
    sources = [
        f"<div class='post tag-{prose(n, 1)} {'odd' if n % 2 else 'even'}'>{n}</div>"
        for n in range(50)
    ]
    assert (
        infer_wrapper(sources).expression() == "<page> <div.post> #text </div> </page>"
    )


@pytest.mark.parametrize(
    "layout", ["semantic", "named", "topics as classes", "captioned"]
)
@pytest.mark.parametrize("copies", [1, 5])
def test_extracts_text_from_host_with_single_article(layout, copies):
    source, article = make_page(layout, 2)
    assert extract_pages([source] * copies) == [article] * copies


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x20AC; &amp;amp;</p>", "a&b <i> é€ &amp;"),
        ("<P>un<B>bro</B>ken<BR>line\n\t end <p>next", "unbroken line end next"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c</p> --><p title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<p>see <a href=x>this</a>.<span hidden>no <span>no</span> no</span></p>",
            "see this.",
        ),
        ("<div>" * 3000 + "deep", "deep"),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav><script>unclosed", ""),
    ],
)
def test_parses_markup_like_a_browser(source, text):
    assert extract_pages([source]) == [text]


def test_infers_host_wrappers_across_partitions_and_keeps_edge_case_rows(
    spark, as_if_large
):
    pages = [
        (n, layout, *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(90 if layout == "opaque" else 15)
    ]
    rows = [
        (n, f"https://{layout.replace(' ', '')}.example/{n}", html, text)
        for n, layout, html, text in pages
    ]
    long_text = prose("long", 100_000)
    rows += [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "::", f"<p>{long_text}", long_text),
        rows[0],
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    ).repartition(7)
    pages_df = pages_df.withColumns({"host": F.lit(1), "wrapper": F.lit(2)})
    assert to_row_multiset(extract_main_text(pages_df)) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert (
        wrapper_from_json(
            dict(infer_wrappers(pages_df).collect())["opaque.example"]
        ).seen
        == 90
    )


def test_empty_input(spark):
    assert (
        extract_main_text(
            spark.createDataFrame([], "page_id long, url string, html string")
        ).count()
        == 0
    )
