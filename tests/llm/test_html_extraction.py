import html
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm import queries
from ringledger.llm.html_extraction import extract_main_text, infer_wrappers, main_text
from ringledger.llm.html_tokens import tokenise
from ringledger.llm.wrappers import Term, merge_wrapper, build_expression
from tests.llm.samples import (
    PAGES_SCHEMA,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_multiset, collect_by_key

MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{noise}</aside><footer>{noise}</footer><article>{noise}</article></article></main><footer>x</footer>"
    ),
    "classes": (
        '<div class="cookieNotice">{noise}</div><div class="page has-sidebar"><div id=sidebar><p>{noise}</div>'
        '<div class="post-body"><h1>{title}</h1><div class="ad-slot">{noise}</div>{body}</div>'
        '<div id="comments"><p>{noise} {noise} {noise} {noise}</div></div><form><p>Sign up<input></form>'
    ),
    "meaningless names": (
        "<div class=k1>{menu}</div><div class=k2>{noise}</div><div class=k3><h1>{title}</h1>"
        "<div class=k4>This site keeps a record of visits.</div>{body}<div class=k5>{menu}</div></div>"
        "<div class=k6><div class=k7><h4>reader</h4><p>{noise}</div><div class=k7><h4>other</h4><p>{noise}</div></div>"
    ),
    "table": (
        "<form><table><tr><td colspan=2>The same motto on every page<tr><td>{menu}<td><h1>{title}</h1>{body}"
        "<tr><td>{noise}</table></form>"
    ),
    "headline apart": "<div>{menu}</div><h1>{title}</h1><div class=k1>{body}</div><div class=k2>{noise}</div>",
}


def _generate_line(seed: int, num_words: int) -> str:
    return " ".join(generate_text(seed, num_words).split())


def _make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Some articles are much shorter than the boilerplate."""
    lines = [
        _generate_line(seed * 10 + n, 3 if seed == 0 else 40)
        for n in range(1 + seed % 5)
    ]
    title = _generate_line(seed + 500, 4)
    body = "".join(f"<p>{line}</p>" for line in lines)
    page = LAYOUTS[layout].format(
        menu=MENU_HTML, title=title, body=body, noise=_generate_line(seed + 900, 25)
    )
    return page, "\n".join([title, *lines])


def _induce_wrapper(*pages: str) -> Term:
    def merge_page(wrapper, page):
        merge_wrapper(wrapper, page)
        return wrapper

    return Term.from_json(
        reduce(
            merge_page, (build_expression(tokenise(page)) for page in pages)
        ).to_json()
    )


def test_mismatches_generalise_to_text_slots_optionals_and_repeats():
    wrapper = _induce_wrapper(
        "<h1>Books</h1><p>Ann</p><dl><dt>one<dd>1</dl>",
        "<h1>Books</h1><figure>new</figure><p>Bob</p><dl><dt>two<dd>2<dt>three<dd>3<dd>4</dl>",
    )
    assert (
        str(wrapper)
        == '<h1>"..."</h1>(<figure>"..."</figure>)?<p>TEXT</p><dl>(<dt>TEXT</dt>(<dd>TEXT</dd>)+)+</dl>'
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_training_and_unseen_pages(layout):
    pages = [_make_page(layout, seed) for seed in range(10)]
    wrapper = _induce_wrapper(*(page for page, _ in pages[:6]))
    assert [main_text(page, wrapper) for page, _ in pages] == [
        article for _, article in pages
    ]


def test_unmarked_boilerplate_is_kept_without_wrapper():
    page, _ = _make_page("meaningless names", 3)
    assert "keeps a record" in main_text(page, None)


def test_article_of_duplicated_page_is_not_treated_as_boilerplate():
    duplicate_page = "<article><h1>Title</h1><p>The longest block of this page.</p><blockquote>Quoted</blockquote></article>"
    distinct_pages = [
        f"<article><h1>{_generate_line(n, 3)}</h1><p>{_generate_line(n, 30)}</p></article>"
        for n in range(4)
    ]
    for extra_pages in ([], distinct_pages):
        assert (
            main_text(
                duplicate_page, _induce_wrapper(*[duplicate_page] * 9, *extra_pages)
            )
            == "Title\nThe longest block of this page.\nQuoted"
        )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("  just \n text ", "just text"),
        (
            "<p>a &amp;lt; b&nbsp;&#x1F4DE; &copy<p>1 < 2 & <b>bo</b>ld<br>next",
            "a &lt; b 📞 ©\n1 < 2 & bold\nnext",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>no --><P title="a>b">yes',
            "yes",
        ),
        (
            "<p>see <a href=/x>this</a> <button>Like</button><span hidden>no <span>no</span></span>page",
            "see this page",
        ),
        ("<nav>menu</nav><article></article><div>stray</div>", ""),
        (
            "<article><table><tr><th>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></div></article>",
            "a\nb\nc\nd\ne",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + "; <script>never closed", "\ufffd"),
    ],
    ids=lambda value: repr(value)[:16],
)
def test_decodes_entities_and_repairs_malformed_html(page, text):
    assert main_text(page, None) == main_text(page, _induce_wrapper(page, page)) == text


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        "<p> </p> <ul> </ul> <li> <h2> </h2> <blockquote> </blockquote> <div> </div> <br> <b> word".split()
    )
).map(
    lambda parts: "".join(
        f" w{n} " if part == "word" else part for n, part in enumerate(parts)
    )
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TAG_SOUP_STRATEGY, TAG_SOUP_STRATEGY)
def test_alignment_preserves_article_words_and_order(first, second):
    pages = [f"<article>{soup}</article>" for soup in (first, second)]
    for page in pages:
        assert main_text(page, _induce_wrapper(*pages)).split() == re.findall(
            r"w\d+", page
        )


@pytest.mark.usefixtures("as_if_large")
def test_handles_multiple_hosts_and_edge_case_rows(spark):
    cases = [
        (f"http://{layout}.test/{seed}", *_make_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(8)
    ]
    lines = [f"line {n}" for n in range(20_000)]
    cases += [(None, None, ""), ("", "", ""), *[("no host", "<p>📞", "📞")] * 2]
    cases += [("a://long", "<p>".join(lines), "\n".join(lines))]
    pages_df = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [(None, url, page) for url, page, _ in cases])
    )

    assert collect_multiset(extract_main_text(pages_df)) == Counter(
        (None, url, text, len(text)) for url, _, text in cases
    )
    assert collect_multiset(
        infer_wrappers(pages_df.repartition(5))
    ) == collect_multiset(infer_wrappers(pages_df.coalesce(1)))
    assert extract_main_text(make_df(spark, PAGES_SCHEMA)).collect() == []


def test_no_text_is_lost_when_wrapper_reaches_max_terms(spark):
    cases = [_make_page("semantic", seed) for seed in range(6)]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, "http://a.test/", page) for n, (page, _) in enumerate(cases)],
    )
    texts_df = extract_main_text(pages_df, infer_wrappers(pages_df, max_terms=5))
    assert collect_by_key(texts_df, "page_id", "text") == {
        n: text for n, (_, text) in enumerate(cases)
    }


def _make_single_host_df(spark, pages):
    return make_df(
        spark,
        PAGES_SCHEMA,
        [(n, "http://a.test/", page) for n, page in enumerate(pages)],
    )


def _texts(pages_df, wrappers_df=None) -> list[str]:
    return [
        text
        for _, text in sorted(
            collect_by_key(
                extract_main_text(pages_df, wrappers_df), "page_id", "text"
            ).items()
        )
    ]


def _make_irregular_page(seed: int, num_divs: int) -> tuple[str, str]:
    """Return a page with unmarked boilerplate and a unique footer structure, and its expected article text."""
    page, article = _make_page("meaningless names", seed)
    return (
        page
        + "<footer>"
        + "".join(
            f"<div class=s{seed}x{n // 99}x{n % 99}>x</div>" for n in range(num_divs)
        ),
        article,
    )


def test_keeps_text_that_differs_from_template_constant():
    wrapper = _induce_wrapper(
        *(_make_page("meaningless names", seed)[0] for seed in range(6))
    )
    page, article = _make_page("meaningless names", 7)
    page = page.replace("This site keeps a record of visits.", "A subheading")
    assert main_text(page, wrapper) == article.replace("\n", "\nA subheading\n", 1)


def test_infers_template_from_pages_exceeding_max_terms(spark):
    pages, articles = zip(*(_make_irregular_page(seed, 1100) for seed in range(8)))
    wrappers_df = infer_wrappers(_make_single_host_df(spark, pages[:6]))
    assert _texts(_make_single_host_df(spark, pages), wrappers_df) == list(articles)


@pytest.mark.usefixtures("as_if_large")
def test_pages_are_counted_once_per_wrapper_when_host_exceeds_max_terms(spark):
    pages, articles = zip(
        *(_make_irregular_page(seed, 5) for seed in range(20)), (None, "")
    )
    pages_df = _make_single_host_df(spark, pages * 2)
    wrappers_df = infer_wrappers(pages_df.repartition(5), max_terms=50)

    assert _texts(pages_df, wrappers_df) == list(articles * 2)
    terms = (
        term
        for row in wrappers_df.collect()
        for term in Term.from_json(row.wrapper).walk()
    )
    assert {term.pages for term in terms if term.label.name == "k4"} == {40}
    assert collect_multiset(wrappers_df) == collect_multiset(
        infer_wrappers(pages_df.coalesce(1), max_terms=50)
    )


def test_infers_templates_missing_from_general_wrapper(spark):
    cases = [
        (f"http://{layout}.test/", *_make_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(6)
    ]
    for host in range(12):
        cases += [
            (f"http://{host}.test/", *_make_irregular_page(seed, 1))
            for seed in range(4)
        ]
        cases += [(f"http://{host}.test/", f"<p class=odd{host}>alone", "alone")]
    cases += [("http://small.test/", "<p>fits", "fits")]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    )
    assert _texts(pages_df, infer_wrappers(pages_df, max_terms=5)) == [
        text for *_, text in cases
    ]


def test_extracts_exact_article_text_from_sample_data(spark, data_dir):
    def parse_article(page):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_by_key(
        queries.read_table(spark, data_dir, "pages"), "page_id", "html"
    )
    texts = collect_by_key(queries.page_texts(spark, data_dir), "page_id", "text")
    assert texts == {n: parse_article(page) for n, page in pages.items()}
