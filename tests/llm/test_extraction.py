"""Test wrapper induction and article extraction. All sites, notices and comments are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs, wrappers
from riskloom.llm.article import extract_main_text
from riskloom.llm.extraction import extract_articles, learn_wrappers
from riskloom.llm.markup import parse_page
from tests.llm.texts import to_sorted_tuples, make_random_words, table

SCHEMA = "page_id bigint, url string, html string"

# Layouts range from semantic HTML to opaque markup. ``other`` and ``more`` vary per page.
LAYOUTS = {
    "semantic": """<header><h1>The Daily Moth</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{lead}<div class="ad-slot">{other}</div>{body}
        <footer>{more}</footer></article><section id="comments">{comments}</section></main>
        <aside><p>{other}</p></aside><form><label>Mail</label><button>Send</button></form>""",
    "named": """<div class="cookieBanner"><p>We bake cookies.</p></div><div id="menu">{menu}</div>
        <div class="page sidebar-left"><div class="story"><h1>{title}</h1>{lead}{body}</div>
        <div class="sidebar"><p>{other}</p></div></div>
        <div class="comment-list">{comments}</div>""",
    "opaque": """<div class="x1">{menu}</div><div class="x2"><p>We bake cookies.</p></div>
        <div class="x3"><h1>{title}</h1><div class="x4">{lead}<div class="x5">Join our club.</div>
        {body}</div><div class="x6"><h3>Your views</h3>{comments}</div></div>
        <div class="x7"><p>{other}</p></div><div class="x8">{more}</div>""",
    "nameless": """<div>{menu}</div><div>{other}</div><div><h1>{title}</h1>{lead}{body}</div>
        <div><h3>Your views</h3>{comments}</div><div><p>{more}</p></div>""",
    "tabular": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{lead}{body}<td>{other}
        <tr><td>All wrongs reversed.</table></form>""",
    "chatty": """<div class="y1"><h1>{title}</h1>{lead}{body}</div><div>{remarks}</div>""",
    "crowded": """{menu}<div class="z1"><p>{other} {more} {other} {more}</p></div>
        <h1>{title}</h1>{lead}{body}{remarks}""",
    "split": """<div class="w1"><h1>{title}</h1>{lead}<div class="w2">{body}</div></div>
        <div class="w3"><p>{other}</p></div>""",
    "flat": """{menu}<h1>{title}</h1>{lead}{body}<h3>Your views</h3>{comments}<div>{more}</div>""",
}


def make_page_and_article(rng: random.Random, layout: str) -> tuple[str, str]:
    def make_sentence(n_words: int) -> str:
        return " ".join(make_random_words(rng, n_words))

    block_templates = ["<p>{}</p>"] * 5 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    title, lead, *body = [
        make_sentence(rng.randint(5, 40)) for _ in range(rng.randint(3, 12))
    ]
    comment_template = '<div class="c9"><h4>{}</h4><p>{}</p></div>'
    page = LAYOUTS[layout].format(
        title=title,
        lead=f"<p>{lead}</p>",
        body="\n".join(rng.choice(block_templates).format(text) for text in body),
        menu="<ul>"
        + "".join(f'<li><a href="/{w}">{w}</a>' for w in make_random_words(rng, 5))
        + "</ul>",
        comments="".join(
            comment_template.format(author, make_sentence(70))
            for author in make_random_words(rng, rng.randrange(6))
        ),
        remarks="".join(
            f"<div class=r>{make_sentence(90)}</div>" for _ in range(rng.randrange(8))
        ),
        other=make_sentence(12),
        more=make_sentence(8),
    )
    return f"<html><head><title>{title}</title></head><body>{page}", "\n".join(
        [title, lead, *body]
    )


def expression(page: str) -> wrappers.Term:
    return wrappers.expression_of(parse_page(page))


@pytest.mark.parametrize(
    "pages, inferred",
    [
        (["<h1>a</h1><p>same", "<h1>b</h1><p>same"], "<h1>#slot</> <p>#fixed</>"),
        (["<h1>a<p>b", "<h1>a<h2>c<p>d"], "<h1>#fixed</> <h2>#fixed</>? <p>#slot</>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul><li>#slot</>+</>"),
        (["<p class=c id=n1>a<p class=c id=n2>b"], "<p.c.n>#slot</>+"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dd>e<dt>f<dd>g"], "(<dt>#slot</> <dd>#slot</>+)+"),
        (["<h1>a</h1>", "<h1>b</h1><p>c<p>d"], "<h1>#slot</> <p>#slot</>*"),
    ],
)
def test_generalises_mismatches_to_slots_optionals_and_repeats(pages, inferred):
    for ordered_pages in (pages, pages[::-1]):
        wrapper = reduce(wrappers.generalise, map(expression, ordered_pages))
        assert (
            str(wrappers.from_bytes(wrappers.to_bytes(wrapper)))
            == f"<body>{inferred}</>"
        )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n c<b>d</b> <a href=x>e</a><br>f",
            "a &lt; b é cd e\nf",
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>no --><P title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<p>a <button><div>Buy</div></button>b</b></div><p hidden>no<p>c<!--",
            "a b\nc",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("plain text", "plain text"),
        (f"&#{'9' * 5_000}; &#{'0' * 5_000}65;", "\N{REPLACEMENT CHARACTER} A"),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<article><p>a<table><tr><td>b<td>c<tr><td>d<td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
    ],
    ids=range(8),
)
def test_extracts_text_without_wrapper(page, text):
    assert extract_main_text(expression(page)) == text


# Placeholders: ``K9`` expands to nine article words to keep, ``D9`` to nine words to drop.
OUTLINES = {
    "links amid prose": """<h1>K5</h1><ul><li><a href=x>D1</a><li><a href=y>D1</a></ul><p>K40
        <h2><a href=#a>K3</a></h2><ol><li><a href=x>K4</a></ol><div><a href=z>D3</a></div><p>K40""",
    "inline advert": """<h1>K5</h1><p>K40</p><ins class=adsbygoogle>D9</ins>
        <span class=ad><span>D2</span>D9</span><p><span class=hidden-xs>K40</span>""",
    "hidden spans": '<h1>K5<p>K40<span hidden>D4<p>K40<span style="display:none">D3</span>',
    "custom tags": "<cookie-banner>D20</cookie-banner><h1>K5<p>K40<p>K9</p><site-footer>D8",
    "table head": "<main><h1>K5<p>K40<table><tr class=header><th>K1<th>K1<tr><td>K2<td>K2</table>",
    "section heads": """<article><header><h1>K5</header><section><header><h2>K3</header><p>K40
        </section><section><header><h2>K3</header><p>K40</section></article>""",
    "heading ids": "<h1>K5<p>K40<h2 id=related-work>K2<p>K30<h2 id=discussion>K1<p>K30",
    "short article": "<div class=x><p>D60<p>D50</div><article><h1>K2<p>K3</article><div>D30</div>",
    "article in parts": """<article><h1>K5</h1><div class=a><p>K12</div><div class=b><p>K90<p>K90
        </div><div class=c><p>K12</div></article>""",
    "comments inside": """<article class=comments-open><h1>K5<p>K40<p>K9<section><h3>Views</h3>
        <article><b>D1</b><p>D50</article><article><b>D1</b><p>D50</article></section></article>""",
    "controls": "<h1>K5<p>K40<fieldset><legend>D2</fieldset><div role=search>D3</div><p>K40",
}


@pytest.mark.parametrize("n_pages", [1, 6])
@pytest.mark.parametrize("outline", OUTLINES)
def test_extracts_full_article_without_boilerplate(outline, n_pages):
    rng = random.Random(1)

    def render_outline() -> tuple[str, str]:
        article_blocks = []

        def expand_placeholder(match: re.Match) -> str:
            text = " ".join(make_random_words(rng, int(match[2])))
            article_blocks.extend([text] if match[1] == "K" else [])
            return text

        return re.sub(
            r"\b([KD])(\d+)\b", expand_placeholder, OUTLINES[outline]
        ), "\n".join(article_blocks)

    articles = dict(render_outline() for _ in range(n_pages))
    wrapper_bytes = wrappers.to_bytes(
        reduce(wrappers.generalise, map(expression, articles))
    )
    for page, article in zip(map(expression, articles), articles.values()):
        wrappers.match(page, wrappers.from_bytes(wrapper_bytes))
        assert extract_main_text(page) == article


@pytest.mark.parametrize("depth", [59, 70, 5_000])
@pytest.mark.parametrize("inside", [0, 200])
def test_separates_article_from_boilerplate_in_deeply_nested_html(depth, inside):
    unclosed = "<div>" * inside
    comments = "<div class=comment>no" * (1 + inside)
    page = f"""<form class="page sidebar-left"><nav>{unclosed}no</nav><article><header><h1>a</h1>
        </header><p>first part<div class=advert>no</div><aside>{unclosed}no</aside><p>second part
        <div class=sidebar>no</div></article><footer>{unclosed}no</footer>{comments}"""
    assert (
        extract_main_text(expression("<div>" * depth + page))
        == "a\nfirst part\nsecond part"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_learns_layout_nested_in_unclosed_divs(layout):
    rng = random.Random(1)
    articles = dict(make_page_and_article(rng, layout) for _ in range(30))
    pages = ["<div>" * 150 + page for page in articles]
    wrapper_bytes = wrappers.to_bytes(
        reduce(wrappers.generalise, map(expression, pages))
    )
    for page, article in zip(map(expression, pages), articles.values()):
        wrappers.match(page, wrappers.from_bytes(wrapper_bytes))
        assert extract_main_text(page) == article


HTML_FRAGMENTS = '<p> </p> <div> </div> <h1> <li> <td> <nav> <svg> <br> <!-- --> < > " = a b &amp;'.split()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_matching_arbitrary_markup_preserves_all_blocks(pages):
    merged_wrapper = reduce(wrappers.generalise, map(expression, pages))
    wrapper = wrappers.from_bytes(wrappers.to_bytes(merged_wrapper))
    for page in map(expression, pages):
        wrappers.match(page, wrapper)
        positions = sorted(block.place for term in page.walk() for block in term.texts)
        assert positions == list(range(len(positions)))
        assert len(extract_main_text(page).splitlines()) <= len(positions)


@pytest.fixture(scope="module")
def sites(spark):
    rng, rows, articles = random.Random(1), [], []
    for host in [*LAYOUTS, *["mixed"] * len(LAYOUTS)] * 30:
        layout = rng.choice(list(LAYOUTS)) if host == "mixed" else host
        page, article = make_page_and_article(rng, layout)
        rows.append((len(rows), f"https://{host}.invalid/{len(rows)}", page))
        articles.append(article)
    pages_df = table(spark, rows, SCHEMA)
    return pages_df, list(
        zip(sorted(extract_articles(pages_df).collect()), articles, strict=True)
    )


@pytest.mark.parametrize("host", [*LAYOUTS, "mixed"])
def test_extracts_exact_article_text(sites, host):
    for row, article in sites[1]:
        assert f"/{host}." not in row.url or (row.text, row.n_chars) == (
            article,
            len(article),
        )


def test_wrappers_count_every_page_regardless_of_partitioning(sites):
    pages_df, _ = sites
    wrapper_rows = sorted(learn_wrappers(pages_df).collect())
    assert wrapper_rows == sorted(learn_wrappers(pages_df.repartition(7)).collect())
    assert (
        sum(wrappers.from_bytes(row.wrapper).pages for row in wrapper_rows)
        == pages_df.count()
    )


def test_learns_all_layouts_of_multi_layout_host(spark):
    rng, articles = random.Random(3), {}
    for layout in range(6):
        menu = "".join(
            f'<li class="m{layout}x{n}"><a href=/>go</a>' for n in range(125)
        )
        for _ in range(2 + layout):
            title, lead, end = (" ".join(make_random_words(rng, 30)) for _ in range(3))
            page = f"""<div class="l{layout}"><ul>{menu}</ul><div class="x4"><h1>{title}</h1>
                <p>{lead}</p><div class="x5">Join our club.</div><p>{end}</p></div></div>"""
            articles[page] = f"{title}\n{lead}\n{end}"
    rows = [(n, f"https://many.invalid/{n}", page) for n, page in enumerate(articles)]
    pages_df = table(spark, rows, SCHEMA)
    wrappers_df = learn_wrappers(pages_df)
    extracted_texts = [
        row.text for row in sorted(extract_articles(pages_df, wrappers_df).collect())
    ]
    assert (
        sum(
            text != article
            for text, article in zip(extracted_texts, articles.values(), strict=True)
        )
        == 0
    )

    reference_wrapper = reduce(wrappers.generalise, map(expression, articles))
    assert (
        len(wrappers.from_bytes(wrappers_df.first().wrapper).walk())
        == len(reference_wrapper.walk())
        > 1_500
    )
    for page, text in zip(map(expression, articles), extracted_texts):
        wrappers.match(page, reference_wrapper)
        assert extract_main_text(page) == text


def test_wrapper_keeps_shared_ids_and_drops_page_specific_ids(spark):
    page = "<h1>title {0}</h1><p id=own{0}>text {0}</p><p id=pair{1}>Join our club.</p>"
    rows = [
        (n, f"https://ids.invalid/{n}", page.format(n, n % 600)) for n in range(1_200)
    ]
    wrapper = wrappers.from_bytes(
        learn_wrappers(table(spark, rows, SCHEMA)).first().wrapper
    )
    assert {term.key for term in wrapper.body} == {
        "h1",
        *(f"p.pair{n}" for n in range(600)),
    }


def test_sample_pages_match_reference(spark, medium):
    def extract_reference_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<br?>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = spark.read.parquet(f"{medium}/pages.parquet").collect()
    results = (
        jobs.extract_pages(spark, medium).select("page_id", "url", "text").collect()
    )
    assert sorted(results) == sorted(
        (page.page_id, page.url, extract_reference_article(page.html)) for page in pages
    )


def test_edge_case_rows_and_page_exceeding_wrapper_size_limit(spark, cramped):
    words = make_random_words(random.Random(2), 20_000)
    oversized_page = "".join(
        f'<p class="p{n}">{word}</p>' for n, word in enumerate(words)
    )
    cases = [
        (None, None, "<p>lone", "lone"),
        (1, "http://a/", None, ""),
        (1, "http://a/", "", ""),
    ]
    cases += [
        (2, "http://copies/", "<nav>x</nav><h1>same</h1><p>again", "same\nagain")
    ] * 3
    cases += [(3, "http://huge/", oversized_page, "\n".join(words))]
    results = extract_articles(
        table(spark, [case[:3] for case in cases], SCHEMA)
    ).collect()
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert to_sorted_tuples(results) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert extract_articles(table(spark, [], SCHEMA)).collect() == []
