import html
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curvefold.llm import jobs
from curvefold.llm.main_text import LineBlockExtractor, extract_main_text
from tests.llm.support import by_id, table

# All pages in this module are synthetic.
FIRST_PARAGRAPH = (
    "The river rose slowly during the night, and by morning it had reached the bridge. "
    * 3
)
SECOND_PARAGRAPH = (
    "When the water fell again, it left a thin layer of mud on the lower fields. " * 3
)
ARTICLE_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
)
ARTICLE_TEXT = (
    f"{FIRST_PARAGRAPH.strip()}\n\nYes.\n\n{SECOND_PARAGRAPH.strip()}\n\nEnd."
)
BOILERPLATE_TEXT = (
    "This is said beside the story, at such length that density alone would keep it. "
    * 5
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(30)
)
TEASER_TEXT = "A short summary of another story, which is told on a page of its own."
TEASER_CARDS_HTML = f"<article><h2>Other news</h2><p>{TEASER_TEXT}</p></article>" * 4

extract = LineBlockExtractor().extract


def test_block_distribution_and_dense_ranges():
    lengths = [9, 0, 0, 0, 4, 200, 0, 90, 3, 0, 0, 0, 20, 0, 0, 0, 260]
    assert LineBlockExtractor().distribution(lengths)[:9] == [
        9,
        9,
        9,
        0,
        4,
        204,
        204,
        290,
        93,
    ]
    assert list(LineBlockExtractor().dense_ranges(lengths)) == [
        slice(4, 11),
        slice(16, 17),
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>Log in</div><div>{ARTICLE_HTML}</div><div>(c) Us</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather: fine</table><center>Imprint</center>",
        f"<div><div>Sale today</div></div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><p>Imprint",
    ],
)
def test_extracts_main_text_by_density_without_semantic_tags(page):
    assert extract(page) == ARTICLE_TEXT


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "cards",
    [TEASER_CARDS_HTML, TEASER_CARDS_HTML.replace("h2", "h1")],
    ids=["h2", "h1"],
)
def test_excludes_teaser_cards_from_main_text(wrapper, cards):
    assert (
        extract(f"{cards}<{wrapper}>{ARTICLE_HTML}</{wrapper}>{cards}") == ARTICLE_TEXT
    )
    interleaved = ARTICLE_HTML.replace("<p>End.", f"{cards}<p>End.")
    assert (
        extract(f"<{wrapper}><h1>T</h1>{interleaved}{cards}</{wrapper}>")
        == f"T\n\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    "marked",
    [
        f"<article><h1>Other news</h1><p>{TEASER_TEXT}</p></article>",
        f"<article><h1>Other news</h1><p>{BOILERPLATE_TEXT}</p></article>",
        f"<main><h1>Other news</h1><p>{BOILERPLATE_TEXT}</p></main>",
        f"<article><h1>Other news</h1>{f'<p>{TEASER_TEXT}</p>' * 20}</article>",
        f"<article><p>{BOILERPLATE_TEXT * 4}</p></article>",
    ],
    ids=range(5),
)
def test_keeps_main_text_next_to_unrelated_semantic_element(marked):
    assert ARTICLE_TEXT in extract(f"<div>{ARTICLE_HTML}</div>{marked}")
    assert ARTICLE_TEXT in extract(f"{marked}<div>{ARTICLE_HTML}</div>")


def test_keeps_longer_or_titled_main_text_next_to_denser_article():
    card = f"<article><h1>Other news</h1><p>{BOILERPLATE_TEXT * 2}</p></article>"
    assert extract(f"<div>{ARTICLE_HTML}</div>" * 3 + card).count(ARTICLE_TEXT) == 3
    assert extract(f"{card}<div><h1>T</h1>{ARTICLE_HTML}</div>").endswith(
        f"T\n\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_drops_low_density_blocks_inside_any_wrapper(wrapper):
    labels = "<div><div>Weather: fine</div><p>Print this page</p></div>"
    related = f"<section><h2>More stories</h2>{TEASER_CARDS_HTML}</section>"
    assert (
        extract(
            f"<{wrapper}>{labels}<div>{ARTICLE_HTML}</div>{labels}{related}</{wrapper}>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("wrapper", ["article", "main"])
def test_semantic_wrapper_keeps_short_blocks_across_density_gaps(wrapper):
    parts = [
        "<h2>T</h2>",
        "<p>Lead.",
        ARTICLE_HTML,
        "<p>Later",
        ARTICLE_HTML,
        "<p>So.",
        "<ul><li>Mud</ul>",
    ]
    nested_divs = "".join(f"<div><div>{part}</div></div>" for part in parts)
    expected = f"T\n\nLead.\n\n{ARTICLE_TEXT}\n\nLater\n\n{ARTICLE_TEXT}\n\nSo.\n\nMud"
    assert extract(f"<{wrapper}>{nested_divs}</{wrapper}>") == expected


def test_keeps_article_made_of_short_entries():
    entries = f"<article><p>Early.</p></article><article>{ARTICLE_HTML}</article>"
    assert extract(f"<article>{entries}</article>") == f"Early.\n\n{ARTICLE_TEXT}"
    sparse_html = f"<div><div><p>{TEASER_TEXT}</p></div></div>" * 8
    assert (
        extract(f"<article>{sparse_html}</article><div>{BOILERPLATE_TEXT}</div>").count(
            TEASER_TEXT
        )
        == 8
    )


def test_drops_text_next_to_titled_article_only_if_article_outweighs_it():
    sibling = f"<div>{BOILERPLATE_TEXT}</div>"
    assert (
        extract(f"<article><h1>T</h1>{ARTICLE_HTML}</article>{sibling}")
        == f"T\n\n{ARTICLE_TEXT}"
    )
    assert (
        extract(f"<article><h1>T</h1><p>Oh.</article>{sibling}")
        == f"T\n\nOh.\n\n{BOILERPLATE_TEXT[:-1]}"
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{name}><p>{BOILERPLATE_TEXT}</p></{name}>"
            for name in ("nav", "header", "footer", "aside")
        ),
        f"<form><label>{BOILERPLATE_TEXT}</label><input><button>Send</button></form>",
        f"<div class='cookie-notice'><div>{BOILERPLATE_TEXT}</div>{BOILERPLATE_TEXT}</div>",
        f"<section id=comments><article><p>{BOILERPLATE_TEXT * 4}</p></article></section>",
        f'<DIV CLASS="leftSidebar">{BOILERPLATE_TEXT}</DIV><p class="ad">{BOILERPLATE_TEXT}</p>',
        f'<div role="complementary">{BOILERPLATE_TEXT}</div><div style="display: none">{BOILERPLATE_TEXT}</div>',
        f'<script>write("</p><p>{BOILERPLATE_TEXT}")</script><style>p {{}}</style><!-- <p>{BOILERPLATE_TEXT} -->',
        f"<ul>{NAV_LINKS_HTML}</ul>",
        f"<ol class=commentlist><li>{BOILERPLATE_TEXT}</ol><div itemprop=comment><p>{BOILERPLATE_TEXT}</div>",
        f"<div aria-label=Advertisement>{BOILERPLATE_TEXT}</div><p aria-hidden=true>{BOILERPLATE_TEXT}</p>",
        f"<font><div class=sidebar>{BOILERPLATE_TEXT}</font><p>{BOILERPLATE_TEXT}</div>",
        f"<div class=sidebar><b><div>{BOILERPLATE_TEXT}</b></div>{BOILERPLATE_TEXT}</div>",
        f"<span class=promo><div>{BOILERPLATE_TEXT}</span>",
    ],
)
def test_removes_boilerplate_around_and_inside_main_text(wrapper, furniture):
    interleaved = ARTICLE_HTML.replace("<p>Yes.", f"{furniture}<p>Yes.")
    assert (
        extract(f"{furniture}<{wrapper}>{ARTICLE_HTML}</{wrapper}>{furniture}")
        == ARTICLE_TEXT
    )
    assert extract(f"<{wrapper}>{interleaved}{furniture}</{wrapper}>") == ARTICLE_TEXT


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "comments",
    [
        f"<div><h3>Comments</h3><div><p>{BOILERPLATE_TEXT}</p></div>{BOILERPLATE_TEXT}</div>",
        f"<section><h2>Kommentare (2)</h2><ol><li>{BOILERPLATE_TEXT}<li>{BOILERPLATE_TEXT}</ol></section>",
        f"<h3>12 Responses</h3><p>{BOILERPLATE_TEXT}</p><div><h4>A reader</h4>{BOILERPLATE_TEXT}</div>",
        f"<h4>Leave a <b>reply</b>:</h4>{BOILERPLATE_TEXT}",
    ],
    ids=range(4),
)
def test_detects_comment_sections_by_heading_alone(wrapper, comments):
    assert (
        extract(f"<{wrapper}>{ARTICLE_HTML}{comments}</{wrapper}><p>Imprint")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<head><script src='a.js'/></head><article>{ARTICLE_HTML}</article>",
        f"<iframe src=a /> <svg><title/></svg><div>{ARTICLE_HTML}</div>",
        f"<script type='module'/>run({BOILERPLATE_TEXT})</script><div>{ARTICLE_HTML}</div>",
        f"<a name=top><div>{ARTICLE_HTML}</div>",
        f"<div><a id='story'>{ARTICLE_HTML}</a></div><a id=more href=/more><p>{BOILERPLATE_TEXT}</p></a>",
        f"<nav>{NAV_LINKS_HTML}</nav><nav><p>Home<main>{ARTICLE_HTML}</main><footer>Us</footer>",
        f"<span><article>{ARTICLE_HTML.replace('<p>Yes.', '</span><p>Yes.')}</article>",
        f"<article><b>{ARTICLE_HTML.replace('slowly', 'slowly</b>', 1)}</article>",
    ],
    ids=range(8),
)
def test_extracts_full_main_text_from_malformed_html(page):
    assert extract(page) == ARTICLE_TEXT


def test_extracts_main_text_from_header_only_if_unclosed():
    assert (
        extract(f"<header>Us<article><h1>Title</h1>{ARTICLE_HTML}</article>")
        == f"Title\n\n{ARTICLE_TEXT}"
    )
    assert (
        extract(
            f"<header><h1>Us</h1>{BOILERPLATE_TEXT * 9}</header><div>{ARTICLE_HTML}</div>"
        )
        == ARTICLE_TEXT
    )


def test_treats_article_nested_in_main_text_as_comment():
    reply = f"<section><article><p>{BOILERPLATE_TEXT}</p></article></section>"
    assert extract(f"<article>{ARTICLE_HTML}{reply * 2}</article>") == ARTICLE_TEXT
    two_articles = f"<article>{ARTICLE_HTML}</article>" * 2
    assert (
        extract(two_articles)
        == extract(f"<article>{two_articles}")
        == f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"
    )


def test_keeps_main_text_that_follows_a_comments_heading():
    page = f"<article>{ARTICLE_HTML}<h2>Comments</h2>{ARTICLE_HTML}</article>"
    assert extract(page) == f"{ARTICLE_TEXT}\n\nComments\n\n{ARTICLE_TEXT}"
    assert extract(
        f"<div><h1>T</h1><p>By me</p><h4>3 comments</h4>{ARTICLE_HTML}</div>"
    ).endswith(ARTICLE_TEXT)


@pytest.mark.parametrize(
    "names",
    [
        "has-sidebar",
        "hasAds",
        "text no_ads",
        "ads-enabled",
        "post tag-social category-search",
    ],
)
def test_modifier_classes_do_not_mark_content_as_boilerplate(names):
    assert (
        extract(
            f'<div class="{names}">{ARTICLE_HTML}</div><aside>{BOILERPLATE_TEXT * 9}</aside>'
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x41;\n\t<b>c</b>d 1 < 2", "a &lt; b A cd 1 < 2"),
        (
            "<p>one<br>two<br/> <br>three<p><b>four<br><p>five",
            "one two\n\nthree\n\nfour\n\nfive",
        ),
        (
            '<p title="a > b">Hi <i aria-hidden=true>x</i>there<p><b class=share>Share',
            "Hi there",
        ),
        ("<div>A longer slogan</div><article><h1>Hi</h1><p>Oh.</article>", "Hi\n\nOh."),
        (
            "<article><header><h1>Title</h1>By me</header><p>Body</p></article>",
            "Title\n\nBody",
        ),
        (
            "<article><p>See<p><a href=x>this link</a><p>too</article>",
            "See\n\nthis link\n\ntoo",
        ),
        ("<article><ul><li class=ad>Buy<li>Kept</ul></article>", "Kept"),
        (
            f"<form><div class='has-sidebar'><h1>Title</h1>{ARTICLE_HTML}</div></form>",
            f"Title\n\n{ARTICLE_TEXT}",
        ),
        (
            "<title>T</title><div class=ad>Buy</div><article></article><footer>Us</footer>",
            "",
        ),
        ("<p>cut short <a href='x", "cut short"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("no markup", "no markup"),
        (
            f"<div><h2>T</h2><div>{ARTICLE_HTML}</div><p>So.</div>",
            f"T\n\n{ARTICLE_TEXT}\n\nSo.",
        ),
        (
            f"{ARTICLE_HTML}<div class=ad><div>Ad</div><div>Buy</div></div><p>So.",
            f"{ARTICLE_TEXT}\n\nSo.",
        ),
        (
            f"<div>Slogan</div><h1>Title</h1><article>{ARTICLE_HTML}</article>",
            f"Title\n\n{ARTICLE_TEXT}",
        ),
        (
            "<main><h2 id=related>Work</h2><pre>x <i class=comment># y</i></pre>",
            "Work\n\nx # y",
        ),
    ],
    ids=range(16),
)
def test_extraction_edge_cases(page, expected):
    assert extract(page) == expected


def reference_line_block_text(page: str) -> str:
    """Apply the basic line-block algorithm: treat tags as blank lines and keep dense runs."""
    lines = [
        "" if part.startswith("<") else part
        for part in re.findall("<[^>]*>|[^<]+", page)
    ]
    block_sizes = [
        sum(map(len, lines[max(0, i - 2) : i + 1])) for i in range(len(lines))
    ]
    threshold, content_lines, run = min(250, 0.6 * max(block_sizes)), [], []
    for line, size in [*zip(lines, block_sizes), ("", 0)]:
        run.append((line, size))
        if not size:
            content_lines += [line for line, _ in run if line] * any(
                size >= threshold for _, size in run
            )
            run = []
    return "\n\n".join(content_lines)


def test_matches_reference_on_pages_without_semantic_hints():
    rng, n_filtered = random.Random(1), 0
    for _ in range(200):
        texts = [f"{i}{'x' * rng.choice([5, 30, 60, 130, 300])}" for i in range(25)]
        depths = rng.choices([1, 1, 1, 2, 4], k=len(texts))
        page = "".join(
            "<div>" * n + text + "</div>" * n for text, n in zip(texts, depths)
        )
        assert extract(page) == reference_line_block_text(page)
        n_filtered += extract(page) != "\n\n".join(texts)
    assert n_filtered > 190


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "name",
    ["side-effects", "related-work", "binary-search", "elementor-widget-container"],
)
def test_keeps_sections_with_ambiguous_keyword_in_id(wrapper, name):
    page = f"<{wrapper}><h1>T</h1>{ARTICLE_HTML}<section id={name}>{ARTICLE_HTML}</section></{wrapper}>"
    assert extract(page) == f"T\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"


@pytest.mark.parametrize("n_sentences", [0, 1, 9, 200])
@pytest.mark.parametrize(
    "wrapper", ["div class=content-sidebar-wrap", "form", "x-app id=nav-open"]
)
@pytest.mark.parametrize(
    ("story", "expected"),
    [
        (f"<article><h1>T</h1>{ARTICLE_HTML}</article>", f"T\n\n{ARTICLE_TEXT}"),
        (
            f"<div><h2>T</h2>{ARTICLE_HTML}</div><div id=acme-sidebar>{BOILERPLATE_TEXT}</div>",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        ("<article><h1>T</h1><p>Oh.</p></article>", "T\n\nOh."),
        ("<div><h2>T</h2><p>Oh.</p></div>", "T\n\nOh."),
    ],
    ids=range(4),
)
def test_keeps_main_text_in_boilerplate_like_wrapper_for_any_text_or_footer_length(
    wrapper, story, expected, n_sentences
):
    footer_text = (
        "All rights are reserved, and nothing here may be copied. " * n_sentences
    )
    footers = (
        f"<footer>{footer_text}</footer><div class=site-footer>{footer_text}</div>"
    )
    assert extract(f"<{wrapper}>{story}</{wrapper.split()[0]}>{footers}") == expected


@pytest.mark.parametrize("suspect", ["form", "div class=acme-sidebar", "div class=ad"])
def test_drops_likely_boilerplate_next_to_short_titled_article(suspect):
    page = f"<article><h1>T</h1><p>Oh.</p></article><{suspect}><p>{BOILERPLATE_TEXT * 9}</p>"
    assert extract(page) == "T\n\nOh."


@pytest.mark.parametrize("name", ["share-price", "notice", "menu", "comment"])
def test_inline_class_names_do_not_remove_words_from_sentences(name):
    page = f"<p>The <span class={name}>42 euro</span> price rose.<p><b class={name}>So</b> it goes."
    assert extract(page) == "The 42 euro price rose.\n\nSo it goes."


def test_finds_deeply_nested_title_in_article_header():
    header = (
        "<header><div><div><h1>The <b>title</b></h1></div><p>By me</p></div></header>"
    )
    assert (
        extract(f"<article>{header}{ARTICLE_HTML}</article>")
        == f"The title\n\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize("n_words", [1, 5, 15, 16, 17, 60, 600])
def test_extraction_is_consistent_across_article_lengths(n_words):
    text = " ".join(["word"] * n_words)
    assert (
        extract(f"<div>A longer slogan</div><article><p>{text}</article><p>Imprint")
        == text
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <a> <div> </div> <td> <!-- &# x= ' a &".split()
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(parts):
    assert all(
        block == " ".join(block.split())
        for block in extract("".join(parts)).split("\n\n")
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<!--",
        "<div>",
        "<b></i>",
        "<a x='",
        "<script ",
        "<p><b>x",
        "<b><div></b>",
        "<script/>",
    ],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    pages = [
        None,
        "",
        ARTICLE_HTML,
        ARTICLE_HTML,
        f"<article>{ARTICLE_HTML * 3000}</article>",
    ]
    rows = [(i, page, "old") for i, page in enumerate(pages)]
    input_df = table(spark, rows, "id INT, html STRING, text STRING")
    expected = ["", "", ARTICLE_TEXT, ARTICLE_TEXT, "\n\n".join([ARTICLE_TEXT] * 3000)]
    assert by_id(extract_main_text(input_df).drop("html")) == dict(enumerate(expected))
    assert extract_main_text(input_df.limit(0)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, study_dir):
    expected = {}
    for page_id, url, page in jobs.read(spark, study_dir, "pages").collect():
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        paragraphs = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, paragraphs))
        expected[page_id] = url, text, len(text)
    assert by_id(jobs.page_texts(spark, study_dir)) == expected
