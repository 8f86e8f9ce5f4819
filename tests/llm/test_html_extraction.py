"""Test wrapper induction and article text extraction on synthetic HTML pages."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from downbeat.llm import html_extraction, queries
from downbeat.llm.corpus import PAGES
from downbeat.llm.html_blocks import parse_blocks
from downbeat.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_article_text,
)
from downbeat.llm.wrappers import (
    dump_wrapper,
    generalize,
    load_wrapper,
    page_expression,
)
from tests.llm.support import documents, prose
from tests.support import data_dir, collect_sorted_rows

MENU = "<a href=/>Home</a> <a href='/a>b'>About us</a>"
TEMPLATES = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>TITLE</h1></header>BODY"
    "<footer>OTHER</footer></article><section><article><p>OTHER</article></section></main><aside>OTHER</aside>",
    "named": "<div id=cookieBar>OTHER</div><div class='page with-sidebar'><div class=post><h1>TITLE</h1>"
    "<div class=ad-slot>OTHER</div>BODY</div><div class=sidebar>OTHER</div></div><ol id=comments><li>OTHER OTHER</ol>",
    "nameless": f"<div>{MENU}</div><div>{prose(400, 'terms')}</div><div><h1>TITLE</h1>BODY</div><div><p>OTHER</div>",
    "opaque names": f"<div class=q>{MENU}</div><div class=r><h1>TITLE</h1><div class=s>BODY</div><div class=t>Tell a "
    "friend</div><ul><li><a>OTHER</a></ul></div><div class=u><div class=v>OTHER</div><div class=v>OTHER</div></div>",
    "long discussion": "<div class=r><h1>TITLE</h1>BODY</div><div class=u>"
    + "<div class=v><div class=w>Name</div><p>OTHER</div>" * 30,
    "discussion inside": "<div class=r><h1>TITLE</h1>BODY<div class=u><h3>Your views</h3>"
    + "<div class=v><div class=w>Name</div><p>OTHER</div>" * 3,
    "numbered names": f"<div class=c0><div class=c1>{MENU}</div><div class=c2 id=post-1234><h1>TITLE</h1>BODY</div>"
    + "<div class=c3><p>OTHER</div>" * 20,
    "equal names": "<div class=box>OTHER</div><div class=box><h1>TITLE</h1>BODY</div><div class=box>OTHER</div>",
    "title apart": "<div class=a>OTHER</div><h1>TITLE</h1><div class=b>BODY</div><div class=c><p>OTHER</div>",
    "sections": "<div class=a><section><h1>TITLE</h1></section><section>BODY</section></div><div class=b>OTHER</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>TITLE</h1>BODY<td><p>OTHER<tr><td>All rights kept</table>",
    "one form": "<form><div class=menu>OTHER</div><div><h1>TITLE</h1>BODY</div><button>Send</button></form>",
    "site name as heading": "<h1>Site</h1><div class=r><h2>TITLE</h2>BODY</div><div class=u>OTHER</div>",
    "bylines": "<article><h1>TITLE</h1>BODY<section class=k>"
    + "<div class=q><b>Name</b><p>OTHER</div>" * 9,
    "replies as articles": "<article><h1>TITLE</h1>BODY<section><h2>Views</h2>"
    + "<article><p>OTHER</article>" * 9,
    "labelled advert": "<div class=m><h1>TITLE</h1><div class=z><i>Advertisement</i><p>OTHER</div>BODY</div>",
    "no boxes": f"<p>{MENU}<h1>TITLE</h1>BODY<p class=f>All rights kept",
    "remarks in classes": "<div class='post has-comments tag-social'><div class=entry-header><h1>TITLE</h1></div>"
    "<div class=entry>BODY</div></div><div id=comments><p>OTHER</div>",
    "no heading": "<div class='page with-sidebar'><div class=c><p>TITLE</p>BODY</div><div class=sidebar>OTHER</div>",
    "two headers": "<div><header><h1>Site</h1></header><div class=post><header><h1>TITLE</h1></header>BODY</div></div>",
    "lesser heading": "<header><h1>Site</h1></header><article><header><h2>TITLE</h2><p>OTHER</header>BODY</article>",
}


def induce_wrapper(*pages):
    return reduce(generalize, (page_expression(parse_blocks(page)) for page in pages))


def article(seed):
    return [
        prose(5, f"title {seed}"),
        *(prose(40, f"{seed} {i}") for i in range(2 + seed % 3)),
    ]


def render(template, seed):
    title, *paragraphs = article(seed)
    page = re.sub(
        "OTHER", lambda match: prose(15, f"other {seed} {match.start()}"), template
    )
    return page.replace("TITLE", title).replace(
        "BODY", "".join(f"<p>{text}</p>" for text in paragraphs)
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>x", "<h1>a</h1><p>y"], "<h1 LITERAL> <p SLOT>"),
        (
            ["<h1>a</h1><p>x", "<h1>b</h1><h2>c</h2><p>x"],
            "<h1 SLOT> <h2 LITERAL>? <p LITERAL>",
        ),
        (["<ul><li>a</ul>", "<ul><li>a<li>b</ul>", "<ul></ul>"], "<ul <li SLOT>*>"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"],
            "<dl (<dt SLOT> <dd SLOT>)+>",
        ),
        (["<p>a<h2>b</h2><p>c", "<p>d"], "(<p SLOT>? <h2 LITERAL>?)+"),
    ],
)
def test_mismatches_become_slots_optionals_and_repeats(pages, expected):
    assert (
        str(load_wrapper(dump_wrapper(induce_wrapper(*pages)))) == f"<html {expected}>"
    )


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_article_from_each_template(name):
    pages = [render(TEMPLATES[name], seed) for seed in range(6)]
    assert [extract_article_text(page, induce_wrapper(*pages)) for page in pages] == [
        "\n".join(article(seed)) for seed in range(6)
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a&amp;lt;&#233;&nbsp; <B>b</B>c\n\td<br>e</p>", "a&lt;é bc d\ne"),
        (
            "<title>t</title><script>'</p><p>x'</script><!-- <p>y --><p hidden>z</p><p>1 < 2",
            "1 < 2",
        ),
        (
            "<article><p>a<ul><li>b<li>c <a>d</a></ul><table><tr><td>e<td>f</table>g</article>h",
            "a\nb\nc d\ne\nf\ng",
        ),
        (
            "<article><p>a<form><label>b<input></label></form></article><script>unclosed",
            "a",
        ),
        ("<nav>a</nav><article></article><p>b", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut off <a href='", "cut off"),
        ("<article><article><p>a</article><p><a>b</a></article>", "a\nb"),
    ],
    ids=range(8),
)
def test_parses_html_leniently(page, expected):
    assert extract_article_text(page, None) == expected


def test_preserves_text_of_duplicate_pages_and_recurring_paragraphs():
    duplicate_page = (
        "<div class=menu>a</div><article><div class=text>same</div></article>"
    )
    assert (
        extract_article_text(duplicate_page, induce_wrapper(*[duplicate_page] * 5))
        == "same"
    )
    pages = [
        f"<article><h1>Minutes</h1><p>{prose(9, seed)}<p>The end</article>"
        for seed in range(5)
    ]
    assert (
        extract_article_text(pages[0], induce_wrapper(*pages))
        == f"Minutes\n{prose(9, 0)}\nThe end"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("<p> <h2> </h2> <div> </div> <br> a b".split())).map(
            "".join
        ),
        min_size=1,
    )
)
def test_wrapper_char_counts_are_complete_and_order_independent(pages):
    def count_chars_by_path(term, path=()):
        counts = {path: term.chars} if term.chars else {}
        return reduce(
            dict.__or__,
            (
                count_chars_by_path(member, (*path, key))
                for key, member in term.members().items()
            ),
            counts,
        )

    assert count_chars_by_path(induce_wrapper(*pages)) == count_chars_by_path(
        induce_wrapper(*reversed(pages))
    )
    assert sum(count_chars_by_path(induce_wrapper(*pages)).values()) == len(
        re.sub("<.*?>", "", "".join(pages))
    )


def test_infers_complete_wrapper_per_host_and_handles_edge_case_rows(spark):
    rows = [
        (seed, f"http://big.test/{seed}", render(TEMPLATES["nameless"], seed))
        for seed in range(60)
    ]
    rows += [
        (seed, "http://SMALL.test", render(TEMPLATES["table"], seed))
        for seed in (60, 61, 62, 62)
    ]
    expected = [(page_id, url, "\n".join(article(page_id))) for page_id, url, _ in rows]
    lines = [prose(9, seed) for seed in range(5000)]
    large_page = "<article>" + "".join(f"<p class='{line}'>{line}" for line in lines)
    rows += [
        (70, None, "<p>a"),
        (71, "http://big.test/", None),
        (72, "", ""),
        (73, "http://wide.test/", large_page),
    ]
    expected += [
        (*row[:2], text)
        for row, text in zip(rows[-4:], ["a", "", "", "\n".join(lines)])
    ]
    pages = documents(spark, rows, PAGES.schema)
    wrappers = infer_wrappers(pages)
    wrappers_by_host = {
        host: load_wrapper(wrapper) for host, wrapper in collect_sorted_rows(wrappers)
    }

    assert {host: root.pages for host, root in wrappers_by_host.items()} == {
        "big.test": 61,
        "small.test": 4,
        "wide.test": 1,
    }
    assert len(list(wrappers_by_host["wide.test"].walk())) == 2 + 2 * len(lines)
    assert collect_sorted_rows(extract_main_text(pages, wrappers)) == expected


def test_removes_comments_and_notices_for_host_with_many_templates(spark, monkeypatch):
    def make_template(template_id):
        notice = f"<div class=t>{prose(12, f'notice {template_id}')}</div>"
        return (
            TEMPLATES["discussion inside"]
            .replace("class=r", f"class=r{template_id}")
            .replace("BODY", f"BODY{notice}")
        )

    rows = [
        (seed, f"http://many.test/{seed}", render(make_template(seed % 300), seed))
        for seed in range(900)
    ]
    rows += [
        (seed, "http://small.test/", render(make_template(0), seed))
        for seed in range(900, 903)
    ]
    pages = documents(spark, [*rows, (903, None, "<p>a")], PAGES.schema)
    expected = [
        *((page_id, url, "\n".join(article(page_id))) for page_id, url, _ in rows),
        (903, None, "a"),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages, infer_wrappers(pages))) == expected
    )

    wrappers = infer_wrappers(pages.repartition(5, "page_id"))
    assert (
        len(dict(collect_sorted_rows(wrappers))["many.test"])
        > html_extraction.INLINE_BYTES
    )
    monkeypatch.setattr(html_extraction, "INLINE_BYTES", 0)
    assert collect_sorted_rows(extract_main_text(pages, wrappers)) == expected


@pytest.mark.parametrize("name", ["discussion inside", "long discussion"])
def test_detects_repeated_blocks_missing_from_wrapper(name):
    assert extract_article_text(
        render(TEMPLATES[name], 1), induce_wrapper("<p>a", "<p>b")
    ) == "\n".join(article(1))


def test_empty_input_returns_no_rows(spark):
    pages = documents(spark, [], PAGES.schema)
    assert extract_main_text(pages, infer_wrappers(pages)).isEmpty()


def test_query_returns_article_element_text(spark):
    input_dir, expected = data_dir("sf0.1"), []
    for page_id, url, page in collect_sorted_rows(PAGES.read(spark, input_dir)):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_main_text(spark, input_dir)) == expected
