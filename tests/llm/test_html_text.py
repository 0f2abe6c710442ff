"""Main text of pages: whole articles of any nesting, and no menus where nothing marks the article."""

from __future__ import annotations

from cambista.llm.html_text import extract_text

MENU = '<nav><ul><li><a href="/">Home</a><li><a href="/news">News</a></ul></nav>'
FOOT = '<footer><p>All rights reserved. <a href="/terms">Terms</a></p></footer>'
PROSE = ["The first paragraph of the text tells what happened in the old harbour on Monday.",
         "The second one gives the reasons, with enough words to look like any other prose."]


def _texts(spark, pages, **columns):
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("page_id", "'u' as url", "html", *columns.get("more", []))
    rows = extract_text(table).collect()
    assert rows == [] or list(rows[0].asDict()) == ["page_id", "url", "text"]
    return [r.text for r in sorted(rows)]


def _page(body, tag="div"):
    return f"<html><body>{MENU}<{tag}><h1>Harbour</h1>{body}</{tag}>{FOOT}</body></html>"


def test_pages_without_marked_articles_lose_their_menus(spark):
    pages = [_page(f"<p>{PROSE[0]} {i}</p><p>{PROSE[1]}</p>") for i in range(8)]
    assert _texts(spark, pages) == [f"Harbour {PROSE[0]} {i} {PROSE[1]}" for i in range(8)]


def test_nothing_is_lost_after_empty_drawings_or_in_deep_pages(spark):
    marked = [_page(f"<p>{PROSE[0]} {i}</p><p>{PROSE[1]}</p>", "article") for i in range(8)]
    drawing = _page(f'<p>{PROSE[0]} <svg/> {PROSE[1]}</p><svg viewBox="0"><path d="M0"/><text>hidden</text></svg><p>{PROSE[0]}</p>', "article")
    deep = _page("<p>" + PROSE[0] + "<b>" * 60 + "<div>" + PROSE[1] + "</div>", "article")
    got = _texts(spark, [*marked, drawing, deep])
    assert got[8] == f"Harbour {PROSE[0]} {PROSE[1]} {PROSE[0]}" and got[9] == f"Harbour {PROSE[0]} {PROSE[1]}"


def test_odd_tables(spark):
    assert _texts(spark, []) == []
    long = _page("".join(f"<p>{PROSE[i % 2]}</p>" for i in range(20_000)), "article")
    got = _texts(spark, [None, "", "plain", long], more=["'x' as text", "1 as key", "2 as n"])
    assert got[:2] == ["", ""] and got[3] == "Harbour " + " ".join(PROSE[i % 2] for i in range(20_000))
