"""Pages whose elements have no telling names: words and links alone find the article.  The pages are made up for the test."""

from __future__ import annotations

import pytest

from storepulse.llm import extract
from tests.llm.test_operators import PAGES, frame, prose

LINKS = "".join(f"<div><a href='/{i}'>{prose(i, 2)}</a></div>" for i in range(8))


def page(lengths: list[int]) -> tuple[str, list[str]]:
    """A page of plain ``div`` elements, and the paragraphs of its article."""
    parts = [prose(100 + i, n) for i, n in enumerate(lengths)]
    return f"<html><body><div>{LINKS}</div><div>" + "".join(f"<div>{p}</div>" for p in parts) + f"</div><div>{LINKS}</div></body></html>", parts


@pytest.mark.parametrize("lengths", [[60, 80, 45], [9, 120, 70, 30], [200], [50, 4, 60, 3, 90], [40] * 30])
def test_article_without_telling_names(lengths):
    html, parts = page(lengths)
    assert extract.main_text(html) == "\n\n".join(parts)


def test_links_within_the_article_stay():
    html, parts = page([70, 60, 80])
    linked = html.replace(parts[1], f"<a href='/x'>{parts[1][:40]}</a>{parts[1][40:]}")
    assert extract.main_text(linked) == "\n\n".join(parts)


def test_repeated_pages_and_an_empty_table(spark):
    html, parts = page([60, 80, 45])
    rows = extract.extract_pages(frame(spark, [(1, "u", html), (1, "u", html), (2, None, None), (None, "u", "")], PAGES)).collect()
    text = "\n\n".join(parts)
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0), (None, "u", "", 0)], key=repr)
    assert extract.extract_pages(frame(spark, [], PAGES)).count() == 0
