"""Broken and deeply nested pages, made up for the tests, are read in linear time."""

from __future__ import annotations

import time

import pytest

from scanyard.llm.main_text import main_text, page_parts

BODY = "<article><p>" + "plain words of the story " * 20 + "</p></article>"


@pytest.mark.parametrize("noise", ["<a " * 400_000, "<b>" * 200_000, "<div>" * 100_000 + "</i>" * 100_000, "<!-- " * 300_000,
                                   "<p \"" * 300_000, "<li>" * 200_000], ids=lambda n: n[:6])
def test_a_page_of_broken_tags_takes_seconds(noise):
    began = time.process_time()
    assert "plain words of the story" in main_text(BODY + noise, {})
    assert time.process_time() - began < 20


def test_what_follows_the_last_tag_is_text_and_an_open_comment_hides_the_rest():
    assert [p[0] for p in page_parts("<p>one</p> two < three") if p[0]] == ["one", " two < three"]
    assert [p[0] for p in page_parts("<p>one<!-- <b>two</b>") if p[0]] == ["one"]
    assert [p[0] for p in page_parts("<b>one</b>two<!-- three") if p[0]] == ["one", "two"]
