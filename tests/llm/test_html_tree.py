"""Tests that the HTML parser infers omitted end tags and runs in linear time."""

from time import process_time

import pytest

from opslake.llm.html_tree import parse_page

REPEATS = 60_000
# Synthetic markup designed to trigger worst-case parsing time.
ADVERSARIAL_PAGES = {
    "items deep inside other blocks": "<li><ul>"
    + "<div>" * REPEATS
    + "<li></li>" * REPEATS,
    "a gallery without text": f'<a href="/{"long-name-" * 10}"><img></a>' * REPEATS,
}


def test_list_item_closes_previous_item_only_in_same_list():
    nodes = parse_page("<ul><li>a<div><li>b<ol><li>c<li>d</ol><li>e</ul>")
    depths = {node.text: node.depth for node in nodes if node.text}
    assert depths == {"a": 3, "b": 3, "c": 5, "d": 5, "e": 3}


@pytest.mark.parametrize("name", ADVERSARIAL_PAGES)
def test_fully_parses_adversarial_pages_within_time_limit(name):
    start_time = process_time()
    assert parse_page(ADVERSARIAL_PAGES[name] + "the end")[-1].text == "the end"
    assert process_time() - start_time < 15
