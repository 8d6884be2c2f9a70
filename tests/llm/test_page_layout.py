"""Layout of lists, preformatted text, tables and broken tags."""

from __future__ import annotations

import time

import pytest

from battlelake.llm.html_text import build_tree, render


@pytest.mark.parametrize("page, text", [
    ("<ul><li><p>one</p></li><li><div>two</div></li></ul>", "- one\n\n- two"),
    ("<ul><li><ul><li>x</ul><li><li>y</ul>", "-\n  - x\n-\n- y"),
    ("<ol><li><h2>a</h2>b</ol>", "1. a\n\nb"),
    ("a<pre>\nif x:\n    y  = 1\n\n    z\n</pre>b", "a\n\nif x:\n    y  = 1\n\n    z\n\nb"),
    ("<ul><li><pre>a\n b</pre></ul>", "- a\n b"),
    ("<p title=Bob's>a</p><p>b</p><p>it's c</p>", "a\n\nb\n\nit's c"),
    ("<p title = 'a > b' class=x>c</p>", "c"),
    ("<select><option>a<option>b</select>c", "a\nb\nc"),
    ("<table><tr><th colspan=2>wide title<th>n<tr><td>a<td>b<td>1</table>", "wide title  n\na  b        1"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>a<td rowspan=x colspan=0>b<tr><td>cc<td>d</table>", "a   b\ncc  d"),
])
def test_layout(page, text):
    assert render(build_tree(page)) == text


@pytest.mark.parametrize("page", ["<div>" * 30_000 + "</b>" * 30_000, "<span>" * 30_000 + "<div></div>" * 30_000, "<a x='" * 30_000,
                                  "<table><tr>" + "<td colspan=1000 rowspan=60000>x" * 10_000])
def test_broken_pages_take_linear_time(page):
    start = time.process_time()
    render(build_tree(page))
    assert time.process_time() - start < 10
