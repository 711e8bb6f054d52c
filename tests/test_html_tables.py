"""Columns of made-up HTML tables with spans, nested tables and sloppy markup."""

import pytest

from marketflow.functions.html_tables import column

HEAD = "<tr><th>Name</th><th>Symbol</th></tr>"


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (HEAD + "<tr><td>A</td><td>AAA</td></tr><tr><td colspan=2>Source: exchange</td></tr><tr><td>only one</td></tr>", ["AAA", "", ""]),
        ("<tr><th colspan=2>Company</th><th>Symbol</th></tr><tr><td>a</td><td>b</td><td>AAA</td></tr>", ["AAA"]),
        (HEAD + "<tr><td rowspan='2'>A</td><td>A.A</td></tr><tr><td>A.B</td></tr><tr><td>C</td><td>CCC</td></tr>", ["A.A", "A.B", "CCC"]),
        (HEAD + "<tr><td>A</td><td rowspan=2>AAA</td></tr><tr><td>B</td></tr>", ["AAA", "AAA"]),
        (HEAD + "<tr><td><table><tr><td>x</td><td>y</td></tr></table></td><td>AAA</td></tr><tr><td>B</td><td>BBB</td></tr>", ["AAA", "BBB"]),
        ("<tr><th rowspan=2>Name<th colspan=2>Listing<tr><th>Symbol<th>Since<tr><td>A<td> <a href='?a&amp;b'>A&amp;T</a>\n<td>1990", ["A&T"]),
        ("<!-- <tr><th>Symbol</th></tr> -->" + HEAD + "<tr><td>A</td><td>&nbsp;B &#65;\t</td></tr><tr><td></td><td></td></tr>", ["B A", ""]),
        ("<tr><th>Symbols</th></tr><tr><td>AAA</td></tr>", []),
        ("", []),
    ],
    ids=["footnote", "wide header", "tall name", "tall symbol", "nested table", "two header rows", "comment", "other header", "empty"],
)
def test_symbol_column(rows, expected):
    page = f"<p>Symbol</p><table class='x'>{rows}</table><table>{HEAD}<tr><td>Z</td><td>ZZZ</td></tr></table>"
    assert column(page, "Symbol") == expected


def test_pages_without_a_table():
    assert column("<h1>Not found</h1>", "Symbol") == []
    assert column("", "Symbol") == []
