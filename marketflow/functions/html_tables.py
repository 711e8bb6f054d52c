"""Columns of HTML tables, read as a browser lays them out."""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

# The widest and tallest span that browsers accept.
MAX_WIDTH, MAX_HEIGHT = 1_000, 65_534


def span(text: str | None, most: int) -> int:
    return min(max(int(text), 1), most) if text and text.strip().isdecimal() else 1


@dataclass
class Cell:
    header: bool
    width: int
    height: int
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.parts).strip()


class FirstTable(HTMLParser):
    """The rows of a page's first table; tables inside its cells only add to the cells' text."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.depth, self.ended = 0, False
        self.rows: list[list[Cell]] = []
        self.cell: Cell | None = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table" and not self.ended:
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self.rows.append([])
            self.cell = None
        elif self.depth == 1 and tag in ("td", "th"):
            size = dict(attrs)
            self.cell = Cell(tag == "th", span(size.get("colspan"), MAX_WIDTH), span(size.get("rowspan"), MAX_HEIGHT))
            if not self.rows:
                self.rows.append([])
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self.depth:
            self.depth -= 1
            self.ended = self.depth == 0
        if self.depth == 0 or self.depth == 1 and tag in ("td", "th", "tr"):
            self.cell = None

    def handle_data(self, data: str) -> None:
        if self.cell:
            self.cell.parts.append(data)


def column(html: str, title: str) -> list[str]:
    """The text of each data row of the first table in the column headed exactly ``title``.

    Cells that span rows or columns fill all their places.  A data row without
    a cell of its own in that column, such as a footnote across the table,
    gives an empty text.  No table or no such header gives no rows.
    """
    above: dict[int, tuple[Cell, int]] = {}  # cells that reach down into the next row, with the rows they still fill
    place, width, values = -1, 0, []
    for row in FirstTable(html).rows:
        grid, at = dict(above), 0
        for cell in row:
            while at in grid:
                at += 1
            for taken in range(at, at + cell.width):
                grid.setdefault(taken, (cell, cell.height))
            at += cell.width
        above = {taken: (cell, left - 1) for taken, (cell, left) in grid.items() if left > 1}
        if place < 0:
            titles = [taken for taken, (cell, _) in grid.items() if cell.header and cell.text == title]
            if titles:
                place = min(titles)
                width = grid[place][0].width
        elif any(not cell.header for cell in row):
            cell = grid[place][0] if place in grid else None
            values.append(cell.text if cell and cell.width <= width else "")
    return values
