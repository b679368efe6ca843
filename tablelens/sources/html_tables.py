"""Tables scraped from stored web pages.

Pages are rows of a table; each task parses its pages with the standard
library's ``html.parser`` inside ``mapInPandas`` and emits one row per table
row.  Choosing each page's largest table is then a Spark aggregation.

Rules: tables are ``<table>`` elements in document order, nested ones
included; a table's rows are its own ``<tr>`` elements; cell text is all text
inside a ``<td>``/``<th>`` with whitespace collapsed; an unclosed cell ends
at the next cell or row; ``colspan=k`` fills k places; the header is the
``<thead>`` row, else a first row made only of ``<th>``; short rows are padded
with nulls to the widest row.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.worker import ship_by_value

ship_by_value(__name__)

ROW_SCHEMA = "page_id bigint, table_idx int, row_idx int, header array<string>, cells array<string>"


class _Table:
    def __init__(self, idx: int):
        self.idx = idx
        self.rows: list[dict] = []
        self.row: dict | None = None
        self.cell: dict | None = None
        self.section: str | None = None

    def close_cell(self):
        if self.cell is not None:
            self.row["cells"].append(self.cell)
            self.cell = None

    def close_row(self):
        self.close_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def open_row(self):
        self.close_row()
        self.row = {"cells": [], "thead": self.section == "thead"}


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Table] = []
        self.done: list[_Table] = []
        self.count = 0

    def handle_starttag(self, tag, attrs):
        top = self.stack[-1] if self.stack else None
        if tag == "table":
            self.stack.append(_Table(self.count))
            self.count += 1
        elif top is None:
            return
        elif tag in ("thead", "tbody", "tfoot"):
            top.close_row()
            top.section = tag
        elif tag == "tr":
            top.open_row()
        elif tag in ("td", "th"):
            top.close_cell()
            if top.row is None:
                top.open_row()
            span = 1
            for k, v in attrs:
                if k == "colspan" and v and v.strip().isdigit():
                    span = max(1, int(v.strip()))
            top.cell = {"text": [], "th": tag == "th", "span": span}

    def handle_endtag(self, tag):
        if not self.stack:
            return
        top = self.stack[-1]
        if tag == "table":
            top.close_row()
            self.done.append(self.stack.pop())
        elif tag in ("td", "th"):
            top.close_cell()
        elif tag == "tr":
            top.close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            top.close_row()
            top.section = None

    def handle_data(self, data):
        for t in self.stack:
            if t.cell is not None:
                t.cell["text"].append(data)

    def finish(self) -> list[_Table]:
        self.close()
        while self.stack:
            t = self.stack.pop()
            t.close_row()
            self.done.append(t)
        return sorted(self.done, key=lambda t: t.idx)


def _cell_text(cell: dict) -> str:
    return re.sub(r"\s+", " ", "".join(cell["text"])).strip()


def _expand(row: dict) -> list[str]:
    out = []
    for c in row["cells"]:
        out += [_cell_text(c)] * c["span"]
    return out


def parse_tables(html: str) -> list[tuple[int, list[str] | None, list[list[str | None]]]]:
    """``(table_idx, header, data rows)`` for every table of a page, data rows padded to the widest row."""
    p = _Parser()
    p.feed(html)
    result = []
    for t in p.finish():
        rows = [r for r in t.rows if r["cells"]]
        header = None
        head_rows = [r for r in rows if r["thead"]]
        if head_rows:
            header = _expand(head_rows[0])
            data = [r for r in rows if not r["thead"]]
        elif rows and all(c["th"] for c in rows[0]["cells"]):
            header = _expand(rows[0])
            data = rows[1:]
        else:
            data = rows
        expanded = [_expand(r) for r in data]
        width = max([len(r) for r in expanded] + [len(header) if header else 0])
        result.append((t.idx, header, [r + [None] * (width - len(r)) for r in expanded]))
    return result


def table_rows(pages: DataFrame, largest_only: bool = False) -> DataFrame:
    """One row per data row of every table of every fetched page (status 200, html present).

    With ``largest_only``, of each page only the table with the most data rows, the first one on ties.
    """
    chosen = pages.where((F.col("status_code") == 200) & F.col("html").isNotNull()).select("page_id", "html")

    def run(batches):
        for pdf in batches:
            out = []
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                tables = parse_tables(html)
                if largest_only and tables:
                    tables = [max(tables, key=lambda t: len(t[2]))]
                for idx, header, rows in tables:
                    for i, r in enumerate(rows):
                        out.append((pid, idx, i, header, r))
            yield pd.DataFrame(out, columns=["page_id", "table_idx", "row_idx", "header", "cells"])

    return chosen.mapInPandas(run, ROW_SCHEMA)
