"""Upload readers and HTML tables on small made-up files, odd cases included."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tablelens.sources import html_tables


def _uploads(spark, files):
    rows = [(i + 1, name, body) for i, (name, body) in enumerate(files)]
    return spark.createDataFrame(rows, "upload_id bigint, file_name string, body binary")


def _xlsx(sheets: list[list[tuple[str, str, str]]]) -> bytes:
    """A minimal workbook: each sheet is a list of (cell ref, type, text); the first sheet comes first."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_tags = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"<sheets>{sheet_tags}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="ws"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>shared</t></si></sst>')
        for i, cells in enumerate(sheets):
            by_row: dict[int, list] = {}
            for ref, kind, text in cells:
                by_row.setdefault(int("".join(ch for ch in ref if ch.isdigit())), []).append((ref, kind, text))
            xml = []
            for r in sorted(by_row):
                cs = []
                for ref, kind, text in by_row[r]:
                    if kind == "inline":
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>')
                    elif kind == "s":
                        cs.append(f'<c r="{ref}" t="s"><v>{text}</v></c>')
                    else:
                        cs.append(f'<c r="{ref}"><v>{text}</v></c>')
                xml.append(f'<row r="{r}">{"".join(cs)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                       + "".join(xml) + "</sheetData></worksheet>")
    return buf.getvalue()


def _parquet(table: pa.Table) -> bytes:
    buf = io.BytesIO()
    pq.write_table(table, buf)
    return buf.getvalue()


CSV_GOOD = '\ufeffname,"note, with comma",n\r\n"a ""quoted"" value","multi\nline",1\r\nb,NA,2\r\nc\r\n'.encode()


HTML = """<html><body>
<table><thead><tr><th>A</th><th>B</th></tr></thead>
<tr><td>1<td> two
  words </td></tr>
<tr><td colspan=2>wide</td><td>3</td></tr>
</table>
<p>text</p>
<table><tr><th>X</th></tr><tr><td>outer <table><tr><td>inner</td></tr><tr><td>i2</td></tr></table></td></tr></table>
<table><tr><td>only</td></tr></table>
</body></html>"""


def test_html_tables_rules():
    tables = html_tables.parse_tables(HTML)
    assert [t[0] for t in tables] == [0, 1, 2, 3]
    idx, header, rows = tables[0]
    assert header == ["A", "B"] and rows == [["1", "two words", None], ["wide", "wide", "3"]]
    assert tables[1][1] == ["X"] and tables[1][2] == [["outer inneri2"]]
    assert tables[2][2] == [["inner"], ["i2"]]
    assert tables[3][1] is None and tables[3][2] == [["only"]]


def test_largest_table_per_page(spark):
    # Made-up stored pages: page 1 has two tables of equal size (the first wins), page 2 has none.
    pages = spark.createDataFrame(
        [(1, 200, "<table><tr><td>a</td></tr><tr><td>b</td></tr></table><table><tr><td>c</td></tr>"
                  "<tr><td>d</td></tr></table>"), (2, 200, "<p>none</p>"), (3, 404, None)],
        "page_id bigint, status_code int, html string")
    rows = html_tables.table_rows(pages, largest_only=True).collect()
    assert sorted((r["page_id"], r["table_idx"], r["row_idx"]) for r in rows) == [(1, 0, 0), (1, 0, 1)]
