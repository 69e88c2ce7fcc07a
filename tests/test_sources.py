"""Report readers on small files built by each test (the contents are made up for the test)."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from email.message import EmailMessage

from pyspark.sql import functions as F

from settlekit.sources.reports import (
    bind_columns,
    cells_to_columns,
    extract_embedded_table,
    read_mail_attachments,
    read_report_cells,
    read_report_lines,
    read_zipped_lines,
    resolve_aliases,
    scan_dated_folders,
)


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_report_lines_keep_order_and_quotes(spark, tmp_path):
    # made-up report: a preamble line, a header, CR-only line endings, a quoted cell holding a comma
    _write(str(tmp_path / "r.csv"), b'Generated 2024-10-07\r"Acct","Name","Qty"\rA1,"Acme, Inc",100\r\rA2,Beta,-5')
    lines = read_report_lines(spark, str(tmp_path / "r.csv"))
    got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    assert [n for n, _ in got] == [1, 2, 3, 4, 5] and got[3][1] == ""
    table = bind_columns(lines.where(F.col("line") != ""), ["Acct", "Name", "Qty"], skip_lines=2)
    rows = [(r.Acct, r.Name, r.Qty) for r in table.orderBy("line_no").collect()]
    assert rows == [("A1", "Acme, Inc", "100"), ("A2", "Beta", "-5")]
    both = resolve_aliases(table, {"quantity": ["Quantity", "Qty"]})
    assert [r.quantity for r in both.orderBy("line_no").collect()] == ["100", "-5"]


def test_dated_folder_catalog(spark, tmp_path):
    for rel in ["20241007/GS/a.csv", "20241008/MS/b.csv", "20241009/MS/~lock.xlsx", "misc/c.csv"]:
        _write(str(tmp_path / rel), b"x")
    cat = scan_dated_folders(spark, str(tmp_path), "2024-10-07", "2024-10-08")
    got = sorted((r.folder_date, r.broker, r.file_name) for r in cat.collect())
    assert got == [(dt.date(2024, 10, 7), "GS", "a.csv"), (dt.date(2024, 10, 8), "MS", "b.csv")]


def test_zipped_report_members(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("rates_1.csv", "h1,h2\r\n1,2\r\n")
        zf.writestr("readme.txt", "ignore me")
        zf.writestr("rates_2.csv", "h1,h2\n3,4")
    _write(str(tmp_path / "loan.zip"), buf.getvalue())
    got = sorted((r.member, r.line_no, r.line) for r in read_zipped_lines(spark, str(tmp_path / "loan.zip")).collect())
    assert ("rates_1.csv", 2, "1,2") in got and ("rates_2.csv", 2, "3,4") in got
    assert all(m != "readme.txt" for m, _, _ in got)


def _xlsx() -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}"><sheets><sheet name="Pos" sheetId="1"/></sheets></workbook>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Ticker</t></si><si><t>7203 JP</t></si></sst>')
        zf.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{main}"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Qty</t></is></c></row>'
            '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>1500</v></c></row>'
            "</sheetData></worksheet>",
        )
    return buf.getvalue()


def test_cells_from_any_report_format(spark, tmp_path):
    _write(str(tmp_path / "book.xlsx"), _xlsx())
    xml = (
        '<?xml version="1.0"?><Workbook xmlns="urn:schemas-microsoft-com:office:spreadsheet" '
        'xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet"><Worksheet ss:Name="Margin"><Table>'
        '<Row><Cell><Data ss:Type="String">Cash & Margin</Data></Cell></Row>'
        '<Row ss:Index="3"><Cell ss:Index="2"><Data ss:Type="Number">42</Data></Cell></Row>'
        "</Table></Worksheet></Workbook>"
    )
    _write(str(tmp_path / "margin.xls"), xml.encode())
    _write(str(tmp_path / "page.xls"), b"<html><table><tr><th>A</th><th>B</th></tr><tr><td>1&amp;2</td><td><b>x</b></td></tr></table></html>")
    _write(str(tmp_path / "plain.xls"), b"a,b\r\n1,2")
    _write(str(tmp_path / "~book.xlsx"), b"lock")
    cells = read_report_cells(spark, str(tmp_path / "*.xls*"))
    got = {(os.path.basename(r.src_file), r.sheet, r.row_no, r.col_no): r.value for r in cells.collect()}
    assert got[("book.xlsx", "Pos", 2, 1)] == "7203 JP" and got[("book.xlsx", "Pos", 2, 2)] == "1500"
    assert got[("margin.xls", "Margin", 1, 1)] == "Cash & Margin" and got[("margin.xls", "Margin", 3, 2)] == "42"
    assert got[("page.xls", "table1", 2, 1)] == "1&2" and got[("page.xls", "table1", 2, 2)] == "x"
    assert got[("plain.xls", None, 2, 2)] == "2"
    assert not any(k[0].startswith("~") for k in got)
    table = cells_to_columns(cells.where(F.col("sheet") == "Pos"), header_row=1)
    row = table.collect()[0]
    assert (row.Ticker, row.Qty) == ("7203 JP", "1500")


def test_embedded_table_between_preamble_and_footer(spark):
    rows = [
        ("f", "s", 1, 1, "NAV pack"), ("f", "s", 3, 1, "Security"), ("f", "s", 3, 2, "MTM"),
        ("f", "s", 4, 1, "ABC.T.X"), ("f", "s", 4, 2, "10"), ("f", "s", 5, 1, "DEF.HK.Y"), ("f", "s", 5, 2, "-3"),
        ("f", "s", 6, 1, "Overall"), ("f", "s", 6, 2, "7"), ("f", "s", 8, 1, "notes"),
    ]
    cells = spark.createDataFrame(rows, "src_file string, sheet string, row_no long, col_no long, value string")
    got = sorted({r.row_no for r in extract_embedded_table(cells, footer="Overall").collect()})
    assert got == [3, 4, 5]


def test_mail_attachments(spark, tmp_path):
    # a made-up broker message with one CSV attachment and one inline text part
    msg = EmailMessage()
    msg["Subject"] = "GS Positions Report 20241007"
    msg["Date"] = "Mon, 07 Oct 2024 08:30:00 +0800"
    msg["Message-ID"] = "<m1@example.invalid>"
    msg.set_content("see attached")
    msg.add_attachment(b"a,b\n1,2\n", maintype="text", subtype="csv", filename="GS_positions_20241007.csv")
    _write(str(tmp_path / "m1.eml"), bytes(msg))
    rows = read_mail_attachments(spark, str(tmp_path / "*.eml")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.file_name == "GS_positions_20241007.csv" and r.content == b"a,b\n1,2\n"
    assert r.subject == "GS Positions Report 20241007" and r.sent_ts is not None
