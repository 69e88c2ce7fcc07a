"""Raw report files as tables: numbered lines, cells, workbooks, archives, mail, file catalogs.

Order inside a report carries meaning (an account written once applies to
the lines below it), so every reader keeps ``src_file`` and ``line_no``.
Plain text is read with Spark's text source (one row per file, split into
numbered lines with ``posexplode``); binary formats (workbooks, zip
archives, stored mail) are decoded per file inside ``mapInArrow`` with the
standard library, so files are spread over tasks and never pass through the
driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines may end in CR LF, LF or a lone CR.
LINE_BREAK = r"\r\n|\r|\n"

CELL_SCHEMA = "src_file string, sheet string, row_no long, col_no long, value string"
LINE_SCHEMA = "src_file string, member string, line_no long, line string"
ATTACHMENT_SCHEMA = (
    "src_file string, message_id string, subject string, sent_ts timestamp, file_name string, "
    "content_type string, content binary"
)


# --- delimited text ----------------------------------------------------------------


def split_cells(line: Column, sep: str = ",") -> Column:
    """Split a delimited line into trimmed cells, honouring double-quoted fields."""
    pattern = re.escape(sep) + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
    return F.transform(
        F.split(line, pattern), lambda c: F.regexp_replace(F.trim(c), r'^"(.*)"$', "$1")
    )


def read_report_lines(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Every line of every matching text report: (src_file, line_no, line, cells).

    Line numbers start at 1 and count every physical line, blank ones
    included; CR, LF and CR LF endings are all accepted.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("value")
    )
    lines = files.select("src_file", F.posexplode(F.split("value", LINE_BREAK)).alias("_pos", "line"))
    return lines.select(
        "src_file", (F.col("_pos") + 1).cast("long").alias("line_no"), "line", split_cells(F.col("line"), sep).alias("cells")
    )


def bind_columns(lines: DataFrame, names: Sequence[str], skip_lines: int | Sequence[int] = 1) -> DataFrame:
    """Name cells by position (a template header), skipping preamble lines.

    ``skip_lines`` is a count of leading lines or a list of line numbers to
    drop. Missing trailing cells are null; column names are stripped of
    spaces and hyphens.
    """
    clean = [re.sub(r"[\s\-]+", "", n) for n in names]
    if isinstance(skip_lines, int):
        kept = lines.where(F.col("line_no") > skip_lines)
    else:
        kept = lines.where(~F.col("line_no").isin(list(skip_lines)))
    return kept.select(
        "src_file", "line_no", *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(clean)]
    )


def resolve_aliases(df: DataFrame, aliases: dict[str, Sequence[str]]) -> DataFrame:
    """Add each target column as the first present alias column (alternative header names)."""
    out = df
    for target, names in aliases.items():
        present = [F.col(n) for n in names if n in df.columns]
        out = out.withColumn(target, F.coalesce(*present) if present else F.lit(None).cast("string"))
    return out


# --- file catalogs ----------------------------------------------------------------


def scan_dated_folders(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Catalog of files under ``root/yyyyMMdd/BROKER/``: path, date, broker, name, modified time and size.

    Reads file metadata only. ``start`` and ``end`` (ISO dates, inclusive)
    restrict the dated folders.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        "path", "modificationTime", "length"
    )
    pattern = r"/([0-9]{8})/([^/]+)/([^/]+)$"
    out = files.select(
        "path",
        F.try_to_date(F.regexp_extract("path", pattern, 1), "yyyyMMdd").alias("folder_date"),
        F.nullif(F.regexp_extract("path", pattern, 2), F.lit("")).alias("broker"),
        F.nullif(F.regexp_extract("path", pattern, 3), F.lit("")).alias("file_name"),
        F.col("modificationTime").alias("modified_ts"),
        F.col("length").alias("size_bytes"),
    ).where(F.col("folder_date").isNotNull() & ~F.col("file_name").startswith("~"))
    if start:
        out = out.where(F.col("folder_date") >= F.lit(start).cast("date"))
    if end:
        out = out.where(F.col("folder_date") <= F.lit(end).cast("date"))
    return out


def read_sql_table(spark: SparkSession, url: str, table: str, properties: dict | None = None, **partitioning) -> DataFrame:
    """A relational table or query through JDBC; filters and column pruning are pushed to the database.

    ``partitioning`` takes Spark's ``column``, ``lowerBound``, ``upperBound``
    and ``numPartitions`` to read in parallel ranges.
    """
    return spark.read.jdbc(url, table, properties=properties or {}, **partitioning)


# --- binary formats, decoded per file ---------------------------------------------


def _binary(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths).select(F.col("path").alias("src_file"), "content")


def _zip_lines(batches: Iterator, pattern: str) -> Iterator:
    import io
    import zipfile

    import pyarrow as pa

    rx = re.compile(pattern)
    for batch in batches:
        out = {"src_file": [], "member": [], "line_no": [], "line": []}
        for src, blob in zip(batch.column("src_file").to_pylist(), batch.column("content").to_pylist()):
            with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                for member in sorted(zf.namelist()):
                    if not rx.search(member):
                        continue
                    text = zf.read(member).decode("utf-8", errors="replace")
                    for i, line in enumerate(re.split(LINE_BREAK, text), start=1):
                        out["src_file"].append(src)
                        out["member"].append(member)
                        out["line_no"].append(i)
                        out["line"].append(line)
        yield pa.RecordBatch.from_pydict(out)


def read_zipped_lines(spark: SparkSession, paths: str | Sequence[str], member_pattern: str = r"\.csv$") -> DataFrame:
    """Numbered lines of the archive members whose names match ``member_pattern``."""
    return _binary(spark, paths).mapInArrow(lambda it: _zip_lines(it, member_pattern), LINE_SCHEMA)


_XLSX_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def _col_number(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n


def _xlsx_cells(src: str, blob: bytes) -> Iterator[tuple]:
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(blob)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _XLSX_NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_XLSX_NS['m']}}}t")))
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        sheets = [s.get("name") for s in book.find("m:sheets", _XLSX_NS)]
        for i, sheet in enumerate(sheets, start=1):
            part = f"xl/worksheets/sheet{i}.xml"
            if part not in names:
                continue
            root = ET.fromstring(zf.read(part))
            for row in root.iter(f"{{{_XLSX_NS['m']}}}row"):
                for c in row.findall("m:c", _XLSX_NS):
                    ref = c.get("r")
                    kind = c.get("t")
                    v = c.find("m:v", _XLSX_NS)
                    if kind == "inlineStr":
                        value = "".join(t.text or "" for t in c.iter(f"{{{_XLSX_NS['m']}}}t"))
                    elif v is None:
                        continue
                    elif kind == "s":
                        value = shared[int(v.text)]
                    else:
                        value = v.text
                    yield src, sheet, int(re.sub(r"[A-Z]+", "", ref)), _col_number(ref), value


_SS_NS = "urn:schemas-microsoft-com:office:spreadsheet"


def _xml_spreadsheet_cells(src: str, text: str) -> Iterator[tuple]:
    import xml.etree.ElementTree as ET

    # Bare ampersands are common in these exports and make the XML invalid.
    text = re.sub(r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)", "&amp;", text)
    root = ET.fromstring(text)
    for ws in root.iter(f"{{{_SS_NS}}}Worksheet"):
        name = ws.get(f"{{{_SS_NS}}}Name")
        r = 0
        for row in ws.iter(f"{{{_SS_NS}}}Row"):
            r = int(row.get(f"{{{_SS_NS}}}Index", r + 1))
            c = 0
            for cell in row.findall(f"{{{_SS_NS}}}Cell"):
                c = int(cell.get(f"{{{_SS_NS}}}Index", c + 1))
                data = cell.find(f"{{{_SS_NS}}}Data")
                if data is not None and data.text is not None:
                    yield src, name, r, c, data.text


def _html_table_cells(src: str, text: str) -> Iterator[tuple]:
    import html

    for t, table in enumerate(re.findall(r"(?is)<table.*?</table>", text), start=1):
        for r, row in enumerate(re.findall(r"(?is)<tr.*?</tr>", table), start=1):
            for c, cell in enumerate(re.findall(r"(?is)<t[dh][^>]*>(.*?)</t[dh]>", row), start=1):
                value = html.unescape(re.sub(r"(?s)<[^>]+>", "", cell)).strip()
                yield src, f"table{t}", r, c, value


def _csv_cells(src: str, text: str) -> Iterator[tuple]:
    import csv
    import io

    rows = csv.reader(io.StringIO(text.replace("\r\n", "\n").replace("\r", "\n")))
    for r, row in enumerate(rows, start=1):
        for c, value in enumerate(row, start=1):
            yield src, None, r, c, value


def sniffed_cells(src: str, blob: bytes) -> Iterator[tuple]:
    """Cells of one report file whatever its real format (workbook, XML spreadsheet, HTML tables, CSV)."""
    if blob[:2] == b"PK":
        yield from _xlsx_cells(src, blob)
        return
    text = blob.decode("utf-8", errors="replace")
    head = text[:2048].lower()
    if "urn:schemas-microsoft-com:office:spreadsheet" in head:
        yield from _xml_spreadsheet_cells(src, text)
    elif "<table" in head or "<html" in head:
        yield from _html_table_cells(src, text)
    else:
        yield from _csv_cells(src, text)


def _cells_batches(batches: Iterator) -> Iterator:
    import pyarrow as pa

    names = ["src_file", "sheet", "row_no", "col_no", "value"]
    for batch in batches:
        out = {n: [] for n in names}
        for src, blob in zip(batch.column("src_file").to_pylist(), batch.column("content").to_pylist()):
            for cell in sniffed_cells(src, blob):
                for n, v in zip(names, cell):
                    out[n].append(v)
        yield pa.RecordBatch.from_pydict(out)


def read_report_cells(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Cell table (src_file, sheet, row_no, col_no, value) of workbooks, XML/HTML spreadsheets and CSV files.

    The format is detected from the file's first bytes, not its extension;
    workbook lock files (names starting with ``~``) are skipped.
    """
    files = _binary(spark, paths).where(~F.regexp_extract("src_file", r"[^/]*$", 0).startswith("~"))
    return files.mapInArrow(_cells_batches, CELL_SCHEMA)


def cells_to_columns(cells: DataFrame, header_row: int, key: Sequence[str] = ("src_file", "sheet")) -> DataFrame:
    """Rows below ``header_row`` with columns named by the header row's cells (one pivot over all files)."""
    k = list(key)
    header = cells.where(F.col("row_no") == header_row).select(*k, "col_no", F.trim("value").alias("_name"))
    body = cells.where(F.col("row_no") > header_row).join(header, [*k, "col_no"], "inner")
    names = [r[0] for r in header.select("_name").distinct().orderBy("_name").collect() if r[0]]
    return body.groupBy(*k, "row_no").pivot("_name", names).agg(F.first("value"))


def extract_embedded_table(cells: DataFrame, footer: str | None = None) -> DataFrame:
    """Cut a table out of each sheet: it starts at the first row whose first cell contains two dots,
    takes its header from the row above, and stops before the first blank row (or before a row whose
    first cell is ``footer``). Returns the table's cells, header row included, with ``row_no`` kept.
    """
    key = ["src_file", "sheet"]
    first = cells.groupBy(*key, "row_no").agg(F.min_by("value", "col_no").alias("_first"))
    start = first.where(F.col("_first").rlike(r"\..*\.")).groupBy(*key).agg(F.min("row_no").alias("_start"))
    rows = cells.groupBy(*key, "row_no").agg(
        F.max((F.coalesce(F.trim("value"), F.lit("")) != "").cast("int")).alias("_filled")
    ).join(first, [*key, "row_no"])
    stop_cond = F.col("_filled") == 0
    if footer is not None:
        stop_cond = stop_cond | (F.trim("_first") == footer)
    stops = (
        rows.join(start, key)
        .where((F.col("row_no") > F.col("_start")) & stop_cond)
        .groupBy(*key)
        .agg(F.min("row_no").alias("_stop"))
    )
    bounds = start.join(stops, key, "left")
    return (
        cells.join(bounds, key)
        .where(
            (F.col("row_no") >= F.col("_start") - 1)
            & (F.col("_stop").isNull() | (F.col("row_no") < F.col("_stop")))
        )
        .drop("_start", "_stop")
    )


# --- stored mail ------------------------------------------------------------------

# Attachment content types kept for landing: spreadsheets, application files and CSV.
ATTACHMENT_TYPES = ("xls", "application", "csv")


def _mail_batches(batches: Iterator) -> Iterator:
    import datetime as dt
    import email
    import email.policy
    import email.utils

    import pyarrow as pa

    names = ["src_file", "message_id", "subject", "sent_ts", "file_name", "content_type", "content"]
    for batch in batches:
        out = {n: [] for n in names}
        for src, blob in zip(batch.column("src_file").to_pylist(), batch.column("content").to_pylist()):
            msg = email.message_from_bytes(blob, policy=email.policy.default)
            sent = None
            if msg["Date"]:
                parsed = email.utils.parsedate_to_datetime(msg["Date"])
                if parsed.tzinfo is not None:
                    parsed = parsed.astimezone(dt.timezone.utc)
                sent = parsed
            for part in msg.walk():
                name = part.get_filename()
                ctype = part.get_content_type()
                if not name or not any(t in ctype for t in ATTACHMENT_TYPES):
                    continue
                for n, v in zip(
                    names,
                    [src, msg["Message-ID"], msg["Subject"], sent, name, ctype, part.get_payload(decode=True)],
                ):
                    out[n].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("src_file", pa.string()), ("message_id", pa.string()), ("subject", pa.string()),
            ("sent_ts", pa.timestamp("us", tz="UTC")), ("file_name", pa.string()), ("content_type", pa.string()),
            ("content", pa.binary()),
        ]))


def read_mail_attachments(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Attachments of stored messages (one ``.eml`` file per message): subject, UTC time, name, type, bytes."""
    return _binary(spark, paths).mapInArrow(_mail_batches, ATTACHMENT_SCHEMA)
