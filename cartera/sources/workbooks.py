"""Spreadsheet workbooks (``.xlsx``) read in parallel on the executors.

A workbook is a zip of XML parts.  Spark lists the files with the
``binaryFile`` source; each task opens its workbooks with ``zipfile`` and
streams the chosen sheet with ``xml.etree.ElementTree.iterparse``, emitting
Arrow batches of text cells.  Files are never read on the driver.  On a
cluster the package must be importable by executors (``addPyFile``).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

XLSX_GLOB = "*.[xX][lL][sS][xX]"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)")
# Rows emitted per Arrow batch.
BATCH_ROWS = 5000


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """Concatenated text runs of a string item, phonetic hints excluded."""
    parts = []
    for child in el:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            for t in child.iter(f"{_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    name = "xl/sharedStrings.xml"
    if name not in z.namelist():
        return []
    out = []
    with z.open(name) as f:
        for _, el in ET.iterparse(f):
            if el.tag == f"{_MAIN}si":
                out.append(_text_of(el))
                el.clear()
    return out


def _sheet_part(z: zipfile.ZipFile, sheet: int | str) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = [(s.get("name"), s.get(f"{_REL}id")) for s in wb.iter(f"{_MAIN}sheet")]
    if isinstance(sheet, int):
        if not 0 <= sheet < len(sheets):
            raise ValueError(f"sheet index {sheet} out of range; the workbook has {len(sheets)} sheets")
        rid = sheets[sheet][1]
    else:
        match = [r for n, r in sheets if n == sheet]
        if not match:
            raise ValueError(f"no sheet named {sheet!r}; sheets are {[n for n, _ in sheets]}")
        rid = match[0]
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet relation {rid} not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell styles that show a number as a date or time."""
    name = "xl/styles.xml"
    if name not in z.namelist():
        return set()
    styles = ET.fromstring(z.read(name))
    # Built-in date and time formats.
    dates = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
    for fmt in styles.iter(f"{_MAIN}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.', "", fmt.get("formatCode", ""))
        number = int(fmt.get("numFmtId"))
        (dates.add if re.search("[dmyhs]", code, re.IGNORECASE) else dates.discard)(number)
    formats = styles.find(f"{_MAIN}cellXfs")
    return {i for i, xf in enumerate(formats if formats is not None else []) if int(xf.get("numFmtId", 0)) in dates}


def _first_day(z: zipfile.ZipFile) -> datetime:
    """Day 0 of the workbook's date system."""
    properties = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)


def _date_text(raw: str, first_day: datetime) -> str:
    """A stored date as ``yyyy-MM-dd``, followed by the time if it has one."""
    days = float(raw)
    if first_day.year == 1899 and days < 60:
        days += 1  # the 1900 system counts a 29 February that never was
    moment = first_day + timedelta(seconds=round(days * 86400))
    return moment.strftime("%Y-%m-%d" if moment.time() == datetime.min.time() else "%Y-%m-%d %H:%M:%S")


def _number_text(raw: str) -> str:
    """A stored number as plain digits, without the noise of its last bits."""
    if re.fullmatch(r"-?[0-9]+", raw):
        return raw
    text = format(Decimal(repr(float(raw))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def iter_sheet_rows(content: bytes, sheet: int | str = 0) -> Iterator[list[str | None]]:
    """Rows of one sheet as lists of cell text; an empty cell is None.

    Shared and inline strings, formula results and booleans are returned as
    their stored text, numbers as plain digits and dates as ``yyyy-MM-dd`` with
    the time if there is one; skipped cells leave gaps filled with None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        part = _sheet_part(z, sheet)
        date_styles, first_day = _date_styles(z), _first_day(z)
        with z.open(part) as f:
            for _, el in ET.iterparse(f):
                if el.tag != f"{_MAIN}row":
                    continue
                cells: dict[int, str | None] = {}
                pos = 0
                for c in el.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else pos
                    pos = idx + 1
                    kind = c.get("t")
                    if kind == "inlineStr":
                        is_el = c.find(f"{_MAIN}is")
                        value = _text_of(is_el) if is_el is not None else None
                    else:
                        v = c.find(f"{_MAIN}v")
                        raw = v.text if v is not None else None
                        if raw is None:
                            value = None
                        elif kind == "s":
                            value = strings[int(raw)]
                        elif kind == "b":
                            value = "TRUE" if raw == "1" else "FALSE"
                        elif kind == "d":
                            value = raw.replace("T", " ").removesuffix(" 00:00:00")
                        elif kind in (None, "n"):
                            dated = int(c.get("s", 0)) in date_styles
                            value = _date_text(raw, first_day) if dated else _number_text(raw)
                        else:
                            value = raw
                    cells[idx] = value
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]
                el.clear()


def _headers_task(sheet):
    def run(batches):
        for pdf in batches:
            paths, heads = [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                first = next(iter_sheet_rows(bytes(content), sheet), [])
                paths.append(path)
                heads.append([h if h is not None else "" for h in first])
            yield pd.DataFrame({"path": paths, "headers": heads})
    return run


def _rows_task(sheet, width):
    cols = [f"_c{i}" for i in range(width)]

    def run(batches):
        for pdf in batches:
            for content in pdf["content"]:
                buf = []
                rows = iter_sheet_rows(bytes(content), sheet)
                next(rows, None)
                for n, r in enumerate(rows, start=2):
                    if any(r[width:]):
                        raise ValueError(f"row {n} of the sheet has a cell without a header")
                    r = (r + [None] * width)[:width]
                    buf.append(r)
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=cols, dtype=object)
                        buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=cols, dtype=object)
    return run


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """The ``.xlsx`` files under ``path`` (any case of the extension)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", XLSX_GLOB).load(path).select("path", "content")


def read_workbooks(spark: SparkSession, path: str, sheet: int | str = 0) -> DataFrame:
    """One sheet (index or name, default the first) of every workbook under
    ``path`` as one all-text frame under the header row's names.

    The header rows are read first (one short row per file); workbooks that
    disagree on headers raise before any data row is read.
    """
    files = workbook_files(spark, path)
    heads = files.mapInPandas(_headers_task(sheet), "path string, headers array<string>")
    distinct_heads = heads.select("headers").distinct().limit(2).collect()
    if not distinct_heads:
        raise FileNotFoundError(f"no .xlsx workbook under {path}")
    if len(distinct_heads) > 1:
        raise ValueError(
            f"workbooks disagree on headers: {distinct_heads[0]['headers']} vs {distinct_heads[1]['headers']}"
        )
    headers = list(distinct_heads[0]["headers"])
    width = len(headers)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    rows = files.mapInPandas(_rows_task(sheet, width), schema)
    return rows.select([F.col(f"_c{i}").alias(h) for i, h in enumerate(headers)])
