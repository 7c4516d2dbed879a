"""Customer workbooks (.xlsx) decoded on the executors.

Workbooks come as rows with a ``path`` and the file's ``content``: a landing
table, or Spark's ``binaryFile`` source.  They are spread over the cluster by
path and decoded inside ``mapInPandas``, so many load in parallel and no file
passes through the driver.  The first sheet is read; its first row is
the header and data cells bind to the declared columns by position.

Cells become the text a spreadsheet reader asked for text would give:
shared and inline strings as written, formula cells as their cached result,
whole numbers without a trailing ``.0``, other numbers in Python's shortest
form, booleans as ``True``/``False``, date-formatted numbers as
``YYYY-MM-DD HH:MM:SS``; error cells and the usual missing-value markers
are NULL, and rows with no value at all are skipped.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerlake.sources.schemas import CUSTOMERS_SOURCE_SCHEMA

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Texts a spreadsheet reader treats as missing values.
MISSING_TEXTS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)

# Built-in number formats that show dates or times.
DATE_FORMAT_IDS = frozenset(list(range(14, 23)) + [45, 46, 47])

EXCEL_EPOCH = dt.datetime(1899, 12, 30)

CELL_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("sheet_row", IntegerType()),
        StructField("column", IntegerType()),
        StructField("kind", StringType()),
        StructField("text", StringType()),
    ]
)


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    """True when a custom number format shows a date or time."""
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", bare, re.IGNORECASE))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(_q("numFmts"))
    if fmts is not None:
        for f in fmts.findall(_q("numFmt")):
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    dates = set()
    xfs = root.find(_q("cellXfs"))
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(_q("xf"))):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                dates.add(i)
    return dates


ESCAPED_CHAR = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Workbooks write some characters as ``_xHHHH_`` (``_x000D_`` is a CR)."""
    return ESCAPED_CHAR.sub(lambda m: chr(int(m.group(1), 16)), text)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    out = []
    for si in root.findall(_q("si")):
        # Plain text, or the runs of rich text; phonetic hints are skipped.
        parts = [t.text or "" for t in si.iter(_q("t")) if not _inside_phonetic(si, t)]
        out.append(_unescape("".join(parts)))
    return out


def _inside_phonetic(si, target) -> bool:
    for ph in si.findall(_q("rPh")):
        if any(t is target for t in ph.iter(_q("t"))):
            return True
    return False


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(_q("sheets")).find(_q("sheet"))
    rid = sheet.get(f"{{{REL_NS}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _number_text(raw: str, as_date: bool) -> str:
    value = float(raw)
    if as_date:
        return str(EXCEL_EPOCH + dt.timedelta(days=value)).split(".")[0]
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def decode_cells(data: bytes) -> Iterator[tuple[int, int, str, str | None]]:
    """``(sheet_row, column, kind, text)`` for every stored cell of the
    first sheet; ``kind`` names the cell type and ``text`` its landed text
    (NULL for errors and missing-value markers)."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = _shared_strings(zf)
        date_styles = _date_styles(zf)
        sheet = zf.read(_first_sheet_path(zf))
    for _, row in ElementTree.iterparse(io.BytesIO(sheet)):
        if row.tag != _q("row"):
            continue
        row_no = int(row.get("r"))
        for c in row.findall(_q("c")):
            kind = c.get("t", "n")
            v = c.find(_q("v"))
            raw = v.text if v is not None else None
            if kind == "s":
                text = shared[int(raw)] if raw is not None else None
            elif kind == "inlineStr":
                node = c.find(_q("is"))
                text = _unescape("".join(t.text or "" for t in node.iter(_q("t")))) if node is not None else None
            elif kind == "str":
                text = raw or ""
            elif kind == "b":
                text = None if raw is None else ("True" if raw.strip() == "1" else "False")
            elif kind == "e":
                text = None
            elif kind == "d":
                text = raw.replace("T", " ") if raw else None
            else:
                text = None if raw is None else _number_text(raw, int(c.get("s", "0")) in date_styles)
            if c.find(_q("f")) is not None and kind != "e":
                kind = "formula"
            if text is not None and text in MISSING_TEXTS:
                text = None
            yield row_no, _column_index(c.get("r", "A")), kind, text
        row.clear()


def decode_sheet_rows(data: bytes, width: int) -> dict[int, list[str | None]]:
    """Data rows of the first sheet by sheet row (header row dropped), ``width``
    cells each, bound by position; rows without any value are skipped."""
    rows: dict[int, list[str | None]] = {}
    for row_no, col, _, text in decode_cells(data):
        if col < width:
            rows.setdefault(row_no, [None] * width)[col] = text
    header = min(rows, default=None)
    return {r: rows[r] for r in sorted(rows) if r != header and any(v is not None for v in rows[r])}


# Tasks for each core when workbooks are spread over a cluster.
TASKS_PER_CORE = 4


def _spread(files: DataFrame) -> DataFrame:
    """Files are small and slow to decode, so they are dealt out one by one."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE, "path")


def workbook_rows(files: DataFrame, schema: StructType = CUSTOMERS_SOURCE_SCHEMA) -> DataFrame:
    """The first sheet's rows of every workbook in ``files`` (``path``,
    ``content``), all text, columns named by ``schema`` and bound by position,
    plus the ``path`` and the ``sheet_row``."""
    names = schema.names

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = decode_sheet_rows(bytes(content), len(names))
                rows = [[*cells, path, row] for row, cells in found.items()]
                yield pd.DataFrame(rows, columns=[*names, "path", "sheet_row"], dtype=object)

    out = StructType([*schema.fields, StructField("path", StringType()), StructField("sheet_row", IntegerType())])
    return _spread(files.select("path", "content")).mapInPandas(decode, out)


def read_workbooks(spark: SparkSession, path: str, schema: StructType = CUSTOMERS_SOURCE_SCHEMA) -> DataFrame:
    """Rows of every workbook matched by ``path`` (a file, folder or glob), as
    ``workbook_rows`` gives them, without the sheet row."""
    return workbook_rows(spark.read.format("binaryFile").load(path), schema).drop("sheet_row")


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = [
            (path, r, c + 1, kind, text)
            for path, content in zip(batch["path"], batch["content"])
            for r, c, kind, text in decode_cells(bytes(content))
        ]
        yield pd.DataFrame(out, columns=[f.name for f in CELL_SCHEMA.fields], dtype=object)


def workbook_cells(files: DataFrame) -> DataFrame:
    """Every stored cell of the first sheet of each workbook in ``files``: its
    row, 1-based column, cell type and landed text."""
    return _spread(files.select("path", "content")).mapInPandas(_cells_of_files, CELL_SCHEMA)
