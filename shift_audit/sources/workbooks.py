"""Export workbooks (.xlsx) decoded into sheet cells on the executors.

A folder of exports is read with Spark's ``binaryFile`` source, so each file
is one row that lands on some executor; ``mapInPandas`` decodes the first
sheet of each file there and emits one row per sheet row: ``file_name``,
``sheet_row`` (1-based) and ``cells``, the cell texts left to right with
null for an absent cell. Work spreads across files; one file is decoded by
one task, streaming its sheet XML rather than building the whole tree.

Only what exports use is read: shared and inline strings, plain values,
booleans and date-formatted numbers, which become ``yyyy-MM-dd HH:mm:ss`` texts.
Other numbers stay as the text stored in the sheet. A file that cannot be read
stops nothing: it yields one row that names the error.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Decoding runs in Python tasks; shipping this module by value means
# executors need only the standard library and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = "file_name string, sheet_row int, cells array<string>, error string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Built-in number formats that show a date or a time.
_DATE_FORMATS = frozenset((*range(14, 23), *range(45, 48)))
# Quoted text, escaped characters and bracketed parts of a number format.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
# Day 0 of the serial numbers that stand for dates.
_DAY_ZERO = datetime(1899, 12, 30)


def column_index(letters: str) -> int:
    """0-based column of a cell address's letters: A is 0, Z 25, AA 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """Cell style numbers whose number format shows a date."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for f in root.iter(f"{_MAIN}numFmt"):
        if re.search("[dmyhs]", _FORMAT_LITERALS.sub("", f.get("formatCode", "")).lower()):
            dates.add(int(f.get("numFmtId")))
    formats = root.findall(f"{_MAIN}cellXfs/{_MAIN}xf")
    return {str(i) for i, xf in enumerate(formats) if int(xf.get("numFmtId", 0)) in dates}


def _date_text(serial: str) -> str:
    """Date and time of a serial number to the nearest second; the text itself if there is none."""
    try:
        return str(_DAY_ZERO + timedelta(seconds=round(float(serial) * 86_400)))
    except (ValueError, OverflowError):
        return serial


def _dimension_width(ref: str | None) -> int | None:
    """Column count of a ``<dimension ref="A1:Z99">``, if it names a range."""
    if not ref or ":" not in ref:
        return None
    last = _CELL_REF.match(ref.split(":")[1])
    return column_index(last.group(1)) + 1 if last else None


def _row_values(node, strings: list[str], date_styles: set[str]) -> dict[int, str]:
    values: dict[int, str] = {}
    col = -1
    for c in node.iter(f"{_MAIN}c"):
        ref = _CELL_REF.match(c.get("r", ""))
        # A cell without an address follows the one before it.
        col = column_index(ref.group(1)) if ref else col + 1
        kind = c.get("t", "n")
        v = c.find(f"{_MAIN}v")
        if kind == "inlineStr":
            values[col] = _text(c)
        elif v is None:
            continue
        elif kind == "s":
            values[col] = strings[int(v.text)]
        elif kind == "b":
            values[col] = "TRUE" if v.text == "1" else "FALSE"
        elif kind == "n" and v.text and c.get("s") in date_styles:
            values[col] = _date_text(v.text)
        else:
            values[col] = v.text or ""
    return values


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(sheet_row, cells) of the first sheet, cells padded to the sheet's width.

    The width comes from the sheet's declared dimension, so rows stream out
    as they are parsed; a sheet without one is buffered to find its width.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings, date_styles = _shared_strings(book), _date_styles(book)
        number = 0
        width: int | None = None
        pending: list[tuple[int, dict[int, str]]] = []
        with book.open(_first_sheet_path(book)) as sheet:
            for _, node in ElementTree.iterparse(sheet):
                if node.tag == f"{_MAIN}dimension":
                    width = _dimension_width(node.get("ref"))
                    continue
                if node.tag != f"{_MAIN}row":
                    continue
                number = int(node.get("r", number + 1))
                values = _row_values(node, strings, date_styles)
                node.clear()
                if width is not None:
                    yield number, [values.get(i) for i in range(max(width, max(values, default=-1) + 1))]
                else:
                    pending.append((number, values))
        found = max((max(v, default=-1) + 1 for _, v in pending), default=0)
        for number, values in pending:
            yield number, [values.get(i) for i in range(found)]


def decode_batches(batches: Iterator[pd.DataFrame], chunk_rows: int = 10_000) -> Iterator[pd.DataFrame]:
    """Decode each file of each batch, emitting its rows in bounded chunks."""
    columns = ["file_name", "sheet_row", "cells", "error"]
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            chunk, found, error = [], False, None
            try:
                for number, cells in sheet_rows(bytes(content or b"")):
                    found = True
                    chunk.append((name, number, cells, None))
                    if len(chunk) >= chunk_rows:
                        yield pd.DataFrame(chunk, columns=columns)
                        chunk = []
            except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError) as e:
                error = f"not a readable workbook: {e}"
            except (AttributeError, IndexError, KeyError, NotImplementedError, RuntimeError, ValueError) as e:
                error = f"unexpected workbook content: {e!r}"
            if error or not found:
                chunk.append((name, None, None, error or "first sheet is empty"))
            yield pd.DataFrame(chunk, columns=columns)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """First-sheet cells of workbooks given as rows of (file_name, content).

    Columns: file_name, sheet_row, cells, error. A file that cannot be read to
    its end has a row with an ``error`` and no cells, perhaps after good rows.
    """
    return files.select("file_name", "content").mapInPandas(decode_batches, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """(file_name, content) of every workbook under ``folder``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def read_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of every readable workbook under ``folder``; ``decode_workbooks`` also names the others."""
    cells = decode_workbooks(read_workbooks(spark, folder, pattern))
    return cells.filter(F.col("sheet_row").isNotNull()).drop("error")
