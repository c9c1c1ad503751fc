"""Spreadsheet workbooks as tables.

:func:`scan_workbooks` decodes a folder of ``.xlsx``/``.xlsm`` files into one long table of cells,
one row per non-empty cell of the named sheets: ``source, sheet, row_idx, col_idx, kind, value``
(zero-based positions; ``kind`` is ``number``, ``text``, ``datetime`` or ``bool``). Files are listed
and read by Spark's ``binaryFile`` source, so they spread over tasks; each file is decoded inside
its task with ``zipfile`` and ``xml.etree`` (shared and inline strings, cached formula results and
date styles). A single workbook is one file and is decoded by one task.

:func:`workbook_freshness` gives each workbook's last update: the document's own modified date,
else the file time.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.functions.formats import br_date

CELL_SCHEMA = "source string, sheet string, row_idx int, col_idx int, kind string, value string"
FILE_SCHEMA = f"{CELL_SCHEMA}, doc_modified timestamp_ntz, problem string"
PROPERTIES_SCHEMA = "source string, doc_modified timestamp_ntz, file_mtime timestamp_ntz, size_bytes bigint"

_NS = {"dcterms": "http://purl.org/dc/terms/"}
# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | {45, 46, 47}
EXCEL_EPOCH, EXCEL_EPOCH_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)
# What damaged, protected or foreign files raise when they are opened as a workbook.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, AttributeError, StopIteration, TypeError,
              EOFError, RuntimeError, NotImplementedError, OSError, struct.error)


def _place(ref: str | None, row: int, col: int) -> tuple[int, int]:
    """Zero-based row and column of a cell named like ``AB12``; the given ones if it has no name."""
    if not ref:
        return row, col
    letters, number = re.match(r"([A-Z]+)([0-9]+)$", ref).groups()
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return int(number) - 1, n - 1


def _text(node: ET.Element) -> str:
    """Text of a string item, whole or in formatted pieces, without pronunciation marks."""
    return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in node.findall(path))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("{*}si")]


def shows_date(code: str) -> bool:
    """Whether a number format shows a date or time. Quoted or escaped text, colours, currency signs
    and conditions don't count; hours, minutes or seconds in brackets (elapsed time) do."""
    code = re.sub(r'"[^"]*"|[\\_*].', "", code)
    if re.search(r"\[(h+|m+|s+)\]", code, re.I):
        return True
    return bool(re.search(r"[dmyhs]", re.sub(r"\[[^\]]*\]", "", code), re.I))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("{*}numFmts/{*}numFmt")}
    formats = [int(xf.get("numFmtId", "0")) for xf in root.findall("{*}cellXfs/{*}xf")]
    return {i for i, fmt in enumerate(formats) if fmt in BUILTIN_DATE_FORMATS or shows_date(custom.get(fmt, ""))}


def _sheet_paths(z: zipfile.ZipFile, book: ET.Element) -> dict[str, str]:
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("{*}Relationship")}
    out = {}
    for sheet in book.findall("{*}sheets/{*}sheet"):
        relation = next(value for name, value in sheet.attrib.items() if name.endswith("}id"))
        path = target[relation].lstrip("/")
        out[sheet.get("name")] = path if path.startswith("xl/") else f"xl/{path}"
    return out


def _epoch(book: ET.Element) -> dt.datetime:
    properties = book.find("{*}workbookPr")
    since_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return EXCEL_EPOCH_1904 if since_1904 else EXCEL_EPOCH


def _serial_text(number: float, epoch: dt.datetime = EXCEL_EPOCH) -> str:
    if epoch == EXCEL_EPOCH and 1 <= number < 60:
        number += 1  # this date system has a 29 February 1900
    return (epoch + dt.timedelta(seconds=round(number * 86400))).isoformat(timespec="seconds")


def decode_workbook(source: str, content: bytes, sheets: Sequence[str] | None = None) -> list[tuple]:
    """Cells of one workbook file as (source, sheet, row_idx, col_idx, kind, value) tuples.

    Formulas count by their stored result. Cells with an error or no stored value are left out.
    """
    rows: list[tuple] = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        date_styles = _date_styles(z)
        book = ET.fromstring(z.read("xl/workbook.xml"))
        epoch = _epoch(book)
        for name, path in _sheet_paths(z, book).items():
            if sheets is not None and name not in sheets:
                continue
            row = -1
            for line in ET.fromstring(z.read(path)).iterfind("{*}sheetData/{*}row"):
                row, col = int(line.get("r", row + 2)) - 1, -1
                for c in line.iterfind("{*}c"):
                    row, col = _place(c.get("r"), row, col + 1)
                    found = _value(c, strings, date_styles, epoch)
                    if found:
                        rows.append((source, name, row, col, *found))
    return rows


def _value(cell: ET.Element, strings: list[str], date_styles: set[int], epoch: dt.datetime) -> tuple[str, str] | None:
    """Kind and value of a cell, if it has any."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return "text", "" if inline is None else _text(inline)
    value = cell.findtext("{*}v")
    if not value or kind == "e":
        return None
    if kind in ("s", "str"):
        return "text", strings[int(value)] if kind == "s" else value
    if kind == "b":
        return "bool", "true" if value in ("1", "true") else "false"
    if kind == "d":
        return "datetime", dt.datetime.fromisoformat(value).replace(tzinfo=None).isoformat(timespec="seconds")
    if int(cell.get("s", "0")) in date_styles:
        try:
            return "datetime", _serial_text(float(value), epoch)
        except OverflowError:  # beyond the calendar: no date can be shown
            pass
    return "number", value


def document_modified(content: bytes) -> dt.datetime | None:
    """The ``dcterms:modified`` time stored in a workbook, if any (zone dropped)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        if "docProps/core.xml" not in z.namelist():
            return None
        try:
            text = ET.fromstring(z.read("docProps/core.xml")).findtext("dcterms:modified", "", _NS)
            return dt.datetime.fromisoformat(text.strip()).replace(tzinfo=None)
        except (ET.ParseError, ValueError):  # no date, or none that can be read
            return None


def _ship_to_workers() -> None:
    """Send this module's functions to Python workers by value, so tasks need no import path."""
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _root(spark: SparkSession, folder: str) -> str:
    """``folder`` as Spark writes it in the paths of the files below it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _below(path: str, root: str) -> str:
    """The path of a file below ``root``; its name if ``root`` is the file itself."""
    return path.removeprefix(root).lstrip("/") or path.rsplit("/", 1)[-1]


def _binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xls[xm]").load(folder)
    )


def scan_workbooks(spark: SparkSession, folder: str, sheets: Sequence[str] | None = None) -> DataFrame:
    """One row per non-empty cell of the named sheets (all sheets when None) of every workbook
    under ``folder``; ``source`` is the file's path below it."""
    wanted = list(sheets) if sheets is not None else None
    root = _root(spark, folder)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                cells = decode_workbook(_below(path, root), bytes(content), wanted)
                yield pd.DataFrame(cells, columns=["source", "sheet", "row_idx", "col_idx", "kind", "value"])

    _ship_to_workers()
    files = _binary_files(spark, folder).select("path", "content")
    return files.mapInPandas(decode, CELL_SCHEMA)


def decode_files(files: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Cells of the workbook files (``path``, ``content``), as :func:`scan_workbooks` gives them but
    without empty texts.

    One more row for each file, without a sheet, holds the document's modified date, or the
    ``problem`` that makes the file unreadable; such a file has no cells.
    """
    wanted = list(sheets) if sheets is not None else None
    columns = ["source", "sheet", "row_idx", "col_idx", "kind", "value"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                cells, modified, problem = [], None, None
                try:
                    cells = [cell for cell in decode_workbook(path, bytes(content or b""), wanted) if cell[-1]]
                    modified = document_modified(bytes(content))
                except UNREADABLE as error:
                    problem = f"{type(error).__name__}: {error}"
                whole = pd.DataFrame([*cells, (path, None, None, None, None, None)], columns=columns)
                whole["row_idx"], whole["col_idx"] = whole["row_idx"].astype("Int32"), whole["col_idx"].astype("Int32")
                last = [None] * len(cells)
                yield whole.assign(doc_modified=pd.Series([*last, modified], dtype="datetime64[us]"),
                                   problem=pd.Series([*last, problem], dtype=object))

    _ship_to_workers()
    return files.select("path", "content").mapInPandas(decode, FILE_SCHEMA)


def workbook_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook file: the document's modified time, the file time and the size."""
    root = _root(spark, folder)

    def props(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "source": [_below(p, root) for p in batch["path"]],
                "doc_modified": [document_modified(bytes(c)) for c in batch["content"]],
                "file_mtime": pd.to_datetime(batch["modificationTime"]).dt.tz_localize(None),
                "size_bytes": batch["length"],
            })

    _ship_to_workers()
    files = _binary_files(spark, folder).select("path", "content", "modificationTime", "length")
    return files.mapInPandas(props, PROPERTIES_SCHEMA)


def workbook_freshness(workbooks: DataFrame) -> DataFrame:
    """Last update of every workbook: document modified date, else file time, else NULL; with
    ``dd/MM/yyyy`` text ('N/A' when unknown)."""
    last = F.coalesce(F.col("doc_modified"), F.col("file_mtime"))
    return workbooks.select(
        "source", "subject", last.alias("last_update"), br_date(last, "N/A").alias("last_update_text"))
