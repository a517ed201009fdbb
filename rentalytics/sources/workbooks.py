"""Bulk ingest of spreadsheet workbooks (.xlsx) into typed rows.

Spark has no spreadsheet source, so the files are read as binary rows
(``binaryFile``) and decoded inside the tasks with the standard library:
a workbook is a zip of XML parts. Each task decodes its own files, so a folder
of daily exports is decoded in parallel; only the first sheet is read, its
first row being the header. Rows are read as a stream, so a long sheet is never held whole. Values are matched to the declared schema by
header name and cast there; a missing column is null.
"""

from __future__ import annotations

import sys

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import cache
from itertools import islice
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run in Python workers; ship them by value so the
# workers need only the installed libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Day zero of spreadsheet date serial numbers.
SERIAL_EPOCH = datetime(1899, 12, 30)
MISSING = ("", "NA", "NaN")
ROWS_AT_ONCE = 10_000
ISO_TIME = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{6})?")


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rel_id = sheet.get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook without a first sheet")


def _sheet_rows(sheet: IO[bytes], shared: list[str]) -> Iterator[list]:
    row_tag, cell_tag, value_tag, text_tag = (f"{NS['m']} {t}" for t in ("row", "c", "v", "t"))
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    rows, values, text, column, kind = [], {}, [], 0, "n"

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal column, kind
        if tag == cell_tag:
            column, kind = _column_index(attributes["r"].rstrip("0123456789")), attributes.get("t", "n")
            text.clear()
        elif tag == (text_tag if kind == "inlineStr" else value_tag):
            parser.CharacterDataHandler = text.append
        elif tag == row_tag:
            values.clear()

    def end(tag: str) -> None:
        parser.CharacterDataHandler = None
        if tag == cell_tag:
            value = "".join(text)
            if kind == "inlineStr":
                values[column] = value
            elif not value:
                values[column] = None
            elif kind == "s":
                values[column] = shared[int(value)]
            elif kind == "b":
                values[column] = value == "1"
            else:
                values[column] = value if kind in ("str", "e") else float(value)
        elif tag == row_tag:
            rows.append([values.get(i) for i in range(max(values) + 1)] if values else [])

    parser.StartElementHandler, parser.EndElementHandler = start, end
    while data := sheet.read(1 << 18):
        parser.Parse(data)
        yield from rows
        rows.clear()
    parser.Parse(b"", True)


def workbook_rows(content: bytes) -> Iterator[list]:
    """Rows of the first sheet as lists of raw cell values (str, float, bool, None), one after the other."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t"))
                      for si in root.findall("m:si", NS)]
        with z.open(_first_sheet_path(z)) as sheet:
            yield from _sheet_rows(sheet, shared)


def decode_workbook(content: bytes) -> list[list]:
    """All rows of :func:`workbook_rows`."""
    return list(workbook_rows(content))


def _timestamp(value) -> datetime:
    if isinstance(value, float):
        return SERIAL_EPOCH + timedelta(days=value)
    if ISO_TIME.fullmatch(value):
        return datetime.fromisoformat(value)
    time = pd.Timestamp(value)
    return time if time.tzinfo is None else time.tz_convert("UTC").tz_localize(None)


def _text(value) -> str:
    return str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)


def _converter(dtype: T.DataType) -> Callable:
    if isinstance(dtype, T.TimestampType):
        return _timestamp
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return lambda value: int(float(value))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float
    if isinstance(dtype, T.BooleanType):
        return lambda value: value if isinstance(value, bool) else str(value).strip().lower() in ("true", "1")
    return _text


def _decoder(schema: T.StructType):
    converters = {f.name: _converter(f.dataType) for f in schema.fields}

    def column(rows: list[list], i: int | None, convert: Callable) -> list:
        if i is None:
            return [None] * len(rows)
        raw = [row[i] if i < len(row) else None for row in rows]
        return [None if v is None or (isinstance(v, str) and v.strip() in MISSING) else convert(v) for v in raw]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for pdf in batches for c in pdf["content"]):
            rows = workbook_rows(bytes(content))
            index = {str(h).strip(): i for i, h in enumerate(next(rows, [])) if h is not None and str(h).strip()}
            filled = (row for row in rows if row.count(None) < len(row))
            while part := list(islice(filled, ROWS_AT_ONCE)):
                yield pd.DataFrame({n: column(part, index.get(n), f) for n, f in converters.items()})

    return decode


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Typed rows of every workbook in ``folder`` matching ``pattern``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .option("recursiveFileLookup", "true").load(folder).select("content"))
    parts = max(1, spark.sparkContext.defaultParallelism)
    # One row per file: spread the files so that every core decodes some.
    files = files.repartition(parts)
    decoded = files.mapInPandas(_decoder(schema), schema)
    return decoded.select(*[F.col(f.name) for f in schema.fields])
