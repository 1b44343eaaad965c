"""Load text exports that differ in delimiter, quote character and header row.

The first lines of each file are read with every combination of delimiter and
quote. The one that gives rows of equal width, with no quote characters left over
at the edges of values, is the file's format. Files of one format are then read
by one Spark reader, however many there are.
"""

from __future__ import annotations

import csv
import io
import logging
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.text import parse_money

log = logging.getLogger(__name__)

DELIMITERS = (",", ";", "\t", "|")
QUOTES = ('"', "'")
#: Lines of each file that its format is recognised from.
SAMPLE_LINES = 200
#: Share of rows that must have the commonest width.
REGULAR = 0.95


class Format(NamedTuple):
    """`quote` is None if no value is quoted; `header` has the column names if the file begins with them."""

    delimiter: str
    quote: str | None
    header: tuple[str, ...] | None


def _is_number(text: str) -> bool:
    try:
        float(text)
    except ValueError:
        return False
    return True


def _header(rows: list[list[str]]) -> tuple[str, ...] | None:
    """The first row if it names columns: different texts, none a number, above a column of numbers."""
    first, rest = rows[0], rows[1:]
    if len(set(first)) < len(first) or not all(first) or any(map(_is_number, first)):
        return None
    columns = [[x for x in column if x] for column in zip(*rest, strict=True)]
    return tuple(first) if any(column and all(map(_is_number, column)) for column in columns) else None


def recognise_format(lines: list[str], complete: bool = False) -> Format | None:
    """The format of a file that begins with `lines`; None if no combination fits.

    Unless `complete`, the last row may be cut off and isn't counted.
    """
    text, best = "\n".join(lines), (0.0, None)
    for delimiter, quote in product(DELIMITERS, QUOTES):
        try:
            rows = [row for row in csv.reader(io.StringIO(text), delimiter=delimiter, quotechar=quote) if row]
        except csv.Error:
            continue
        rows = rows if complete else rows[:-1]
        width, usual = Counter(map(len, rows)).most_common(1)[0] if rows else (0, 0)
        if width < 2 or usual < REGULAR * len(rows):
            continue
        values = [x for row in rows for x in row if x]
        stray = sum(x[0] in QUOTES and x[-1] == x[0] for x in values) / max(1, len(values))
        score = usual / len(rows) - stray + width / 1000
        if score > best[0]:
            quoted = any(line.startswith(quote) or delimiter + quote in line for line in lines)
            best = score, Format(delimiter, quote if quoted else None, _header([row for row in rows if len(row) == width]))
    return best[1]


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files under `folder`, at any depth."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        path = files.next().getPath()
        if not path.getName().startswith(("_", ".")):
            found.append(path.toString())
    return sorted(found)


def load_exports(spark: SparkSession, files: list[str], columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Rows of all `files` as text, with the format of each row's file, and the files of unknown format.

    `columns` are the names to return: those of a file's header in any order and
    case, or the columns of a file without one in this order. Columns that a file
    lacks are null, as is empty text. `delimiter`, `quote` and `has_header` are added.
    """

    def look(file: str) -> Format | None:
        lines = [r.value for r in spark.read.text(file).head(SAMPLE_LINES)]
        return recognise_format(lines, complete=len(lines) < SAMPLE_LINES)

    with ThreadPoolExecutor(8) as pool:
        formats = dict(zip(files, pool.map(look, files), strict=True))
    unknown = [file for file, found in formats.items() if found is None]
    if unknown:
        log.warning("format not recognised, left out: %s", ", ".join(unknown))
    alike: dict[Format, list[str]] = {}
    for file, found in formats.items():
        if found:
            alike.setdefault(found, []).append(file)
    kind = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.createDataFrame([], f"{kind}, delimiter string, quote string, has_header boolean")
    for (delimiter, quote, header), some in alike.items():
        names = [x.strip().lower() for x in header] if header else columns
        quoting = quote or "\0"  # no value is quoted: no character means a quote
        # Quoted text may hold line breaks, so a file is read by one task.
        found = spark.read.csv(some, schema=", ".join(f"`{c}` string" for c in names), sep=delimiter, quote=quoting, escape=quoting,
                               header=header is not None, multiLine=True, enforceSchema=True)
        texts = [(F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")) if c in names else F.lit(None).cast("string")).alias(c) for c in columns]
        rows = rows.union(found.select(*texts, F.lit(delimiter), F.lit(quote).cast("string"), F.lit(header is not None)))
    return rows, unknown


STOCK_COLUMNS = {"line_no": "bigint", "part_number": "string", "description": "string", "supplier_name": "string", "quantity": "int",
                 "price": "money", "margin": "money", "months_no_sale": "int"}


def load_stock_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stock lines of all text exports under `folder`, typed, with the format of each line's file.

    Files whose format can't be recognised are logged and left out.
    """
    rows, _ = load_exports(spark, list_files(spark, folder), list(STOCK_COLUMNS))
    typed = [(parse_money(F.col(c)) if kind == "money" else F.trim(c).try_cast(kind) if kind != "string" else F.col(c)).alias(c)
             for c, kind in STOCK_COLUMNS.items()]
    return rows.select(*typed, "delimiter", "quote", "has_header")
