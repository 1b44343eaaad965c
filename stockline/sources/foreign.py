"""Part lists of other dealer systems, whose CSV headers differ from ours.

A header is taken apart into words, short forms are written out, and the column
whose description shares most words with it gets it: `Unit Cost` is a cost,
`Unit Price` a price. Only header names are looked at on the driver; Spark reads
and types the rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.text import squeeze_ws

#: Short forms in headers of stock lists, written out.
SHORT_FORMS = {
    "desc": "description",
    "mfr": "manufacturer",
    "mns": "months no sale",
    "no": "number",
    "num": "number",
    "oh": "on hand",
    "pn": "part number",
    "qty": "quantity",
    "yr": "year",
}
#: Phrases that say what a column of ours holds. A header must have all words of one of them.
MEANINGS = {
    "part_number": ["part number", "item number", "stock code", "sku"],
    "description": ["description", "item name", "part name"],
    "cost_per_unit": ["cost", "unit cost", "purchase price", "dealer net"],
    "quantity": ["quantity", "on hand", "quantity on hand", "units in stock", "stock"],
    "price": ["price", "unit price", "retail price", "list price", "value"],
    "months_no_sale": ["months no sale", "months without sale", "months since sale", "months unsold"],
    "supplier_name": ["supplier", "supplier name", "manufacturer", "vendor", "brand"],
    "model": ["model"],
    "year": ["year", "model year"],
}
OPTIONAL = {"model", "year"}
NUMBERS = {"quantity": "double", "price": "double", "months_no_sale": "int", "cost_per_unit": "double"}
STANDARD_COLUMNS = ["name", "category", "part_number", "description", "additional_details", "quantity", "price",
                    "year", "make", "model", "months_no_sale", "cost_per_unit"]


def header_words(header: str) -> set[str]:
    """Lower-case words of a header; dots only shorten (`O.H.`), other signs and a capital after a small letter separate."""
    spaced = re.sub(r"(?<=[a-z])(?=[A-Z])|[\W_]+", " ", header.replace(".", ""))
    return set(" ".join(SHORT_FORMS.get(word, word) for word in spaced.lower().split()).split())


def match_headers(headers: list[str]) -> dict[str, str]:
    """The file's header for each standard column; a column that must be there and isn't is an error.

    The longest phrase that a header holds decides its column. If several headers
    fit one column, the one with the longest phrase wins, then the one with the
    fewest other words, then the first.
    """
    fits: dict[str, tuple] = {}
    for place, header in enumerate(headers):
        words = header_words(header)
        size, column = max(((len(phrase.split()), column) for column, phrases in MEANINGS.items() for phrase in phrases
                            if words.issuperset(phrase.split())), default=(0, None), key=lambda fit: fit[0])
        if column:
            fits[column] = min(fits.get(column, (0,)), (-size, len(words), place, header))
    absent = [column for column in MEANINGS if column not in fits and column not in OPTIONAL]
    if absent:
        raise ValueError(f"no header for {', '.join(absent)} among {', '.join(headers)}")
    return {column: fits[column][-1] for column in MEANINGS if column in fits}


def map_foreign_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files under ``path`` into the standard part columns.

    ``types_ok`` marks rows whose quantity and price are numbers or missing.
    Supplier stands for category and make; columns the file lacks are empty.
    """
    raw = spark.read.option("header", True).csv(path)
    text = {column: F.col(f"`{header}`") for column, header in match_headers(raw.columns).items()}
    number = {column: F.trim(text[column]).try_cast(kind) for column, kind in NUMBERS.items()}
    readable = [text[c].isNull() | number[c].isNotNull() for c in ("quantity", "price")]
    first_words = F.slice(F.split(squeeze_ws(F.coalesce(text["description"], F.lit("No description"))), " "), 1, 5)
    values = text | number | {
        "name": F.concat(F.array_join(first_words, " "), F.lit(" - "), text["part_number"]),
        "category": text["supplier_name"],
        "make": text["supplier_name"],
    }
    return raw.select(*[values.get(c, F.lit("")).alias(c) for c in STANDARD_COLUMNS], (readable[0] & readable[1]).alias("types_ok"))
