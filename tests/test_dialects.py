"""Formats of text exports are recognised from their first lines, and mixed files load together."""

import csv
import os

import pytest

from stockline.sources.dialects import Format, list_files, load_exports, recognise_format

# Made-up stock lines with signs that other formats use.
ROWS = [["1", "A-1", "Driver's seat; left", "2.50"], ["2", "B|2", 'hose 3/4" wide, black', ""], ["3", "", "two\nlines", "1,200.00"], ["4", "D4", "plain", "7"]]
NAMES = ["line_no", "part", "description", "price"]


def written(path, delimiter, quote, header):
    with open(path, "w", newline="") as file:
        if header:
            file.write(delimiter.join(NAMES) + "\n")
        for number, *texts in ROWS:
            file.write(delimiter.join([number, *(quote + x.replace(quote, 2 * quote) + quote if x else "" for x in texts)]) + "\n")


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
@pytest.mark.parametrize("quote", ['"', "'"])
@pytest.mark.parametrize("header", [True, False])
def test_recognised(scratch, delimiter, quote, header):
    written(f"{scratch}/x.csv", delimiter, quote, header)
    with open(f"{scratch}/x.csv") as file:
        assert recognise_format(file.read().splitlines(), complete=True) == Format(delimiter, quote, tuple(NAMES) if header else None)


def test_plain_and_unknown_formats():
    assert recognise_format(["a;b", "1;x y", "2;z"], complete=True) == Format(";", None, ("a", "b"))
    assert recognise_format(["just some text", "and more"], complete=True) is None and recognise_format([]) is None


def test_mixed_files_load_together(spark, scratch):
    os.makedirs(f"{scratch}/in/deep")
    written(f"{scratch}/in/a.csv", ";", "'", True)
    written(f"{scratch}/in/deep/b.csv", "\t", '"', False)
    with open(f"{scratch}/in/c.txt", "w") as file:
        csv.writer(file).writerow(["no table"])
    rows, unknown = load_exports(spark, list_files(spark, f"{scratch}/in"), NAMES)
    assert [os.path.basename(x) for x in unknown] == ["c.txt"]
    expected = [tuple(x or None for x in row) for row in ROWS]
    got = {}
    for r in rows.collect():
        got.setdefault((r.delimiter, r.quote, r.has_header), []).append(tuple(r)[:4])
    assert {k: sorted(v) for k, v in got.items()} == {(";", "'", True): expected, ("\t", '"', False): expected}
