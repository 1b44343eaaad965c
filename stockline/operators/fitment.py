"""Supplier fitment sheets: parse fitment text into part x make x model x year rows.

Each fitment line such as ``2018-2021 Make Model`` or ``Model - 2015`` gives
year tokens (``20xx`` or ``20xx-20xx``) and, after removing those and the
brand, a model name.  Everything is expressed with array functions over the
row, then exploded; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.functions.text import sentence_case, strip_ws, title_case

# A model year of this century, alone or as a range: "2018" or "2018-2021".
YEAR_TOKEN = r"\b(20\d{2}(?:-20\d{2})?)\b"

VARIOUS = "Various"

FITMENT_COLUMNS = ["part_number", "name", "brand", "price", "quantity", "make", "model", "year", "description",
                   "photos"]


def _line_model(line: Column, brand: Column) -> Column:
    no_years = strip_ws(F.regexp_replace(line, YEAR_TOKEN, ""))
    no_brand = F.when(F.lower(no_years).contains(F.lower(brand)), strip_ws(F.replace(no_years, brand, F.lit(""))))
    return F.coalesce(no_brand, no_years)


def parse_fitment(fitment: Column, brand: Column) -> tuple[Column, Column]:
    """(models, year tokens) of a fitment text; empty arrays when text or brand is null."""
    lines = F.split(fitment, "\n")
    models = F.transform(lines, lambda l: strip_ws(F.replace(_line_model(l, brand), F.lit("-"), F.lit(""))))
    models = F.filter(models, lambda m: m != "")
    years = F.flatten(F.transform(lines, lambda l: F.regexp_extract_all(l, F.lit(YEAR_TOKEN), 1)))
    valid = fitment.isNotNull() & brand.isNotNull()
    empty = F.array().cast("array<string>")
    return F.when(valid, models).otherwise(empty), F.when(valid, years).otherwise(empty)


def expand_year_token(tok: Column) -> Column:
    """`a-b` -> a..b as text (none when b < a); anything else -> itself."""
    a = F.split(tok, "-").getItem(0).cast("int")
    b = F.split(tok, "-").getItem(1).cast("int")
    rng = F.when(b >= a, F.transform(F.sequence(a, b), lambda y: y.cast("string"))).otherwise(
        F.array().cast("array<string>"))
    return F.when(tok.contains("-"), rng).otherwise(F.array(tok))


def fitment_rows(sheet: DataFrame) -> DataFrame:
    """Distinct rows of part, make, model and year (text) with display columns."""
    models, years = parse_fitment(F.col("fitment"), F.col("brand"))
    various = F.array(F.lit(VARIOUS))
    shaped = sheet.filter(
        F.col("part_number").isNotNull() & (F.col("part_number") != "") & (F.col("part_number") != "Unknown")
    ).select(
        "part_number",
        sentence_case(F.col("name")).alias("name"),
        title_case(F.col("brand")).alias("brand"),
        F.col("msrp_price").alias("price"),
        "quantity",
        F.col("brand").alias("make"),
        F.when(F.size(models) > 0, models).otherwise(various).alias("_models"),
        F.when(F.size(years) > 0, F.flatten(F.transform(years, expand_year_token))).when(
            F.size(years) == 0, various).alias("_years"),
        strip_ws(F.concat_ws(" ", F.coalesce(F.col("notes"), F.col("name")), F.col("name"),
                             F.col("additional_notes"))).alias("description"),
        "photos",
    )
    exploded = shaped.select(*[c for c in shaped.columns if not c.startswith("_")],
                             F.explode("_models").alias("model"), "_years")
    exploded = exploded.select(*[c for c in exploded.columns if c != "_years"],
                               F.explode("_years").alias("year"))
    return exploded.withColumn("model", title_case(F.col("model"))).select(*FITMENT_COLUMNS).distinct()


def stable_id(*cols: Column) -> Column:
    """Deterministic 64-bit id of a natural key (same key, same id, in every run)."""
    return F.xxhash64(*cols)


def fitment_star(rows: DataFrame) -> dict[str, DataFrame]:
    """parts, photos, models, years and the part-model-year bridge, keyed by stable ids."""
    parts = rows.select("part_number", "name", "brand", "price", "quantity", "description", "photos").distinct()
    parts = parts.withColumn("part_id", stable_id(F.col("part_number"), F.col("name"), F.col("description")))
    photos = parts.select("part_id", F.explode(F.split(F.col("photos"), ",")).alias("photo_url")).select(
        "part_id", F.trim("photo_url").alias("photo_url")).filter(F.col("photo_url") != "").distinct()
    models = rows.select("make", "model").distinct().withColumn(
        "model_id", stable_id(F.col("make"), F.col("model")))
    years = rows.select("year").distinct().withColumn("year_id", stable_id(F.col("year")))
    keyed = rows.withColumn("part_id", stable_id(F.col("part_number"), F.col("name"), F.col("description")))
    bridge = keyed.select(
        "part_id", stable_id(F.col("make"), F.col("model")).alias("model_id"),
        stable_id(F.col("year")).alias("year_id"),
    ).distinct()
    return {"parts": parts.drop("photos"), "photos": photos, "models": models, "years": years,
            "model_year": bridge}
