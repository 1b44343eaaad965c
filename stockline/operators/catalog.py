"""Bulk catalogue upload: normalisation into a part star and catalogue questions.

The upload holds one row per part with comma-separated makes and models and a
free-form year text.  ``bulk_parts`` keeps the first row (lowest row_id) per
part number; ``bulk_fits`` turns the lists into (part_number, dimension,
value) bridge rows.  Every question below is a composition of semi joins and
per-part aggregates over those two tables, so nothing gathers all parts of a
make or model into one task except the bounded top-k steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockline.functions.joins import attach_small
from stockline.functions.ranking import top_k_per_group
from stockline.functions.stats import exact_quantiles
from stockline.operators.reports import first_word

PART_COLUMNS = ["row_id", "name", "category", "part_number", "description", "additional_details", "quantity",
                "price", "year", "make", "model", "months_no_sale", "cost_per_unit"]


def bulk_parts(upload: DataFrame) -> DataFrame:
    """One row per non-null part number: the row with the lowest row_id."""
    first = F.min_by(F.struct(*[F.col(c) for c in PART_COLUMNS]), F.col("row_id"))
    return upload.filter(F.col("part_number").isNotNull()).groupBy("part_number").agg(first.alias("p")).select(
        *[F.col(f"p.{c}").alias(c) for c in PART_COLUMNS])


def _list_values(c: Column) -> Column:
    return F.filter(F.transform(F.split(c, ","), lambda v: F.trim(v)), lambda v: v != "")


def year_values(c: Column) -> Column:
    """Years named by the text: `a-b` ranges (inclusive, none when descending) and single years."""
    tokens = F.split(F.regexp_replace(c, r"\s", ""), ",")

    def expand(tok):
        start = F.regexp_extract(tok, r"^([0-9]+)-([0-9]+)$", 1)
        end = F.regexp_extract(tok, r"^([0-9]+)-([0-9]+)$", 2)
        is_range = tok.rlike(r"^[0-9]+-[0-9]+$")
        s, e = start.try_cast("int"), end.try_cast("int")
        return (
            F.when(is_range & (e >= s), F.sequence(s, e))
            .when(tok.rlike(r"^[0-9]+$") & tok.try_cast("int").isNotNull(), F.array(tok.try_cast("int")))
            .otherwise(F.array().cast("array<int>"))
        )

    return F.when(c.isNull(), F.array().cast("array<int>")).otherwise(F.flatten(F.transform(tokens, expand)))


def bulk_fits(parts: DataFrame) -> DataFrame:
    """Distinct (part_number, dimension, value) rows for makes, models and years."""
    values = F.concat(
        F.transform(F.coalesce(_list_values(F.col("make")), F.array().cast("array<string>")),
                    lambda v: F.struct(F.lit("make").alias("dimension"), v.alias("value"))),
        F.transform(F.coalesce(_list_values(F.col("model")), F.array().cast("array<string>")),
                    lambda v: F.struct(F.lit("model").alias("dimension"), v.alias("value"))),
        F.transform(year_values(F.col("year")),
                    lambda v: F.struct(F.lit("year").alias("dimension"), v.cast("string").alias("value"))),
    )
    return parts.select("part_number", F.inline(values)).distinct()


def fitment_lists(parts: DataFrame, fits: DataFrame) -> DataFrame:
    """Per part: sorted distinct makes, models and (numerically sorted) years, `, `-joined."""
    dim = F.col("dimension")
    lists = fits.groupBy("part_number").agg(
        F.array_sort(F.collect_set(F.when(dim == "make", F.col("value")))).alias("_makes"),
        F.array_sort(F.collect_set(F.when(dim == "model", F.col("value")))).alias("_models"),
        F.array_sort(F.collect_set(F.when(dim == "year", F.col("value").try_cast("int")))).alias("_years"),
    )

    def joined(c):
        return F.when(F.size(F.col(c)) > 0, F.array_join(F.col(c).cast("array<string>"), ", "))

    return parts.select("part_number").join(lists, ["part_number"], "left").select(
        "part_number", joined("_makes").alias("makes"), joined("_models").alias("models"),
        joined("_years").alias("years"))


def fit_summary(fits: DataFrame) -> DataFrame:
    """Per part: distinct make, model and year counts."""
    dim = F.col("dimension")
    return fits.groupBy("part_number").agg(
        F.count_distinct(F.when(dim == "make", F.col("value"))).alias("make_count"),
        F.count_distinct(F.when(dim == "model", F.col("value"))).alias("model_count"),
        F.count_distinct(F.when(dim == "year", F.col("value"))).alias("year_count"),
    )


def parts_fitting(fits: DataFrame, dimension: str, values: list[str]) -> DataFrame:
    return fits.filter((F.col("dimension") == dimension) & F.col("value").isin(*values)).select(
        "part_number").distinct()


def years_covering(fits: DataFrame, first: int, last: int) -> DataFrame:
    """Parts whose fitted years include every year first..last (relational division by count)."""
    y = F.col("value").try_cast("int")
    in_range = fits.filter((F.col("dimension") == "year") & (y >= first) & (y <= last))
    return in_range.groupBy("part_number").agg(F.count_distinct("value").alias("n")).filter(
        F.col("n") == last - first + 1).select("part_number")


def money(c: Column) -> Column:
    return F.round(c, 2)


def model_fit_price_cut(parts: DataFrame, fits: DataFrame, model: str = "Kestrel", min_price: float = 100.0,
                        min_months: int = 6, cut_pct: float = 10.0) -> DataFrame:
    chosen = parts.join(parts_fitting(fits, "model", [model]), ["part_number"], "left_semi").filter(
        (F.col("price") > min_price) & (F.col("months_no_sale") >= min_months))
    out = chosen.select("part_number", "price", "months_no_sale",
                        money(F.col("price") * (1 - cut_pct / 100.0)).alias("new_price"))
    return out.join(fitment_lists(chosen, fits), ["part_number"], "left")


def two_make_clearance(parts: DataFrame, fits: DataFrame, make_a: str = "Arvane", make_b: str = "Belcor",
                       first_year: int = 2018, last_year: int = 2023, min_price: float = 200.0,
                       max_price: float = 1000.0, min_months: int = 6, cut_pct: float = 15.0) -> DataFrame:
    dim, val = F.col("dimension"), F.col("value")
    y = val.try_cast("int")
    flags = fits.groupBy("part_number").agg(
        F.max((dim == "make") & (val == make_a)).alias("a"),
        F.max((dim == "make") & (val == make_b)).alias("b"),
        F.max((dim == "year") & (y >= first_year) & (y <= last_year)).alias("y"),
    ).filter(F.col("a") & F.col("b") & F.col("y"))
    chosen = parts.join(flags.select("part_number"), ["part_number"], "left_semi").filter(
        F.col("price").between(min_price, max_price) & (F.col("months_no_sale") >= min_months))
    return chosen.select("part_number", "price", "months_no_sale",
                         money(F.col("price") * (1 - cut_pct / 100.0)).alias("new_price"),
                         F.lit(True).alias("clearance"))


def top_expensive_per_make(parts: DataFrame, fits: DataFrame, as_of_year: int = 2026, years: int = 8,
                           k: int = 5) -> DataFrame:
    recent = years_in(fits, as_of_year - years + 1, as_of_year)
    makes = fits.filter(F.col("dimension") == "make").select("part_number", F.col("value").alias("make")).join(
        recent, ["part_number"], "left_semi")
    priced = makes.join(parts.filter(F.col("price").isNotNull()).select("part_number", "price"), ["part_number"])
    ranked = top_k_per_group(priced, ["make"], k, [F.col("price").desc(), F.col("part_number").asc()])
    return ranked.withColumn("make_avg_price", F.avg("price").over(Window.partitionBy("make"))).select(
        "make", "rank", "part_number", "price", "make_avg_price")


def years_in(fits: DataFrame, first: int, last: int) -> DataFrame:
    y = F.col("value").try_cast("int")
    return fits.filter((F.col("dimension") == "year") & (y >= first) & (y <= last)).select("part_number").distinct()


def exact_three_models(parts: DataFrame, fits: DataFrame, models: int = 3, max_price: float = 75.0,
                       min_months: int = 18, step_pct: float = 5.0) -> DataFrame:
    counts = fit_summary(fits).filter(F.col("model_count") == models)
    chosen = parts.join(counts, ["part_number"]).filter(
        (F.col("price") < max_price) & (F.col("months_no_sale") > min_months))
    return chosen.select("part_number", "price", "months_no_sale", F.col("model_count").cast("int"),
                         money(F.col("price") * (1 + step_pct / 100.0 * F.col("model_count"))).alias("new_price"))


def every_year_markdown(parts: DataFrame, fits: DataFrame, first_year: int = 2010, last_year: int = 2024,
                        min_price: float = 500.0, pct_per_month: float = 2.0, max_pct: float = 25.0) -> DataFrame:
    chosen = parts.join(years_covering(fits, first_year, last_year), ["part_number"], "left_semi").filter(
        F.col("price") > min_price)
    months = F.greatest(F.coalesce(F.col("months_no_sale"), F.lit(0)), F.lit(0))
    pct = F.least(F.lit(pct_per_month) * months, F.lit(max_pct)).cast("double")
    return chosen.select("part_number", "price", "months_no_sale", pct.alias("markdown_pct")).withColumn(
        "new_price", money(F.col("price") * (1 - F.col("markdown_pct") / 100.0)))


def category_mean_outliers(parts: DataFrame, factor: float = 1.5, min_months: int = 12) -> DataFrame:
    cat = parts.withColumn("category", first_word(F.col("description"))).filter(F.col("category").isNotNull())
    means = cat.groupBy("category").agg(F.avg("price").alias("category_mean"))
    joined = attach_small(cat, means, ["category"], how="inner")
    chosen = joined.filter((F.col("price") >= factor * F.col("category_mean")) &
                           (F.col("months_no_sale") >= min_months))
    return chosen.select("part_number", "category", "price", "category_mean",
                         money(F.col("category_mean")).alias("new_price"))


DOMESTIC_MAKES = ["Arvane", "Belcor", "Dunmore", "Fenwick", "Halden"]


def domestic_foreign_fit(parts: DataFrame, fits: DataFrame, domestic: list[str] | None = None,
                         min_months: int = 9, keep_pct: float = 80.0) -> DataFrame:
    dom = domestic or DOMESTIC_MAKES
    makes = fits.filter(F.col("dimension") == "make")
    both = makes.groupBy("part_number").agg(
        F.max(F.col("value").isin(*dom)).alias("d"), F.max(~F.col("value").isin(*dom)).alias("f")
    ).filter(F.col("d") & F.col("f")).select("part_number")
    medians = exact_quantiles(parts, "category", "price", [0.5]).select(
        "category", F.col("quantile").alias("category_median"))
    chosen = attach_small(parts.join(both, ["part_number"], "left_semi"), medians, ["category"], how="inner")
    chosen = chosen.filter(F.col("price") > F.col("category_median"))
    new_price = F.when(F.col("months_no_sale") >= min_months, money(F.col("price") * keep_pct / 100.0)).otherwise(
        F.col("price"))
    return chosen.select("part_number", "category", "price", "category_median", "months_no_sale",
                         new_price.alias("new_price"))


def is_prime_whole(c: Column) -> Column:
    """True for whole numbers that are prime (trial division up to the square root)."""
    whole = c.isNotNull() & (c == F.floor(c)) & (c >= 2)
    n = c.cast("bigint")
    limit = F.floor(F.sqrt(c)).cast("bigint")
    no_divisor = F.when(n < 4, F.lit(True)).otherwise(
        ~F.exists(F.sequence(F.lit(2).cast("bigint"), F.greatest(limit, F.lit(2).cast("bigint"))),
                  lambda d: n % d == 0))
    return whole & no_divisor


def prime_price_sensor_parts(parts: DataFrame, word: str = "sensor", raise_pct: float = 7.5) -> DataFrame:
    pn = F.col("part_number")
    chosen = parts.filter(pn.rlike("[A-Za-z]") & pn.rlike("[0-9]") &
                          F.lower(F.col("description")).contains(word.lower()) & is_prime_whole(F.col("price")))
    return chosen.select("part_number", "price", money(F.col("price") * (1 + raise_pct / 100.0)).alias("new_price"))


def full_coverage_popularity(parts: DataFrame, fits: DataFrame, first_year: int = 2000, last_year: int = 2024,
                             min_price: float = 150.0) -> DataFrame:
    chosen = parts.join(years_covering(fits, first_year, last_year), ["part_number"], "left_semi").filter(
        F.col("price") > min_price)
    # Faulty uploads hold -1 months without sale, for which there is no popularity.
    with_counts = chosen.join(fit_summary(fits), ["part_number"], "left")
    model_count = F.coalesce(F.col("model_count"), F.lit(0)).cast("int")
    return with_counts.select("part_number", "price", model_count.alias("model_count"), "months_no_sale",
                              F.try_divide(model_count, F.lit(1) + F.col("months_no_sale")).alias("popularity"))


def make_model_pairs(fits: DataFrame) -> DataFrame:
    """(part_number, make, model) for every fitted make with every fitted model of the same part.

    The upload does not link makes to models, so a part's pairs are the product
    of its own two lists (bounded by the lists of that one row).
    """
    makes = fits.filter(F.col("dimension") == "make").select("part_number", F.col("value").alias("make"))
    models = fits.filter(F.col("dimension") == "model").select("part_number", F.col("value").alias("model"))
    return makes.join(models, ["part_number"])


def top_model_parts_per_make(parts: DataFrame, fits: DataFrame, k: int = 10) -> DataFrame:
    pairs = make_model_pairs(fits)
    counts = pairs.groupBy("make", "model").agg(F.count(F.lit(1)).alias("n"))
    best = top_k_per_group(counts, ["make"], 1, [F.col("n").desc(), F.col("model").asc()], rank_col="_r").select(
        "make", "model")
    members = pairs.join(best, ["make", "model"], "left_semi").join(
        parts.select("part_number", "price"), ["part_number"])
    ranked = top_k_per_group(members, ["make"], k,
                             [F.col("price").desc_nulls_last(), F.col("part_number").asc()])
    return ranked.select("make", "model", "rank", "part_number", "price")


def multi_fit_price_gap(parts: DataFrame, fits: DataFrame, min_pairs: int = 5) -> DataFrame:
    counts = fit_summary(fits).withColumn("pair_count", (F.col("make_count") * F.col("model_count")).cast("int"))
    with_pairs = parts.join(counts.select("part_number", "pair_count"), ["part_number"], "left").withColumn(
        "pair_count", F.coalesce(F.col("pair_count"), F.lit(0)))
    single = with_pairs.filter(F.col("pair_count") == 1).agg(F.avg("price").alias("m")).first()["m"]
    mean = F.lit(single).cast("double")
    return with_pairs.filter(F.col("pair_count") > min_pairs).select(
        "part_number", "pair_count", "price", mean.alias("single_fit_mean_price"),
        (F.col("price") - mean).alias("price_gap"))


def strip_markdown_bold(c: Column) -> Column:
    """`**text**` (text without `*` or newline) becomes text; all else unchanged."""
    return F.regexp_replace(c, r"\*\*([^*\n]+)\*\*", "$1")


def search_parts(parts: DataFrame, fits: DataFrame, search_text: str, fit_year: int | None = None) -> DataFrame:
    """Parts whose number or name contains the text (case-insensitive, literal), optionally fitting a year.

    The search text and year enter the plan only as literal values, never as
    SQL text, so quotes, semicolons or SQL words are ordinary characters.
    """
    needle = F.lower(F.lit(search_text))
    hit = F.coalesce(F.lower(F.col("part_number")).contains(needle), F.lit(False)) | F.coalesce(
        F.lower(F.col("name")).contains(needle), F.lit(False))
    chosen = parts.filter(hit)
    if fit_year is not None:
        year_fits = fits.filter((F.col("dimension") == "year") & (F.col("value") == F.lit(str(int(fit_year)))))
        chosen = chosen.join(year_fits.select("part_number"), ["part_number"], "left_semi")
    ratio = F.when(F.col("cost_per_unit") != 0, F.col("price") / F.col("cost_per_unit"))
    return chosen.select("part_number", "name", "price", ratio.alias("price_per_unit_cost"))


def integrity_issues(parts: DataFrame) -> DataFrame:
    """Parts whose price or months without sale is negative, with the reason."""
    price_bad = F.col("price") < 0
    months_bad = F.col("months_no_sale") < 0
    issue = F.concat_ws(", ", F.when(price_bad, F.lit("negative price")),
                        F.when(months_bad, F.lit("negative months_no_sale")))
    return parts.filter(price_bad | months_bad).select("part_number", "price", "months_no_sale",
                                                       issue.alias("issue"))
