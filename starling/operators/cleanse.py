"""Reusable cleansing operators: each takes a DataFrame and column names and
returns a DataFrame with those columns repaired in place (same position).

Random repairs draw from ``starling.functions.draws`` with the row's key, so
they are reproducible under any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.dates import parse_by_layout, parse_iso_date
from starling.functions.draws import uniform, uniform_cents, uniform_choice, uniform_int
from starling.functions.text import clean_name, strip_space
from starling.operators.rows import keep_first


def _replace(df: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Replace (or add) columns, keeping the original column order."""
    kept = [updates[c].alias(c) if c in updates else F.col(c) for c in df.columns]
    added = [e.alias(c) for c, e in updates.items() if c not in df.columns]
    return df.select(*kept, *added)


def normalize_names(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip Unicode spaces and title-case each run of letters; null stays null."""
    return _replace(df, {c: clean_name(c) for c in cols})


def normalize_text(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Strip, then apply a case rule per column: 'lower', 'upper' or 'keep'."""
    case = {"lower": F.lower, "upper": F.upper, "keep": lambda c: c}
    return _replace(df, {c: case[rule](strip_space(c)) for c, rule in rules.items()})


def remap_values(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Whole-value replacement; values not in ``mapping`` pass unchanged."""
    value = F.col(col)
    for old, new in mapping.items():
        value = F.when(F.col(col) == old, F.lit(new)).otherwise(value)
    return _replace(df, {col: value})


def default_domain(df: DataFrame, col: str, allowed: list[str], default: str) -> DataFrame:
    """A value outside ``allowed`` (exact text), or null, becomes ``default``."""
    return _replace(df, {col: F.when(F.col(col).isin(*allowed), F.col(col)).otherwise(F.lit(default))})


def impute_domain(df: DataFrame, col: str, allowed: list, key: str, seed: int, purpose: str | None = None) -> DataFrame:
    """A value outside ``allowed``, or null, becomes a uniform pick from it."""
    pick = uniform_choice(allowed, uniform(seed, purpose or col, key))
    return _replace(df, {col: F.when(F.col(col).isin(*allowed), F.col(col)).otherwise(pick).cast(df.schema[col].dataType)})


def impute_range(df: DataFrame, col: str, valid: tuple[int, int], fill: tuple[int, int], key: str, seed: int, purpose: str | None = None) -> DataFrame:
    """A value outside ``valid`` (inclusive), or null, becomes a uniform integer in ``fill``."""
    drawn = uniform_int(fill[0], fill[1], uniform(seed, purpose or col, key))
    value = F.when(F.col(col).between(*valid), F.col(col)).otherwise(drawn)
    return _replace(df, {col: value.cast(df.schema[col].dataType)})


def repair_by_band(df: DataFrame, col: str, band_col: str, bands: dict[str, tuple[float, float]], default: tuple[float, float],
                   key: str, seed: int, purpose: str | None = None) -> DataFrame:
    """Keep a numeric text inside its band (per ``band_col`` value) to cents; redraw
    one outside the band, or unparsable, uniformly in the band; null or empty stays null."""
    lo_map = F.create_map(*[x for name, (lo, _) in bands.items() for x in (F.lit(name), F.lit(lo))])
    hi_map = F.create_map(*[x for name, (_, hi) in bands.items() for x in (F.lit(name), F.lit(hi))])
    lo = F.coalesce(F.try_element_at(lo_map, F.col(band_col)), F.lit(default[0]))
    hi = F.coalesce(F.try_element_at(hi_map, F.col(band_col)), F.lit(default[1]))
    value = F.col(col).cast("string").try_cast("decimal(30,6)")
    missing = F.col(col).isNull() | (strip_space(F.col(col).cast("string")) == "")
    repaired = (
        F.when(missing, F.lit(None).cast("decimal(10,2)"))
        .when(value.between(lo, hi), F.round(value, 2).cast("decimal(10,2)"))
        .otherwise(uniform_cents(lo, hi, uniform(seed, purpose or col, key)).cast("decimal(10,2)"))
    )
    return _replace(df, {col: repaired})


def fill_nulls(df: DataFrame, col: str, value, dtype: str = "bigint") -> DataFrame:
    """Numeric text (``36.0``) as ``dtype``; null or unparsable becomes ``value``."""
    parsed = F.col(col).cast("string").try_cast("double").try_cast(dtype)
    return _replace(df, {col: F.coalesce(parsed, F.lit(value)).cast(dtype)})


def coerce_dates(df: DataFrame, cols: list[str] | None = None, layouts: list[str] | None = None) -> DataFrame:
    """Parse dates by ``layouts`` (see ``parse_by_layout``), or ISO dates without
    them; a time part is dropped, and anything else is null. By default covers
    ``date``, ``*_date`` and ``*_at`` columns."""
    chosen = cols if cols is not None else [c for c in df.columns if c == "date" or c.endswith("_date") or c.endswith("_at")]
    return _replace(df, {c: parse_by_layout(c, layouts)[0] if layouts else parse_iso_date(c) for c in chosen})


def dates_by_layout(df: DataFrame, table: str, cols: list[str], layouts: list[str], line: str = "line_no") -> DataFrame:
    """Per line and text column: the date it holds and the layout it fits, in one scan."""
    read = []
    for c in cols:
        day, layout = parse_by_layout(c, layouts)
        read.append(F.struct(F.lit(c).alias("column_name"), F.col(line), day.alias("parsed_date"), layout.alias("layout")))
    return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*read)))


def _years_to(col: str, as_of: dt.date) -> Column:
    days = F.datediff(F.lit(as_of), F.col(col)).cast("decimal(10,0)")
    return days / F.lit(365.25).cast("decimal(6,2)")


def derive_age(df: DataFrame, col: str, as_of: dt.date, out: str = "age") -> DataFrame:
    """Whole years from ``col`` to ``as_of`` (days / 365.25, truncated); null gives 0."""
    return _replace(df, {out: F.coalesce(_years_to(col, as_of).cast("int"), F.lit(0))})


def derive_tenure(df: DataFrame, col: str, as_of: dt.date, out: str = "tenure_years") -> DataFrame:
    """Years from ``col`` to ``as_of`` (days / 365.25) rounded half up to one
    decimal; null gives 0; a future date is negative."""
    return _replace(df, {out: F.coalesce(F.round(_years_to(col, as_of), 1), F.lit(0)).cast("decimal(4,1)")})


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; null drops."""
    return df.where(F.col(col).between(lo, hi))


def code_class(code: Column, bounds: list[tuple[int, str]], top: str, unknown: str) -> Column:
    """Label by the first run of digits in ``code``: the name of the first bound
    it is below, else ``top``; no digits (or null) gives ``unknown``."""
    number = F.regexp_extract(code, r"(\d+)", 1).try_cast("double")
    label = F.when(number.isNull(), F.lit(unknown))
    for bound, name in bounds:
        label = label.when(number < bound, F.lit(name))
    return label.otherwise(F.lit(top))


def classify_code(df: DataFrame, col: str, bounds: list[tuple[int, str]], top: str, unknown: str, out: str) -> DataFrame:
    """Add ``out``: the class of the first number in ``col`` (see ``code_class``)."""
    return _replace(df, {out: code_class(F.col(col), bounds, top, unknown)})


def dedup_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per key by ``order``."""
    return keep_first(df, keys, order)
