"""Column expressions shared by every job.

All of them are native Spark expressions, so they stay inside whole-stage
code generation. Each has a column form (``*_col``) and, where it is applied to
many columns at once, a DataFrame form.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Posting and calendar times arrive in these layouts; the first one that
# matches the whole text wins. ISO layouts come before slash layouts, and
# month-first before day-first for ambiguous slash dates.
ISO_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
)
SLASH_TIMESTAMP_FORMATS = (
    "M/d/yyyy HH:mm:ss",
    "M/d/yyyy",
    "d/M/yyyy HH:mm:ss",
    "d/M/yyyy",
)
MIXED_TIMESTAMP_FORMATS = ISO_TIMESTAMP_FORMATS + SLASH_TIMESTAMP_FORMATS

# Exact decimal used for text-to-number parsing, so half-up rounding applies
# to the written value rather than to its nearest double.
_PARSE_DECIMAL = "decimal(38,12)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: str | Column, places: int) -> Column:
    """Round half away from zero, as a double.

    Decimals round exactly; doubles round on their shortest decimal form.
    """
    return F.round(_c(col), places).cast("double")


def r2(col: str | Column) -> Column:
    return round_half_up(col, 2)


def r4(col: str | Column) -> Column:
    return round_half_up(col, 4)


# --- parsing -----------------------------------------------------------------

# Characters stripped from percent text: the sign, thousands separators and
# the whitespace characters of a regex \s class.
_PERCENT_NOISE = "%,\t\n\u000b\f\r "


def parse_percent_col(col: str | Column, places: int = 4) -> Column:
    """Percent text such as ``7.25%`` to the fraction 0.0725, rounded half up.

    Blanks, a trailing ``%`` and thousands separators are ignored; anything
    that is then not a number (``-``, ``N/A``, empty, ``--``) gives NULL.
    The text is read as an exact decimal and rounded at ``places - 2`` digits
    (the same digits as the fraction at ``places``); the rounded percent is
    then a whole number of units, so the final division is exact up to the
    double nearest the decimal result.
    """
    cleaned = F.translate(_c(col).cast("string"), _PERCENT_NOISE, "")
    value = cleaned.try_cast(_PARSE_DECIMAL)
    if places < 2:
        return F.round(value / F.lit(100), places).cast("double")
    units = F.rint(F.round(value, places - 2).cast("double") * F.lit(float(10 ** (places - 2))))
    return units / F.lit(float(10 ** places))


def parse_percent(df: DataFrame, cols: Iterable[str], places: int = 4) -> DataFrame:
    return df.withColumns({c: parse_percent_col(c, places) for c in cols})


def scaled_fraction_col(col: str | Column, places: int = 4) -> Column:
    """A numeric percentage (for example short interest 12.5) as a fraction."""
    return F.round(_c(col).try_cast(_PARSE_DECIMAL) / F.lit(100), places).cast("double")


def parse_range_cols(col: str | Column) -> tuple[Column, Column]:
    """``"low - high"`` to two decimal(10,2) values; a bad or missing part is NULL."""
    parts = F.split(_c(col), "-")
    low = F.trim(F.get(parts, 0)).try_cast("decimal(10,2)")
    high = F.trim(F.get(parts, 1)).try_cast("decimal(10,2)")
    return low, high


def parse_range(df: DataFrame, col: str, low: str, high: str) -> DataFrame:
    lo, hi = parse_range_cols(col)
    return df.withColumns({low: lo, high: hi})


def scale_millions_col(col: str | Column) -> Column:
    """An amount in millions to whole units as bigint, rounded before the cast."""
    return F.round(_c(col).try_cast("double") * F.lit(1_000_000.0)).try_cast("bigint")


def scale_millions(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    return df.withColumns({out: scale_millions_col(src) for out, src in cols.items()})


def price_col(col: str | Column) -> Column:
    """A price as decimal(10,2), rounded half up; out-of-range values give NULL."""
    return F.round(_c(col).try_cast(_PARSE_DECIMAL), 2).try_cast("decimal(10,2)")


def count_col(col: str | Column) -> Column:
    """A share or trade count as bigint, truncated toward zero."""
    return _c(col).try_cast("double").try_cast("bigint")


def cast_measures(df: DataFrame, prices: dict[str, str], counts: dict[str, str]) -> DataFrame:
    exprs = {out: price_col(src) for out, src in prices.items()}
    exprs.update({out: count_col(src) for out, src in counts.items()})
    return df.withColumns(exprs)


def yes_no_col(col: str | Column) -> Column:
    """``yes`` → true and ``no`` → false in any case; anything else is NULL."""
    low = F.lower(_c(col))
    return F.when(low == "yes", F.lit(True)).when(low == "no", F.lit(False))


def parse_yes_no(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    return df.withColumns({out: yes_no_col(src) for out, src in cols.items()})


def _layout_shape(fmt: str) -> str:
    """A regex every text that ``fmt`` can parse matches (a cheap pre-check).

    Digit fields accept any width, so the check never rejects a parsable text;
    it only skips parse attempts that would fail, which are costly.
    """
    out, i = "(?i)^", 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "'":
            j = fmt.index("'", i + 1)
            out += re.escape(fmt[i + 1:j])
            i = j + 1
            continue
        if ch.isalpha():
            while i < len(fmt) and fmt[i] == ch:
                i += 1
            out += r"[+-]?\d+" if ch == "y" else r"\d+"
            continue
        out += re.escape(ch)
        i += 1
    return out + "$"


def parse_timestamp_col(col: str | Column,
                        formats: Sequence[str] = MIXED_TIMESTAMP_FORMATS) -> Column:
    """The first layout that parses the whole text, else NULL (session time zone)."""
    text = _c(col).cast("string")
    return F.coalesce(*[F.when(text.rlike(_layout_shape(f)), F.try_to_timestamp(text, F.lit(f)))
                        for f in formats])


def parse_iso_timestamps(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: parse_timestamp_col(c, ISO_TIMESTAMP_FORMATS) for c in cols})


def parse_slash_timestamps(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: parse_timestamp_col(c, SLASH_TIMESTAMP_FORMATS) for c in cols})


def parse_mixed_timestamps(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: parse_timestamp_col(c) for c in cols})


def load_key_col(col: str | Column) -> Column:
    """``yyyyMMdd`` export date text to its integer load key."""
    return _c(col).try_cast("int")


def session_ts_col(load_key: str | Column) -> Column:
    """Midnight (session time zone) of an integer ``yyyyMMdd`` load key."""
    return F.to_timestamp(_c(load_key).cast("string"), "yyyyMMdd")


def surrogate_key_col(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the text of one column, or of several joined by '-'.

    A NULL part is replaced by a fixed sentinel so that keys stay defined.
    """
    if len(cols) == 1:
        return F.md5(_c(cols[0]).cast("string"))
    parts = [F.coalesce(_c(c).cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def url_domain_col(col: str | Column) -> Column:
    """Host between ``http(s)://`` and the next ``/``, one leading ``www.`` removed.

    Case is kept; text without a scheme gives ''.
    """
    host = F.regexp_extract(_c(col), r"^https?://([^/]*)", 1)
    return F.regexp_replace(host, r"^www\.", "")


# --- shaping -------------------------------------------------------------------

def safe_ratio_col(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(_c(num), _c(den))


def clamp_col(col: str | Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    x = _c(col)
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(x < lo, F.lit(float(lo))) \
        .when(x > hi, F.lit(float(hi))) \
        .otherwise(x.cast("double"))


def ramp_col(col: str | Column, lo: float, hi: float, falling: bool = False) -> Column:
    """0 at or below lo, 1 at or above hi, linear between; NULL stays NULL."""
    x = _c(col)
    up = F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(x <= lo, F.lit(0.0)) \
        .when(x >= hi, F.lit(1.0)) \
        .otherwise((x - F.lit(float(lo))) / F.lit(float(hi - lo)))
    return F.lit(1.0) - up if falling else up


def tent_col(col: str | Column, peak: float, width: float) -> Column:
    """1 - |x - peak|/width inside the band, 0 outside; NULL stays NULL."""
    x = _c(col)
    dist = F.abs(x - F.lit(float(peak)))
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(dist < width, F.lit(1.0) - dist / F.lit(float(width))) \
        .otherwise(F.lit(0.0))


def weighted_sum_col(terms: Sequence[tuple[float, str | Column]]) -> Column:
    """Sum of weight × column in the given order; any NULL term makes it NULL."""
    total = None
    for weight, col in terms:
        term = F.lit(float(weight)) * _c(col)
        total = term if total is None else total + term
    return total


def band_label_col(col: str | Column, cuts: Sequence[float], labels: Sequence[str],
                   null_label: str | None = None) -> Column:
    """Label of the first cut the value is strictly below; the last label otherwise.

    NULL falls through to the last label unless ``null_label`` is given.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("band_label_col needs one more label than cuts")
    x = _c(col)
    expr = F.when(x.isNull(), F.lit(null_label if null_label is not None else labels[-1]))
    for cut, label in zip(cuts, labels[:-1]):
        expr = expr.when(x < F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def sign_label_col(col: str | Column, negative: str, zero: str, positive: str) -> Column:
    """Three-way label by sign: below zero, exactly zero, anything else."""
    x = _c(col)
    return F.when(x < 0, F.lit(negative)).when(x == 0, F.lit(zero)).otherwise(F.lit(positive))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL with a constant, or with another column when given a Column."""
    exprs = {}
    for name, default in defaults.items():
        fallback = default if isinstance(default, Column) else F.lit(default)
        exprs[name] = F.coalesce(F.col(name), fallback)
    return df.withColumns(exprs)
