"""Column expressions used across the layers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
CENTROID = "decimal(9,2)"
SUM_MONEY = "decimal(28,2)"

# A run of letters or digits (any script), or a run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_zip(c: Column | str) -> Column:
    """Zip prefix as text, left-padded with zeros to 5 characters (longer values are cut)."""
    return F.lpad(_col(c).cast("string"), 5, "0")


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest.

    Unlike ``initcap``, a hyphen or apostrophe starts a new word: ``mogi-guacu``
    becomes ``Mogi-Guacu`` and ``d'oeste`` becomes ``D'Oeste``.  Spaces are kept as
    they are.
    """
    parts = F.regexp_extract_all(_col(c), F.lit(_WORD_OR_GAP), 0)
    fixed = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only (tabs and line breaks stay)."""
    return F.btrim(_col(c), F.lit(" "))


def normalize_case(c: Column | str, upper: bool, trim: bool) -> Column:
    """Fold case, optionally trimming edge spaces first."""
    base = trim_spaces(c) if trim else _col(c)
    return F.upper(base) if upper else F.lower(base)


def format_key(prefix: str, number: Column | str) -> Column:
    """``prefix`` followed by the number zero-padded to 8 digits; wider numbers keep all digits."""
    return F.format_string(f"{prefix}%08d", _col(number).cast("long"))


def cast_int_half_even(c: Column | str) -> Column:
    """Double to int, rounding halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), 0).cast("int")


def cast_money(c: Column | str, dtype: str = MONEY) -> Column:
    """Exact two-place decimal."""
    return _col(c).cast(dtype)


def cast_wall_clock(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` to a timestamp without zone; malformed text fails (ANSI)."""
    return _col(c).cast("timestamp_ntz")


def to_day(c: Column | str) -> Column:
    """Calendar day of a timestamp without zone."""
    return _col(c).cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(_col(c).cast("date"), "month")


def weekday_sunday_zero(c: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(c)) - 1


def round_half_away(c: Column | str, places: int = 2, dtype: str = CENTROID) -> Column:
    """Round a double half away from zero, via an exact decimal so binary noise cannot flip a half."""
    return F.round(_col(c).cast("decimal(38,12)"), places).cast(dtype)


def fill_null(c: Column | str, default: str) -> Column:
    """Replace NULL only; an empty string stays empty."""
    return F.coalesce(_col(c), F.lit(default))


def guarded_share(part: Column | str, total: Column | str, amount: Column | str) -> Column:
    """``part / total * amount`` when ``total > 0``, else 0 (a NULL total also gives 0).

    Evaluated in double precision in that order; the division stays inside the
    guard so ANSI mode never sees a zero divisor.
    """
    p, t, a = _col(part).cast("double"), _col(total).cast("double"), _col(amount).cast("double")
    return F.when(t > 0, p / t * a).otherwise(F.lit(0.0))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact seconds between two timestamps without zone, as a double."""
    return (F.unix_micros(_col(later).cast("timestamp")) - F.unix_micros(_col(earlier).cast("timestamp"))) / 1e6


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days between two timestamps."""
    return seconds_between(later, earlier) / 86400.0


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_km: float = 6371.0) -> Column:
    """Haversine distance on a sphere of the given radius; NULL if any coordinate is."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lng2.cast("double")) - F.radians(lng1.cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # rounding may carry the root of antipodal points past one
    return F.lit(2.0 * radius_km) * F.asin(F.when(a > 1, F.lit(1.0)).otherwise(F.sqrt(a)))


def words(c: Column | str) -> Column:
    """Array of lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def date_parts_row(c: str) -> list[Column]:
    """The date itself plus year, month, day, weekday (Sunday 0), quarter and ISO text."""
    d = F.col(c)
    return [
        d.alias(c),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        weekday_sunday_zero(d).alias("weekday"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "yyyy-MM-dd").alias("date_str"),
    ]
