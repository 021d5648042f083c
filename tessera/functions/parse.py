"""Value parsing: scraped numbers, run-log time stamps, release periods and URL parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import trim_ws

EM_DASH = "\u2014"
# The shortest [...] span on one line (footnote marks such as [n 2]).
FOOTNOTE = r"(?d)\[.*?\]"
SIGNED_INT = r"^[+-]?[0-9]+$"

# English month names as written in run-log stamps (yyyy-MMMM-dd-HH-mm-ss), January first.
MONTHS = ["January", "February", "March", "April", "May", "June",
          "July", "August", "September", "October", "November", "December"]
LOG_STAMP = r"^(\d{4})-(" + "|".join(MONTHS) + r")-(\d{2})-(\d{2})-(\d{2})-(\d{2})$"


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal. Built from text, so neither the Python process's zone nor
    the session zone shifts it (a datetime literal would pass through both)."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def strip_footnotes(col: Column) -> Column:
    """Remove every shortest [...] span; does not trim."""
    return F.regexp_replace(col, FOOTNOTE, "")


def clean_name(col: Column) -> Column:
    """Footnotes removed, then white space trimmed; inner no-break spaces, case and accents stay."""
    return trim_ws(strip_footnotes(col))


def grouped_int_text(col: Column) -> Column:
    """Footnotes and comma grouping removed, trimmed: the text that must read as an integer."""
    return trim_ws(F.regexp_replace(strip_footnotes(col), ",", ""))


def is_readable_grouped_int(col: Column) -> Column:
    """True for an em dash (a known gap) or an optionally signed integer with comma grouping."""
    return (col == EM_DASH) | grouped_int_text(col).rlike(SIGNED_INT)


def parse_grouped_int(col: Column) -> Column:
    """An em dash is null; otherwise drop footnotes and commas and read an integer (else null)."""
    txt = grouped_int_text(col)
    return F.when((col != EM_DASH) & txt.rlike(SIGNED_INT), txt.try_cast("decimal(38,0)"))


def rescale_round(col: Column, divisor: int = 1000, digits: int = 2) -> Column:
    """Divide in decimal arithmetic and round half up (e.g. millions to billions, 2 places)."""
    return F.round(F.try_divide(col.cast("decimal(38,0)"), F.lit(divisor).cast("decimal(10,0)")), digits)


def round_half_up(col: Column, digits: int = 2) -> Column:
    """Round a double half up in decimal arithmetic (1.005 -> 1.01, not the binary 1.00)."""
    return F.round(col.cast("decimal(38,10)"), digits).cast("double")


def parse_log_stamp(col: Column) -> Column:
    """Read ``yyyy-MMMM-dd-HH-mm-ss`` with a capitalised English month name as timestamp_ntz.

    The month name is checked exactly (the datetime parser ignores case) and turned into a number,
    so the result does not depend on the session time zone; impossible dates give null.
    """
    txt = trim_ws(col)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(txt, LOG_STAMP, 2))
    iso = F.format_string("%s-%02d-%s %s:%s:%s",
                          F.regexp_extract(txt, LOG_STAMP, 1), month.cast("int"),
                          F.regexp_extract(txt, LOG_STAMP, 3), F.regexp_extract(txt, LOG_STAMP, 4),
                          F.regexp_extract(txt, LOG_STAMP, 5), F.regexp_extract(txt, LOG_STAMP, 6))
    return F.when(txt.rlike(LOG_STAMP), iso.try_cast("timestamp_ntz"))


def format_log_stamp(ts: Column) -> Column:
    """Write a timestamp as ``yyyy-MMMM-dd-HH-mm-ss`` with the English month name."""
    names = F.array(*[F.lit(m) for m in MONTHS])
    return F.format_string("%04d-%s-%s", F.year(ts), F.element_at(names, F.month(ts)),
                           F.date_format(ts, "dd-HH-mm-ss"))


def month_index(ts: Column) -> Column:
    """year * 12 + month: calendar-month arithmetic that ignores days."""
    return F.year(ts) * 12 + F.month(ts)


def month_distance(past: Column, now: Column) -> Column:
    """Whole calendar months between two times, days ignored."""
    return (month_index(now) - month_index(past)).cast("int")


def release_period(ts: Column) -> Column:
    """Half-year release of a load time: Jan-Apr -> (year-1)-2, May-Oct -> year-1, Nov-Dec -> year-2."""
    y, m = F.year(ts), F.month(ts)
    return (F.when(m <= 4, F.format_string("%d-2", y - 1))
            .when(m <= 10, F.format_string("%d-1", y))
            .otherwise(F.format_string("%d-2", y)))


def iso_ntz(col: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss`` exactly as timestamp_ntz; anything else gives null."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), col.try_cast("timestamp_ntz"))


def url_path(url: Column) -> Column:
    """Path of a URL, without scheme, host, query or fragment."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)


def url_query_param(url: Column, name: str) -> Column:
    """Value of one query parameter of a URL ('' when absent)."""
    return F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1)
