"""Text cleaning and number parsing, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, written as a regex class
# that Java regexes (Spark) and RE2 (DuckDB) both read the same way.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# The same White_Space characters as a plain string, for Spark's native
# character-set trim (no regex): tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (plain ``trim`` only drops spaces)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Trim Unicode white space; an empty result becomes null."""
    t = trim_unicode(c)
    return F.when(t != "", t)


def decimal_of_trimmed(t: Column) -> Column:
    """Read already trimmed text as a double when it is a plain decimal number, else null.

    The pattern check comes first because a cast alone would also accept
    forms such as ``Infinity``, ``1d`` or ``.5``.
    """
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_decimal(c: Column | str) -> Column:
    """Read trimmed text as a double when it is a plain decimal number, else null.

    ``NA``, empty text, thousands separators and words all give null, so a bad
    field never fails the job (ANSI casts would raise).
    """
    return decimal_of_trimmed(trim_unicode(c))


def strip_token(c: Column | str, token: str) -> Column:
    """Remove every occurrence of ``token`` and trim, e.g. ``'Fulton County'`` -> ``'Fulton'``."""
    return trim_unicode(F.replace(_col(c), F.lit(token), F.lit("")))


def parse_grouped_number(c: Column | str) -> Column:
    """Read a number written with thousands commas (``'1,000,000'``); bad text gives null."""
    return parse_decimal(F.regexp_replace(_col(c), ",", ""))


def date_from_file_name(c: Column | str) -> Column:
    """The report day encoded in a ``MM-dd-yyyy.csv`` file name (null for other names).

    Built from substrings and a plain date cast rather than a regex and a
    pattern parser, since it runs once per report row.
    """
    tail = F.right(_col(c), F.lit(14))
    iso = F.concat(F.substring(tail, 7, 4), F.lit("-"), F.substring(tail, 1, 2), F.lit("-"), F.substring(tail, 4, 2))
    shaped = (tail.endswith(".csv") & (F.substring(tail, 3, 1) == "-") & (F.substring(tail, 6, 1) == "-")
              & (F.length(F.translate(F.substring(tail, 1, 10), "0123456789", "")) == 2))
    return F.when(shaped, iso.try_cast("date"))


def file_name_for_date(c: Column | str) -> Column:
    """The ``MM-dd-yyyy.csv`` file name of a report day."""
    return F.concat(F.date_format(_col(c), "MM-dd-yyyy"), F.lit(".csv"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
