"""Column expressions for the text fields of listings and ad cells.

Every helper returns a built-in Spark ``Column``, so parsing stays inside the
JVM (and inside whole-stage code generation where Spark allows it).  The
rules follow the stored scraper output: cells hold several lines, values sit
on a fixed line, no-break spaces leak in, and anything unreadable becomes a
null or a documented default rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Month abbreviations in calendar order; a month's number is its index + 1.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Characters removed from a price cell before reading the amount.
PRICE_NOISE = "(),USD$"

_WS = r"[\s\p{Z}]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line(c: str | Column, k: int) -> Column:
    """Line ``k`` (0-based) of a multi-line text; null when it has fewer lines."""
    return F.get(F.split(col_(c), "\n", -1), k)


def first_line(c: str | Column) -> Column:
    """Text before the first newline (the whole text when it has none)."""
    return F.substring_index(col_(c), "\n", 1)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_(c), rf"^{_WS}+|{_WS}+$", "")


def drop_nbsp(c: str | Column) -> Column:
    return F.translate(col_(c), NBSP, "")


def read_integer(c: str | Column) -> Column:
    """An optional sign and ASCII digits, with optional surrounding white space, as a long; else null."""
    digits = F.regexp_extract(col_(c), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def read_number(c: str | Column) -> Column:
    """A plain decimal number (no exponent, no suffix) as a double; else null."""
    text = F.regexp_extract(col_(c), r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$", 1)
    return F.when(text != "", text.try_cast("double"))


def height_to_inches(c: str | Column) -> Column:
    """Height text to inches.

    ``H.d hh`` (hands) is 4 * H plus the first digit after the dot, so
    ``16.2 hh`` is 66 and ``14.25 hh`` is 58; without a dot it is unreadable.
    Otherwise ``N Inches`` is N.  Zero, negative and unreadable values are null.
    """
    h = col_(c)
    before_dot = read_number(F.substring_index(h, ".", 1))
    after_dot = F.substr(h, F.instr(h, ".") + 1, F.lit(1))
    has_dot = F.instr(h, ".") > 0
    hands = F.when(
        has_dot & after_dot.rlike("^[0-9]$"),
        before_dot * 4 + after_dot.cast("int"),
    )
    inches = read_number(F.replace(h, F.lit(" Inches"), F.lit("")))
    value = (
        F.when(h.contains("hh"), hands)
        .when(h.contains("Inch"), inches)
        .otherwise(F.lit(None).cast("double"))
    )
    value = value.cast("double")
    # read_number yields finite values or infinity (never NaN); keep (0, inf).
    return F.when((value > 0) & (value < F.lit(float("inf"))), value)


def height_line_readable(c: str | Column) -> Column:
    """True when a height line's first token is ``a.b`` (for hands) or ``a`` (otherwise)."""
    text = col_(c)
    token = F.substring_index(text, " ", 1)
    return F.when(
        text.contains("hh"), token.rlike(r"^[0-9]+\.[0-9]+$")
    ).otherwise(token.rlike(r"^[0-9]+(\.[0-9]+)?$")) & text.isNotNull()


def price_from_text(c: str | Column) -> Column:
    """Whole dollars from a price line after deleting ``(),USD$``; 0 for anything else."""
    return F.coalesce(read_integer(F.translate(col_(c), PRICE_NOISE, "")), F.lit(0).cast("long"))


def temperament_from_text(c: str | Column) -> Column:
    """Temperament 1-10 as written; 11 (unknown) for anything that is not an integer."""
    value = read_integer(c)
    in_int = value.between(-(2**31), 2**31 - 1)
    return F.when(in_int, value.cast("int")).otherwise(F.lit(11))


def yes_flag(c: str | Column) -> Column:
    """True exactly when line 0, without no-break spaces, is ``Yes``."""
    return F.coalesce(drop_nbsp(first_line(c)) == "Yes", F.lit(False))


def not_no_flag(c: str | Column) -> Column:
    """False exactly when line 0, without no-break spaces, is ``No``."""
    return F.coalesce(drop_nbsp(first_line(c)) != "No", F.lit(True))


def foaled_date(c: str | Column) -> Column:
    """First day of the foaled month from ``Mon YYYY`` (any case) or ``YYYY``; else null."""
    text = col_(c)
    month_year = F.regexp_extract(text, r"^([A-Za-z]{3}) ([0-9]{4})$", 1)
    year_of_month = F.regexp_extract(text, r"^([A-Za-z]{3}) ([0-9]{4})$", 2)
    month_names = "".join(MONTHS)
    pos = F.instr(F.lit(month_names), F.lower(month_year))
    valid_month = (month_year != "") & (pos > 0) & (((pos - 1) % 3) == 0)
    month = ((pos - 1) / 3 + 1).cast("int")
    year_only = F.regexp_extract(text, r"^([0-9]{4})$", 1)

    def first_of(year: Column, month: Column) -> Column:
        text = F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-01"))
        return F.try_to_date(text, "yyyy-MM-dd")

    return F.when(valid_month, first_of(year_of_month, month)).when(year_only != "", first_of(year_only, F.lit(1)))


def age_in_years(foaled: Column, as_of: Column) -> Column:
    """Whole days from ``foaled`` to ``as_of`` over a 365-day year; negative before birth."""
    return F.datediff(as_of, foaled).cast("double") / 365.0


def breed_from_cell(c: str | Column) -> Column:
    """The seller's breed: the last cleaned line longer than 5 characters, else ``""``.

    Each line loses no-break spaces, the ``Related Searches by Breed`` link text
    and the `` Cross`` suffix, and is then trimmed.
    """
    lines = F.split(col_(c), "\n", -1)
    cleaned = F.transform(
        lines,
        lambda s: strip(F.replace(F.replace(drop_nbsp(s), F.lit("Related Searches by Breed"), F.lit("")), F.lit(" Cross"), F.lit(""))),
    )
    long_enough = F.filter(cleaned, lambda s: F.length(s) > 5)
    return F.coalesce(F.try_element_at(long_enough, F.lit(-1)), F.lit(""))


def skills_from_cell(c: str | Column) -> Column:
    """Skill entries: lines without no-break spaces, trimmed, longer than 3 characters, in order."""
    lines = F.split(col_(c), "\n", -1)
    cleaned = F.transform(lines, lambda s: strip(drop_nbsp(s)))
    return F.coalesce(F.filter(cleaned, lambda s: F.length(s) > 3), F.array().cast("array<string>"))


def zip_from_location(location: Column) -> Column:
    """The part of the place line after its last space, or all of it."""
    return F.substring_index(location, " ", -1)


def skills_text(c: str | Column) -> Column:
    """Skills list joined with ``', '`` in order, nulls skipped; null or empty list gives ``""``."""
    return F.coalesce(F.array_join(col_(c), ", "), F.lit(""))


def description_lower(c: str | Column) -> Column:
    """Unicode lower case of the description; null becomes ``""``."""
    return F.coalesce(F.lower(col_(c)), F.lit(""))


def log10_price(c: str | Column) -> Column:
    return F.log10(col_(c).cast("double"))


def pow10(c: str | Column) -> Column:
    return F.pow(F.lit(10.0), col_(c))
