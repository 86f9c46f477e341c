"""Column expressions that turn delivered text into typed values.

Every POS column arrives as text exactly as the register exported it, so
cleaning is a projection of built-in expressions: it stays inside
whole-stage code generation and is applied once per scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
HOURS = "decimal(12,2)"

# Surrounding blanks that the POS export pads values with.
_BLANKS = " \t"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Trim spaces and tabs on both sides; null stays null."""
    return F.btrim(_col(c), F.lit(_BLANKS))


def blank_to_null(c) -> Column:
    """Trimmed text, with an empty result turned into null."""
    t = trim_text(c)
    return F.when(t == "", None).otherwise(t)


def parse_money(c, scale: int = 2) -> Column:
    """Decimal of trimmed text; blank, null or unparsable text gives 0."""
    dtype = f"decimal(18,{scale})"
    return F.coalesce(trim_text(c).try_cast(dtype), F.lit(0).cast(dtype))


def parse_money_or_null(c, scale: int = 2) -> Column:
    """Decimal of trimmed text, null when unparsable."""
    return trim_text(c).try_cast(f"decimal(18,{scale})")


def parse_exact_true(c) -> Column:
    """True only for the exact text True after trimming (case matters)."""
    return F.coalesce(trim_text(c) == "True", F.lit(False))


def parse_exact_false(c) -> Column:
    """True only for the exact text False after trimming (case matters)."""
    return F.coalesce(trim_text(c) == "False", F.lit(False))


# Time layouts found in POS exports.  A strict regular expression picks the
# layout, one replacement turns it into ISO text, and a cast without time zone
# reads it, so parsing never depends on the session's zone or on daylight saving.
ISO_SECONDS = "iso"  # yyyy-MM-dd HH:mm:ss
US_24_MINUTES = "us24"  # M/d/yyyy H:mm
US_12_SECONDS = "us12"  # M/d/yyyy h:mm:ss AM/PM

_ISO_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_US24_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2})$"
_US12_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (0?[1-9]|1[0-2])(:\d{2}:\d{2}) [AaPp][Mm]$"


def _iso(t: Column) -> Column:
    return F.when(t.rlike(_ISO_RE), t.try_cast("timestamp_ntz"))


def _us24(t: Column) -> Column:
    return F.when(t.rlike(_US24_RE), F.regexp_replace(t, _US24_RE, "$3-$1-$2 $4:00").try_cast("timestamp_ntz"))


def _us12(t: Column) -> Column:
    time = F.regexp_replace(t, _US12_RE, "$3-$1-$2 $4$5").try_cast("timestamp_ntz")
    # 12 AM is midnight and 12 PM noon.
    noon = F.regexp_like(t, F.lit(r" 12:\d{2}:"))
    shift = F.when(F.upper(t).endswith("PM") & ~noon, 12).when(F.upper(t).endswith("AM") & noon, -12).otherwise(0)
    return F.when(t.rlike(_US12_RE), F.timestamp_add("HOUR", shift, time))


_LAYOUTS = {ISO_SECONDS: _iso, US_24_MINUTES: _us24, US_12_SECONDS: _us12}


def parse_time(c, layouts=(ISO_SECONDS,)) -> Column:
    """Timestamp without time zone from trimmed text in one of the layouts."""
    t = trim_text(c)
    return F.coalesce(*[_LAYOUTS[name](t) for name in layouts]) if len(layouts) > 1 else _LAYOUTS[layouts[0]](t)


_US_DATE_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_DATE_RE = r"^(\d{4}-\d{1,2}-\d{1,2})(?s:.*)$"


def parse_us_date(c) -> Column:
    """Date from M/d/yyyy (one- or two-digit month and day), else null."""
    t = trim_text(c)
    return F.when(t.rlike(_US_DATE_RE), F.regexp_replace(t, _US_DATE_RE, "$3-$1-$2").try_cast("date"))


def parse_iso_date(c) -> Column:
    """Date from yyyy-M-d (optionally followed by a time), else null."""
    t = trim_text(c)
    return F.when(t.rlike(_ISO_DATE_RE), F.regexp_replace(t, _ISO_DATE_RE, "$1").try_cast("date"))


# English month names, as spelled out in exports that write dates like
# "March 5, 2026" (full names and their three-letter abbreviations).
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

_NAMED_DATE_RE = r"^([A-Za-z]+)\.? +(\d{1,2}),? +(\d{4})$"
_MONTHS = {name: str(i) for i, month in enumerate(MONTH_NAMES, start=1) for name in (month, month[:3])}


def parse_named_date(c) -> Column:
    """Date from 'Month d, yyyy' (full or three-letter month), else null."""
    t = trim_text(c)
    numbers = F.create_map(*[F.lit(x) for pair in _MONTHS.items() for x in pair])
    month = F.try_element_at(numbers, F.lower(F.regexp_extract(t, _NAMED_DATE_RE, 1)))
    iso = F.concat(F.regexp_replace(t, _NAMED_DATE_RE, "$3-"), month, F.regexp_replace(t, _NAMED_DATE_RE, "-$2"))
    return F.when(t.rlike(_NAMED_DATE_RE), iso.try_cast("date"))


def parse_serial_date(c, epoch: str = "1899-12-30") -> Column:
    """Spreadsheet day serial (days since 1899-12-30), else null."""
    t = trim_text(c)
    n = F.when(t.rlike(r"^\d+(\.0+)?$"), t.try_cast("double").cast("int"))
    return F.when(n.isNotNull(), F.date_add(F.lit(epoch).cast("date"), n))


def parse_any_date(c) -> Column:
    """US, ISO, month-name or day-serial date, tried in that order."""
    return F.coalesce(parse_us_date(c), parse_iso_date(c), parse_named_date(c), parse_serial_date(c))


def parse_dollars(c) -> Column:
    """Amount text such as $1,234.56 or ($3.00): parentheses mean negative.

    Blank gives 0; other unparsable text gives null so callers can decide.
    """
    t = trim_text(c)
    neg = t.rlike(r"^\(.*\)$") | t.startswith("-")
    digits = F.regexp_replace(t, r"[\$,()\s-]", "")
    value = digits.try_cast("decimal(18,2)")
    return (
        F.when(F.coalesce(t, F.lit("")) == "", F.lit(0).cast(MONEY))
        .otherwise(F.when(neg, -value).otherwise(value))
    )


def clean_number_key(c) -> Column:
    """Identifier read from a spreadsheet: trimmed, a trailing .0 removed."""
    return F.regexp_replace(trim_text(c), r"\.0+$", "")


def employee_number(c) -> Column:
    """Employee number with .0 dropped; blank or 0 is missing (null)."""
    k = clean_number_key(c)
    return F.when((k == "") | (k == "0") | k.isNull(), None).otherwise(k)


def store_key(c) -> Column:
    """Store number from labels like '7001', '7001.0', '7001 - Area', '7001 Store'.

    The first digit run of the trimmed text, with a trailing .0 ignored.
    """
    k = F.regexp_extract(clean_number_key(c), r"(\d+)", 1)
    return F.when(k == "", None).otherwise(k)
RATE_TYPE = "decimal(9,6)"
