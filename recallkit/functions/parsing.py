"""Parse dates, quantities and registration numbers from free text. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    when,
)

# yyyyMMdd with an optional separator (one of - . /), and the Korean long date format.
_NUMERIC_DATE = r"\A((?:19|20)\d\d)([-./]?)(\d\d)\2(\d\d)\z"
_KOREAN_DATE = r"\A((?:19|20)\d\d)년 (\d\d?)월 (\d\d?)일\z"

# Shelf life is an expiry date (optional "until" suffix) or a number of months (optional "from manufacture" prefix).
_UNTIL_SUFFIX = r"까지\z"
_MONTHS = r"\A(?:제조일로부터 *)?(\d{1,3}) *개월\z"

# Digits, optional thousands groups and an optional fraction at the start of a string.
_LEADING_NUMBER = r"\A\d+(?:,\d{3})*(?:\.\d+)?"


def parse_date(text: Column) -> Column:
    """Parse a valid date in the years 1900 to 2099. The entire trimmed string must match."""
    text = trim(text)
    numeric = regexp_replace(text, _NUMERIC_DATE, "$1-$3-$4")
    korean = regexp_replace(text, _KOREAN_DATE, "$1-$2-$3")
    return (
        when(text.rlike(_NUMERIC_DATE), numeric)
        .when(text.rlike(_KOREAN_DATE), korean)
        .try_cast("date")
    )


def expiry_date(shelf_life: Column, manufacture_date: Column) -> Column:
    """Return the expiry date for a shelf life given as a date or as a number of months from `manufacture_date`."""
    text = trim(shelf_life)
    months = nullif(regexp_extract(text, _MONTHS, 1), lit("")).cast("int")
    return coalesce(
        add_months(manufacture_date, months),
        parse_date(regexp_replace(text, _UNTIL_SUFFIX, "")),
    )


def extract_leading_number(text: Column) -> Column:
    """Extract the number at the start of a string, e.g. 1250.5 from `1,250.5CFU/g`."""
    return replace(regexp_substr(text, lit(_LEADING_NUMBER)), lit(",")).cast("double")


def extract_unit(text: Column) -> Column:
    """Strip the leading number and return the remainder, usually a unit."""
    return regexp_replace(text, _LEADING_NUMBER, "")


def is_business_number(registration_number: Column) -> Column:
    """Return whether a business registration number has exactly ten digits, ignoring non-digit characters."""
    return registration_number.rlike(r"\A\D*+(?:\d\D*+){10}\z")


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, r"\D", "")
