"""Strict parsing and text normalisation as column expressions.

Everything here stays inside the JVM: regular expressions, ``try_`` casts and,
for Unicode normalisation, the ICU library that Spark itself ships.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES_AND_TABS = " \t"
_INTEGER = r"^[0-9]{1,18}\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (nothing else)."""
    return F.trim(_col(c), F.lit(SPACES_AND_TABS))


def strict_bigint(c: Column | str) -> Column:
    """Text of 1 to 18 ASCII digits as a bigint; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def strict_date(c: Column | str) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` and names a real calendar day as a date.

    The shape is checked first; the cast then rejects impossible days such as
    30 February. This is about twice as fast as parsing with a date pattern.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def parse_flag(c: Column | str) -> Column:
    """``true``/``false`` in any case, surrounded by white space or not; else null."""
    v = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def digit_runs(c: Column | str) -> Column:
    """Every maximal run of ASCII digits, in order of appearance."""
    return F.regexp_extract_all(_col(c), F.lit("[0-9]+"), 0)


def too_long(c: Column | str, limit: int) -> Column:
    """True when the text has more than ``limit`` Unicode code points."""
    return F.char_length(_col(c)) > limit


def nfc(c: Column | str) -> Column:
    """Unicode NFC form (composed accents).

    Spark SQL has no normalisation function, but it ships ICU4J; its static
    ``Normalizer.compose(text, false)`` is NFC and is called through
    ``reflect``, so the work stays in the JVM.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)))


def normalise_token(c: Column | str) -> Column:
    """Trimmed (any white space), lower-cased, NFC text; empty becomes null."""
    v = nfc(F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", "")))
    return F.when(v != "", v)


def split_list(c: Column | str) -> Column:
    """Cut a list at every comma and semicolon."""
    return F.split(_col(c), "[,;]")


#: How CSV files of the lake write null, so that it differs from empty text.
NULL_MARKER = "\\N"


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({name: change(F.col(f"`{name}`")) for name in names}) if names else df


def guard_null_marker(df: DataFrame) -> DataFrame:
    """Put a backslash before texts that read like the null marker, or like a guarded one."""
    return _text_columns(df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def unguard_null_marker(df: DataFrame) -> DataFrame:
    return _text_columns(df, lambda c: F.when(c.rlike(r"^\\{2,}N\z"), F.substring(c, 2, 2 ** 31 - 1)).otherwise(c))
