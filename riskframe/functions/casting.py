"""Typing of feed text as integers.

The feed delivers every field as text. A field types as an integer when, after stripping
leading and trailing characters of code 32 or below (space, tab, carriage return and the other
control characters), it is an optional sign, one or more ASCII digits and optionally a dot
followed by ASCII digits. The value is the integer part, so a fraction is truncated toward zero.
Anything else (words, exponent forms, digit groups, full-width digits, a non-breaking space) and
any value out of range is null.

Everything here is a built-in Spark expression, so typing stays inside generated code. The
expressions never raise, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.schema import ACCOUNT_COLUMNS, field_type

# Java regular expressions. \A and \z anchor at the very ends of the text; "$" would also
# match before a final line terminator such as U+0085, which must fail instead.
_CONTROL = r"[\x00-\x20]"
INTEGER_TEXT = r"\A" + _CONTROL + r"*([+-]?[0-9]+)(?:\.[0-9]+)?" + _CONTROL + r"*\z"
_EDGE_CONTROL = r"\A" + _CONTROL + r"+|" + _CONTROL + r"+\z"
_BLANK = r"\A" + _CONTROL + r"*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(text: str | Column) -> Column:
    """Remove leading and trailing characters of code 32 or below."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def parse_int(text: str | Column, long: bool = False) -> Column:
    """Type feed text as ``int`` (or ``bigint`` when ``long``); null when it does not type.

    Most fields are plain digits, which a cast alone types several times faster than the regular
    expression. The cast also strips U+007F, so text with that character is left to the expression,
    like all text that the cast refuses.
    """
    text, kind = _col(text).cast("string"), "bigint" if long else "int"
    plain = F.when(~F.contains(text, F.lit("\x7f")), text.try_cast(kind))
    return F.coalesce(plain, F.regexp_extract(text, INTEGER_TEXT, 1).try_cast(kind))


def typed_field(name: str, text: str | Column | None = None) -> Column:
    """Type one account field under its declared type, keeping its name."""
    source = name if text is None else text
    return parse_int(source, long=field_type(name).typeName() == "long").alias(name)


def typed_fields(columns: list[str] = ACCOUNT_COLUMNS) -> list[Column]:
    """The typed expressions of the account fields, in order."""
    return [typed_field(c) for c in columns]


def fails_typing(name: str, text: str | Column | None = None) -> Column:
    """True when a field holds text that does not type; null and blank fields are missing, not failures."""
    raw = _col(name if text is None else text)
    parsed = parse_int(raw, long=field_type(name).typeName() == "long")
    return raw.isNotNull() & ~raw.rlike(_BLANK) & parsed.isNull()


def header_field(text: str | Column, name: str) -> Column:
    """True when a field, once stripped, repeats its own column name (a repeated header line)."""
    return strip_control(text) == F.lit(name)
