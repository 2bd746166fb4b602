"""The text feed: typing landed lines and picking feed files by name."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.casting import typed_fields
from riskframe.schema import ACCOUNT_COLUMNS

# Regular chunk files of the feed: credit_chunk_<digits>.csv, nothing else.
CHUNK_FILE_REGEX = r"\Acredit_chunk_[0-9]+\.csv\z"
# The dashboard reads every file matching this glob.
DASHBOARD_GLOB = "credit_chunk_*.csv"


def glob_regex(glob: str) -> str:
    """Java regular expression for a file-name glob: ``*`` any run and ``?`` one character, not ``/``."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append("[^/]*")
        elif ch == "?":
            parts.append("[^/]")
        else:
            parts.append(re.escape(ch))
    return r"\A" + "".join(parts) + r"\z"


def file_name_matches(regex: str, column: str = "file_name") -> Column:
    return F.col(column).rlike(regex)


def typed_lines(lines: DataFrame, keep: list[str] = ("file_name", "line_no")) -> DataFrame:
    """Feed lines with the 25 fields typed; ``keep`` columns pass through first."""
    return lines.select(*keep, *typed_fields(ACCOUNT_COLUMNS))


def chunk_lines(lines: DataFrame) -> DataFrame:
    """Lines of the regular chunk files, text unchanged."""
    return lines.where(file_name_matches(CHUNK_FILE_REGEX)).select("file_name", *ACCOUNT_COLUMNS)
