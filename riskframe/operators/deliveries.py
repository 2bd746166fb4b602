"""Accounts as the delivered feed states them: the latest record, and every version with its period.

Lines follow one another by their file's first arrival, then file name, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.functions.casting import typed_fields
from riskframe.operators.ordering import with_position
from riskframe.operators.validation import first_arrivals
from riskframe.schema import ACCOUNT_COLUMNS, ID

DELIVERY_ORDER = ["first_arrived_at", "file_name", "line_no"]


def delivered_lines(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Text lines of the files that were delivered, with the file's ``first_arrived_at``."""
    return lines.join(first_arrivals(arrivals), "file_name")


def typed_deliveries(delivered: DataFrame) -> DataFrame:
    """Delivered lines with their 25 fields typed, keeping what orders them."""
    return delivered.select(*DELIVERY_ORDER, *typed_fields(ACCOUNT_COLUMNS))


def latest_records(typed: DataFrame) -> DataFrame:
    """Each account's last delivered record; lines without an account number are left out.

    An aggregate with a map-side step, so an account sent over and over costs no large group.
    """
    fields = F.struct(*[c for c in ACCOUNT_COLUMNS if c != ID])
    last = F.max_by(fields, F.struct(*DELIVERY_ORDER)).alias("last")
    return typed.where(F.col(ID).isNotNull()).groupBy(ID).agg(last).select(ID, "last.*")


def account_versions(typed: DataFrame) -> DataFrame:
    """Every version of each account's record, with the period in which it was current.

    Successive equal records are one version; one that returns after another is a new version.
    ``valid_to`` is the start of the next version, null for the last. An account's lines are sorted in
    one task, which spills if there are many.
    """
    fields = [c for c in ACCOUNT_COLUMNS if c != ID]
    in_order = Window.partitionBy(ID).orderBy(*DELIVERY_ORDER)
    record = F.struct(*fields)
    repeats = F.lag(record).over(in_order).eqNullSafe(record)
    versions = typed.where(F.col(ID).isNotNull()).withColumn("_repeats", repeats).where(~F.col("_repeats"))
    return versions.select(
        ID,
        F.row_number().over(in_order).alias("version"),
        *fields,
        F.col("first_arrived_at").alias("valid_from"),
        F.lead("first_arrived_at").over(in_order).alias("valid_to"),
    )


def records_before(events: DataFrame, typed: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Each event with its account's record as it stood just before, or nulls.

    ``events`` are lines of ``typed`` (see ``typed_deliveries``). The record is the account's last line of an earlier
    instant: of the latest one, the greatest file name and highest line number. ``fields`` names the
    columns to take and what to call them.

    Only accounts with events are looked at. Their lines are reduced to one record for each instant, which
    are numbered in order of account and time over all tasks; an event needs the one numbered before its
    own. So an account with very many versions is spread over tasks like any other.
    """
    record = F.struct(*(F.col(c).alias(name) for c, name in fields.items()))
    last = F.max_by(record, F.struct("file_name", "line_no")).alias("record")
    asked = typed.join(events.select(ID).distinct(), ID, "left_semi")
    instants = asked.groupBy(ID, "first_arrived_at").agg(last)
    numbered = with_position(instants, [ID, "first_arrived_at"], "place")
    before = numbered.select((F.col("place") + 1).alias("place"), F.col(ID).alias("_id"), F.col("record").alias("_record"))
    known = numbered.select("place", ID, "first_arrived_at").join(before, "place")
    known = known.where(F.col(ID) == F.col("_id")).select(ID, "first_arrived_at", "_record")
    return events.join(known, [ID, "first_arrived_at"], "left").select(*events.columns, *(F.col("_record")[n].alias(n) for n in fields.values()))
