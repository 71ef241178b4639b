"""Blacklist files: one integer id per line, read as text.

A line counts when, after trimming spaces, tabs, carriage returns and line feeds, it
is an optional sign followed by ASCII digits within the 64-bit range. Anything else
(blank lines, ``n/a``, ``card:12``, ``12e3``) is rejected and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.joins import bounded_broadcast
from cardrisk.operators.numbering import number_rows

CARD_LIST = "cards"
DISTRICT_LIST = "districts"

_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_line_id(line: F.Column) -> F.Column:
    """The line's integer id, or null when the line is rejected."""
    text = F.regexp_replace(line, _EDGE_BLANKS, "")
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def read_blacklist_text(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read one blacklist text file into ``file, line_no, line`` rows (line numbers from 1).

    The text source reads a file split by split in order, so numbering rows in
    partition order gives file line numbers.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return number_rows(lines, "line_no").select(F.lit(list_name).alias("file"), "line_no", "line")


def parse_blacklist_lines(lines: DataFrame) -> DataFrame:
    """Add ``id`` to each ``file, line_no, line`` row; null for rejected lines."""
    return lines.withColumn("id", parse_line_id(F.col("line")))


def read_blacklists(lines: DataFrame) -> DataFrame:
    """Distinct ``(list, id)`` pairs of the accepted lines."""
    return (parse_blacklist_lines(lines).filter(F.col("id").isNotNull())
            .select(F.col("file").alias("list"), "id").distinct())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold no id, with file and line number."""
    return parse_blacklist_lines(lines).filter(F.col("id").isNull()).select("file", "line_no", "line")


def list_ids(lists: DataFrame, list_name: str, alias: str) -> DataFrame:
    return lists.filter(F.col("list") == F.lit(list_name)).select(F.col("id").alias(alias)).distinct()


def blacklist_verdict(df: DataFrame, lists: DataFrame, card_col: str = "card_id",
                      district_col: str = "district_id") -> DataFrame:
    """Add ``blacklist_is_fraud`` and ``blacklist_reason``; the card match takes precedence.

    Both lists are deduplicated before the left joins, so every input row appears
    exactly once. A list is broadcast when its size is checked to be small; the
    transaction side is never shuffled then.
    """
    cards = bounded_broadcast(list_ids(lists, CARD_LIST, "_bl_card"))
    districts = bounded_broadcast(list_ids(lists, DISTRICT_LIST, "_bl_district"))
    joined = (df.join(cards, F.col(card_col) == F.col("_bl_card"), "left")
                .join(districts, F.col(district_col) == F.col("_bl_district"), "left"))
    card_hit = F.col("_bl_card").isNotNull()
    district_hit = F.col("_bl_district").isNotNull()
    return joined.withColumns({
        "blacklist_is_fraud": card_hit | district_hit,
        "blacklist_reason": F.when(card_hit, F.concat(F.lit("card id "), F.col(card_col).cast("string")))
                             .when(district_hit, F.concat(F.lit("district id "), F.col(district_col).cast("string")))
                             .otherwise(F.lit("")),
    }).drop("_bl_card", "_bl_district")


def audit_lines(lines: DataFrame, cards: DataFrame, districts: DataFrame) -> DataFrame:
    """Every line as accepted, repeated or rejected, with its id and whether the id is known.

    A line is repeated when a line of the same file with a smaller number holds the
    same id. The first line number per id is an aggregate, so a hot id costs one row.
    """
    parsed = parse_blacklist_lines(lines)
    first = (parsed.filter(F.col("id").isNotNull()).groupBy("file", "id")
             .agg(F.min("line_no").alias("_first_line")))
    known = (cards.select(F.lit(CARD_LIST).alias("file"), F.col("card_id").alias("id"))
             .unionByName(districts.select(F.lit(DISTRICT_LIST).alias("file"), F.col("a1").alias("id")))
             .distinct().withColumn("_known", F.lit(True)))
    out = parsed.join(first, ["file", "id"], "left").join(known, ["file", "id"], "left")
    return out.select(
        "file", "line_no", "line", "id",
        F.when(F.col("id").isNull(), F.lit("rejected"))
         .when(F.col("line_no") > F.col("_first_line"), F.lit("repeated"))
         .otherwise(F.lit("accepted")).alias("status"),
        F.when(F.col("id").isNotNull(), F.coalesce(F.col("_known"), F.lit(False))).alias("known"),
    )
