"""Text archives laid out by year, month and day, which give back every value as written.

Files are plain CSV with one line per row, so large ones can be split.  Values hold no line break: it is
written as ``\\n`` or ``\\r``, a backslash as two, NULL as ``\\N`` and an empty text as ``\\E``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..session import work_path
from .schemas import SCHEMAS
from .tables import read_table

PERIOD = ("year", "month", "day")
# What stands for a character, backslash first.
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}
NULL, EMPTY = "\\N", "\\E"
# Quotes are doubled within quotes, and nothing is trimmed or taken for a missing value.
CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
       "lineSep": "\n", "encoding": "UTF-8"}


def to_text(name: str) -> Column:
    """A value as text without line breaks, never empty or NULL; times keep their microseconds."""
    text = reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), ESCAPES.items(), F.col(name).cast("string"))
    return F.when(text.isNull(), NULL).when(text == "", EMPTY).otherwise(text)


def from_text(field: StructField) -> Column:
    """The value that :func:`to_text` wrote."""
    text = F.col(field.name)
    # Double backslashes wait behind a character that no text can hold, so what follows one isn't an escape.
    held = F.replace(text, F.lit("\\\\"), F.lit("\x00\x00"))
    for char, written in list(ESCAPES.items())[1:]:
        held = F.replace(held, F.lit(written), F.lit(char))
    plain = F.replace(held, F.lit("\x00\x00"), F.lit("\\"))
    return F.when(text == EMPTY, "").when(text != NULL, plain).cast(field.dataType).alias(field.name)


def write_text_archive(rows: DataFrame, path: str, time: str) -> None:
    """Write ``rows`` as text by the day of ``time``.

    Days with rows are replaced, others stay, so writing the same rows again changes nothing.
    """
    calendar = {"year": F.year(time), "month": F.month(time), "day": F.dayofmonth(time)}
    text = rows.select(*[to_text(c).alias(c) for c in rows.columns], *[c.alias(name) for name, c in calendar.items()])
    (text.hint("rebalance", *PERIOD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV).partitionBy(*PERIOD).csv(path))


def read_text_archive(spark: SparkSession, path: str, schema: StructType, year, month=None, day=None) -> DataFrame:
    """Rows of one year, month or day under their declared schema.

    Only the period's files are opened.  Parts of the period compare as numbers: ``'03'`` equals 3.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields]
                      + [StructField(name, IntegerType()) for name in PERIOD])
    rows = spark.read.schema(text).options(**CSV).csv(path)
    for name, value in zip(PERIOD, (year, month, day)):
        if value is not None:
            rows = rows.where(F.col(name) == int(value))
    return rows.select(*[from_text(f) for f in schema.fields])


def service_archive_period_job(spark: SparkSession, path: str, year, month=None, day=None,
                               out: str | None = None) -> DataFrame:
    """Archive the ground-service history by its scheduled arrivals and read one period back."""
    archive = out or work_path(spark, "archives", "turn_activity", unique=True)
    write_text_archive(read_table(spark, path, "turn_activity"), archive, "sta")
    return read_text_archive(spark, archive, SCHEMAS["turn_activity"], year, month, day)
