"""Vendor bars that arrive as CSV or JSON-lines files.

Fields are read as text and then converted to their declared type, so nothing is
guessed and a record that does not fit says why. In CSV an empty field is null
and ``""`` an empty text; quotes inside a quoted text are doubled. A text may
hold line breaks, so a CSV file is read by one task; many files of a moderate
size share the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans.storage import materialize, write_table
from candlewick.sources.tables import VENDOR_BARS

#: Type of every field.
FIELDS = dict(field.split() for field in VENDOR_BARS.split(", "))
#: Fields that every bar has.
NEEDED = ("symbol", "interval", "Date", "downloaded_at")
AS_TEXT = ", ".join(f"{f} string" for f in FIELDS) + ", _record string"
#: Stands for ``""`` while a CSV file is read, since an empty field is null; no text holds it.
EMPTY = "\x00empty\x00"
CSV = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "columnPruning": False,
    "columnNameOfCorruptRecord": "_record",
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Records of CSV files under a header, all fields as text; ``_record`` holds
    a record that has not as many fields as it should."""
    rows = spark.read.schema(AS_TEXT).options(**CSV).csv(path)
    return rows.select(*[F.when(F.col(f) == EMPTY, "").otherwise(F.col(f)).alias(f) for f in FIELDS], "_record")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON-lines files, all fields as text; ``_record`` holds a line that is no JSON object."""
    return spark.read.schema(AS_TEXT).option("columnNameOfCorruptRecord", "_record").json(path)


def typed(records: DataFrame) -> DataFrame:
    """Fields in their declared types, ``reason`` (NULL where the record fits) and the ``record`` itself.

    Reasons, the first that applies: ``malformed``, ``missing <field>``, ``bad <field>``."""
    values = {f: F.col(f).try_cast(kind) for f, kind in FIELDS.items()}
    reasons = [F.when(F.col("_record").isNotNull(), "malformed")]
    reasons += [F.when(F.col(f).isNull(), f"missing {f}") for f in NEEDED]
    reasons += [F.when(F.col(f).isNotNull() & v.isNull(), f"bad {f}") for f, v in values.items()]
    record = F.coalesce("_record", F.to_json(F.struct(*FIELDS)))
    return records.select(*[v.alias(f) for f, v in values.items()], F.coalesce(*reasons).alias("reason"), record.alias("record"))


def import_bars(spark: SparkSession, csv: str, json_lines: str, quarantine: str) -> DataFrame:
    """Bars of both kinds of files, one row per record and unchanged in value.

    Records that do not fit are written to the ``quarantine`` table with their reason."""
    rows = materialize(typed(read_csv(spark, csv)).unionByName(typed(read_json_lines(spark, json_lines))))
    write_table(rows.filter(F.col("reason").isNotNull()).select("reason", "record"), quarantine)
    return rows.filter(F.col("reason").isNull()).select(*FIELDS)
