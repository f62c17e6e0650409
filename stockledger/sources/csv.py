"""Header CSV sources and sinks.

Files are read by header name under a declared schema: a reordered or missing
header column fails the read instead of silently shifting values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Read-side null marker: what the CSV reader returns for an unquoted empty field.
NULL_MARKER = "\u0000"


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV file set at ``path``, replacing earlier output.

    Nulls are written as empty fields and empty strings as ``""`` (Spark's
    defaults) so both survive a read back; surrounding spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV file set with a declared schema, failing on bad input.

    ``enforceSchema=False`` makes Spark check each file's header against the
    schema's field names and order; FAILFAST rejects malformed values.  An
    unquoted empty field reads as null and a quoted ``""`` as an empty
    string: the null marker is set to a control character that text in these
    files never holds.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", NULL_MARKER)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
