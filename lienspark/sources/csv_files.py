"""Comma-separated exports: the older headerless training export and applicant files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L

# The export written before loan ids were added: the same fields without loan_seq_no.
OLD_EXPORT_COLUMNS = L.EXPORT_COLUMNS[1:]


def write_training_csv(df: DataFrame, path: str) -> None:
    """Headerless comma-separated export in ``EXPORT_COLUMNS`` order; fails when ``path`` exists."""
    (df.select(*L.EXPORT_COLUMNS).write.mode("errorifexists")
       .option("header", False)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a training export as strings, named by position.

    Accepts the 18-field form (loan_seq_no first) and the older 17-field form,
    whose rows get a NULL loan_seq_no.  A 17-field line leaves the last of
    the 18 positions empty, which a real label never is, so the two forms are
    told apart per line with a column expression.
    """
    raw = (spark.read.schema(L.string_schema(L.EXPORT_COLUMNS))
           .option("header", False).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    short = F.col(L.EXPORT_COLUMNS[-1]).isNull()
    shifted = {L.EXPORT_COLUMNS[i + 1]: F.col(L.EXPORT_COLUMNS[i]) for i in range(len(OLD_EXPORT_COLUMNS))}
    cols = [F.when(short, F.lit(None).cast("string")).otherwise(F.col("loan_seq_no")).alias("loan_seq_no")]
    cols += [F.when(short, shifted[c]).otherwise(F.col(c)).alias(c) for c in L.EXPORT_COLUMNS[1:]]
    return raw.select(*cols)


def write_applicants_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header; fields quoted only where needed; NULL as an empty unquoted field."""
    (df.coalesce(1).write.mode("errorifexists")
       .option("header", True).option("encoding", "UTF-8").option("escape", '"')
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_applicants_csv(spark: SparkSession, path: str) -> DataFrame:
    """Applicant CSV with a header line: names from the header, every field a string, values untouched.

    An empty unquoted field is NULL while a quoted empty field ``""`` stays an
    empty string, so blank form fields survive the round trip.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", False).option("encoding", "UTF-8")
            .csv(path))
