"""Reading dropped CSV files that are stored line by line.

Each line is split with one regular expression (JVM side): a field is either
a double-quoted run, where ``""`` stands for one quote, optionally followed by
more text up to the next comma (kept as written, as CSV readers do), or any
text without a comma.  Quoted runs lose their outer quotes; fields are not
trimmed.  The missing-value markers of a text-only CSV read become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant import vocab

# What stands between a field's quotes; it never backtracks, so fields may be of any length.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?<=^|,)("{QUOTED}"[^,]*|[^,]*)'


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes removed, as an array of strings."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        quoted = x.rlike(rf'^"{QUOTED}"')
        inner = F.regexp_replace(F.regexp_extract(x, rf'^"({QUOTED})"', 1), '""', '"')
        rest = F.regexp_extract(x, rf'^"{QUOTED}"(.*)$', 1)
        return F.when(quoted, F.concat(inner, rest)).otherwise(x)

    return F.transform(raw, unquote)


def null_markers(fields: Column, markers=vocab.CSV_NULL_TOKENS) -> Column:
    """Replace missing-value markers in an array of fields with null."""
    arr = F.array(*[F.lit(m) for m in markers])
    return F.transform(fields, lambda x: F.when(F.array_contains(arr, x), F.lit(None)).otherwise(x))


def csv_scan(lines: DataFrame, *carried: str) -> DataFrame:
    """Split dropped CSV lines into fields, with their file's header fields.

    One row per line except each file's line 1: ``file_name, line_no, header,
    fields``, and the columns named in ``carried``.  The header is joined by file; files are few next to lines, so
    Spark broadcasts the header side when it is small and shuffles otherwise.
    """
    headers = (lines.where(F.col("line_no") == 1)
                    .select(F.col("file_name").alias("h_file"), split_fields(F.col("line")).alias("header")))
    body = lines.where(F.col("line_no") != 1).select(
        "file_name", "line_no", null_markers(split_fields(F.col("line"))).alias("fields"), *carried)
    j = body.join(headers, body.file_name == headers.h_file, "left")
    return j.select("file_name", "line_no", "header", "fields", *carried)


def read_csv_files(spark, path: str, markers=vocab.CSV_NULL_TOKENS) -> DataFrame:
    """Read headed CSV files from storage with every column as text.

    Doubled quotes inside quoted fields are unescaped, fields are not
    trimmed, and the missing-value markers become null (an empty field
    included), as a text-only CSV read does.
    """
    raw = (spark.read.option("header", "true").option("escape", '"').option("quote", '"')
                .option("inferSchema", "false")
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                .csv(path))
    marker_set = F.array(*[F.lit(m) for m in markers])
    return raw.select(*[F.when(F.array_contains(marker_set, F.col(f"`{c}`")), F.lit(None))
                         .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
