"""Records of comma-separated files that arrive whole, each as one text in a table of deliveries.

A file is cut into records, and a record into fields, by regular expressions
whose repeats never give back what they matched: one pass over the text, at any
length, in the JVM. A quote opens a stretch in which commas and line breaks
belong to the value, and a doubled quote closes and opens it again, so no state
has to be kept. Many files are read side by side; nothing is shuffled.

The first record names the columns. Its order may differ from file to file:
values are looked up by name (:func:`value_of`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A record and its line end (LF, CRLF or the end of the text); a carriage return elsewhere belongs to the value.
RECORD = r'((?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))*+)(?:\r?\n|\z)'
# A field of a record that was given a leading comma.
FIELD = r',((?:[^",]++|"[^"]*+"?+)*+)'
BYTE_ORDER_MARK = "\ufeff"
FIRST_LINE = 2


def _unquoted(field: Column) -> Column:
    """The value of a field: without its outer quotes, doubled quotes single; null if nothing is left."""
    inner = F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value != "", value)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1)), _unquoted)


def read_records(deliveries: DataFrame, content: str = "content") -> DataFrame:
    """One row for each record below the header of every delivered file.

    Keeps the other columns of ``deliveries`` and adds line_no (2 for the first
    record; blank lines and a byte-order mark do not count), names (the file's
    columns), fields (the values; empty ones are null) and surplus (true when a
    record has more fields than the header).
    """
    others = [c for c in deliveries.columns if c not in (content, "line_no", "names", "fields", "surplus")]
    text = F.ltrim(F.col(content), F.lit(BYTE_ORDER_MARK))
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD), F.lit(1)), lambda r: r != "")
    cut = deliveries.select(*others, records.alias("_records"))
    header = _fields(F.get("_records", F.lit(0)))
    below = F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    rows = cut.select(*others, header.alias("names"), F.posexplode(below).alias("_at", "_record"))
    read = rows.select(*others, (F.col("_at") + FIRST_LINE).cast("long").alias("line_no"), "names", _fields(F.col("_record")).alias("fields"))
    return read.withColumn("surplus", F.size("fields") > F.size("names"))


def value_of(name: str | Column, names: str = "names", fields: str = "fields") -> Column:
    """A record's value in the column ``name``; null when the file or the record lacks it."""
    name = F.lit(name) if isinstance(name, str) else name
    return F.get(F.col(fields), (F.array_position(F.col(names), name) - 1).cast("int"))


def read_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files in ``folder`` as a table of deliveries: delivery_id, source_file, received_at, content.

    A file's modification time says when it was delivered, and its path which file it is.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(path, F.col("_metadata.file_modification_time")).alias("delivery_id"),
        path.alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )
