"""Saved tables as CSV files, written so that they can be read back unchanged, and read by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .store import checkpoint_table

#: Quotes are doubled within quoted fields. A missing value is an empty field, an empty text a quoted one.
DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What an empty field reads as before it becomes NULL; not a text that a file could hold.
MISSING = "\x00"
LINE = "_line"
#: A file is read back by one task, so it never holds more rows than this.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Save `df` as CSV files with a header line each, in the order of its columns; earlier files stay."""
    df.write.mode("append").options(**DIALECT, emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under `path` by their first line."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    # A task reads a block's lines in order.
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.collect():
        files.setdefault(row["header"], []).append(row["file"])
    return files


def read_csv(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of all CSV files under `path`, and the lines that are damaged.

    Columns are found by the name in each file's header, in any order; those
    that `schema` does not name are ignored, and those that a file lacks are
    NULL. A line is damaged if it has fewer or more fields than its header or a
    field that its column's type does not allow. Damaged lines come with their
    file. Texts may hold line breaks, so a file is read by one task.
    """
    kinds = {f.name: f.dataType for f in schema}
    rows, damaged = spark.createDataFrame([], schema), spark.createDataFrame([], "file string, line string")
    for header, files in sorted(_headers(spark, path).items()):
        names = spark.range(1).select(F.from_csv(F.lit(header), F.lit(", ".join(f"c{i} STRING" for i in range(header.count(",") + 1))), {"escape": '"'}).alias("h")).first()["h"]
        names = list(names)
        while names and names[-1] is None:
            names.pop()
        names = [n or f"_unnamed{i}" for i, n in enumerate(names)]
        written = StructType([*(StructField(n, kinds.get(n, StringType())) for n in names), StructField(LINE, StringType())])
        reader = spark.read.schema(written).options(**DIALECT, nullValue=MISSING, emptyValue="", multiLine=True, columnNameOfCorruptRecord=LINE, columnPruning=False)
        # Parsed once, for the rows and the damaged lines; Spark would also not count lines without reading their fields.
        read = checkpoint_table(spark, reader.csv(files).select("*", F.col("_metadata.file_path").alias("_file")))
        present = [F.col(f"`{c}`") if c in names else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
        rows = rows.unionByName(read.where(f"{LINE} IS NULL").select(*present))
        damaged = damaged.unionByName(read.where(f"{LINE} IS NOT NULL").select(F.col("_file").alias("file"), F.col(LINE).alias("line")))
    return rows, damaged
