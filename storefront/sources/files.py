"""Record files: JSON arrays, CSV with a header, flattening and seed loading.

CSV cells may hold commas, doubled quotes and line breaks (JSON text, postal
addresses), so files are written with '"' as both quote and escape character
and read back in multi-line mode.  A multi-line file cannot be split, so CSV
reads scale with the number of files; writers produce one file per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_json_records(spark: SparkSession, path: str, schema: StructType,
                      json_lines: bool = False) -> DataFrame:
    """Read files holding one JSON array of records (or JSON Lines), nesting kept."""
    return spark.read.schema(schema).option("multiLine", str(not json_lines).lower()) \
        .option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def write_json_arrays(df: DataFrame, path: str, compressed_records: int | None = None) -> None:
    """Write records as JSON arrays, one per file, with every record on a line of its own and
    NULL fields as JSON null.

    With ``compressed_records``, files are compressed with gzip and hold at most so many records
    each: one task reads a compressed file, so many files keep many tasks busy.
    """
    def bracketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"value": ["["]})
        records = 0
        for batch in batches:
            lines = []
            for line in batch.column("value").to_pylist():
                if records == compressed_records:
                    lines += ["]", "["]
                    records = 0
                lines.append("," + line if records else line)
                records += 1
            if lines:
                yield pa.RecordBatch.from_pydict({"value": lines})
        yield pa.RecordBatch.from_pydict({"value": ["]"]})

    options = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}
    lines = df.select(F.to_json(F.struct("*"), options).alias("value")).mapInArrow(bracketed, "value string")
    # A full array has two lines more than records, so the next file begins with the next array.
    layout = {"compression": "gzip", "maxRecordsPerFile": compressed_records + 2} if compressed_records else {}
    lines.write.options(**layout).text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON arrays whose records each have a line of their own.  Unlike a document that has
    to be parsed as a whole, one large array is split over many tasks.  A line that is neither a
    record nor a bracket is an error."""
    line = F.regexp_replace(F.regexp_replace("value", r"\A[\s\[,]+", ""), r"[\s\],]+\z", "")
    options = {"mode": "FAILFAST", "timestampFormat": TIMESTAMP_FORMAT}
    return spark.read.text(path).select(line.alias("line")).where("line != ''") \
        .select(F.from_json("line", schema, options).alias("record")).select("record.*")


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header under a fixed schema; empty cells are NULL."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, since CSV cells hold scalars only."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as CSV with a header; NULL is an empty cell."""
    _csv_ready(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Spread nested structs into ``parent<sep>child`` columns; arrays stay whole.

    A NULL struct gives NULL in every column it spreads into.
    """
    def walk(dtype: StructType, prefix: list[str]) -> list[Column]:
        out = []
        for f in dtype.fields:
            names = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                out += walk(f.dataType, names)
            else:
                ref = F.col(".".join(f"`{n}`" for n in names))
                out.append(ref.alias(sep.join(names)))
        return out

    return df.select(*walk(df.schema, []))


def load_seed(spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None) -> DataFrame:
    """Load a seed CSV: every column read as text, then cast to its pinned type."""
    raw = spark.read.options(**{**CSV_OPTIONS, "inferSchema": "false"}).csv(path)
    column_types = column_types or {}
    return raw.select(*[
        (F.to_timestamp(F.col(f"`{c}`"), TIMESTAMP_FORMAT) if column_types.get(c) == "timestamp"
         else F.col(f"`{c}`").cast(column_types.get(c, "string"))).alias(c)
        for c in raw.columns])
