"""File readers: CSV and TSV in every parse mode, text, records, Parquet, XML and listings.

Schemas are declared wherever the caller knows them, so scans need no inference pass and Spark
can prune columns and push filters into the reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = False, sep: str = ",", date_format: str | None = None,
             multi_line: bool = False) -> DataFrame:
    """CSV under a declared schema, or as positional string columns ``_c0, _c1, ...``.

    Quotes are doubled inside quoted values and white space around values is kept. An unquoted
    empty field reads as NULL and a quoted empty one (``""``) as the empty string: the counterpart
    of :func:`sluice.sinks.writers.write_csv`. (The parser reports unquoted empty fields with a
    NUL-character marker that is then mapped to NULL, so empty text is never taken for NULL.)
    With ``multi_line`` quoted values may span lines; each file is then read by a single task.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", "\u0000").option("emptyValue", ""))
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if multi_line:
        reader = reader.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, header: bool = False, sep: str = ",") -> DataFrame:
    """CSV with column types inferred from the values (costs one extra pass over the files)."""
    return (spark.read.option("header", header).option("sep", sep)
            .option("inferSchema", True).csv(path))


def _with_corrupt(schema: T.StructType) -> T.StructType:
    if CORRUPT_COLUMN in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def scan_csv_permissive(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Keep malformed rows: parseable fields survive and the raw line is in ``_corrupt_record``."""
    return (spark.read.option("mode", "PERMISSIVE").option("sep", sep)
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .schema(_with_corrupt(schema)).csv(path))


def scan_csv_drop_malformed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Discard malformed rows, whichever columns a caller later selects or counts.

    Each line is parsed with ``from_csv`` against the full schema plus a corrupt-record field, and
    rows with a corrupt record are dropped. Spark's CSV expression optimisation would prune the
    parsed fields to the selected ones and change the outcome, so this function turns it off for
    the session (``spark.sql.optimizer.enableCsvExpressionOptimization=false``).
    """
    spark.conf.set("spark.sql.optimizer.enableCsvExpressionOptimization", "false")
    full = _with_corrupt(schema)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in full.fields)
    parsed = spark.read.text(path).select(F.from_csv(
        F.col("value"), ddl,
        {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    ).alias("r"))
    return parsed.where(F.col(f"r.{CORRUPT_COLUMN}").isNull()).select(
        *[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])


def scan_csv_failfast(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Raise on the first malformed row when the data is read."""
    return spark.read.option("mode", "FAILFAST").option("sep", sep).schema(schema).csv(path)


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | str, quote: str | None = None) -> DataFrame:
    """Headerless tab-separated files, plain or gzip (a gzip file is read by one task).

    ``quote=""`` turns quoting off, so a stray quote cannot swallow later tabs.
    """
    reader = spark.read.option("sep", "\t").schema(schema)
    if quote is not None:
        reader = reader.option("quote", quote if quote else "\u0000")
    return reader.csv(path)


def name_file_schema(spark: SparkSession, names_path: str) -> T.StructType:
    """All-string schema from a name file: names separated by tabs, spaces or line breaks.

    The name file is small and read once on the driver at plan time; duplicate names are rejected.
    """
    lines = [r[0] for r in spark.read.text(names_path).collect()]
    names = [n for line in lines for n in line.replace("\t", " ").replace("\r", " ").split(" ") if n]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate column names in {names_path}: {names}")
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def scan_with_name_file(spark: SparkSession, path: str, names_path: str, sep: str = ",") -> DataFrame:
    """Read data under nullable string columns named in a side file."""
    return spark.read.option("sep", sep).schema(name_file_schema(spark, names_path)).csv(path)


def lines_to_table(df: DataFrame, names: Sequence[str], sep: str = ",", col: str = "value") -> DataFrame:
    """Split text lines into named string columns, with no quote handling.

    Trailing empty values are kept; missing values are NULL.
    """
    parts = F.split(F.col(col), _regex_literal(sep), -1)
    return df.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def scan_text(spark: SparkSession, uri: str) -> DataFrame:
    """One row per line from any Hadoop-readable URI, with the source file name."""
    return spark.read.text(uri).select("value", F.col("_metadata.file_name").alias("file_name"))


def scan_records(spark: SparkSession, path: str, delimiter: str) -> DataFrame:
    """One row per record under a custom delimiter such as ``??``; newlines stay inside records."""
    return spark.read.option("lineSep", delimiter).text(path)


def scan_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def scan_if_exists(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Parquet files under a declared schema; no rows if nothing has been written at ``path`` yet.

    Only a missing path counts as empty. Taking an unreadable one for empty could repeat earlier work.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Bind a scan to a declared record type; missing columns are an error, not silent NULLs."""
    df = spark.read.format(fmt).load(path)
    have = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return df.to(schema)


def scan_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per ``row_tag`` element of XML files (declare a schema to keep text as written)."""
    reader = (spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
              .option("nullValue", "\u0000"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)


def generate_series(spark: SparkSession, start: int, stop: int, partitions: int | None = None) -> DataFrame:
    """Integers ``start`` to ``stop`` inclusive with a zero-based index ``idx``."""
    df = spark.range(start, stop + 1, 1, partitions) if partitions else spark.range(start, stop + 1)
    return df.select(F.col("id").alias("value"), (F.col("id") - F.lit(start)).alias("idx"))


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file below ``root`` (recursively) matching ``glob``: path, name, size and time.

    File contents are never read; only the listing's metadata columns are selected.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
          .option("pathGlobFilter", glob).load(root))
    return df.select("path", F.element_at(F.split("path", "/"), -1).alias("name"),
                     F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("last_modified"))


def partition_sizes(spark: SparkSession, root: str, column: str, glob: str = "*.parquet") -> DataFrame:
    """Data files of a partitioned table per value of one partition column, from the listing alone.

    ``files``, ``bytes`` and ``largest_bytes`` count all files below the folders ``column=<value>``, at any
    depth. The folder of missing values gives NULL.
    """
    value = F.regexp_extract("path", f"/{column}=([^/]*)/", 1)
    return (list_files(spark, root, glob)
            .groupBy(F.nullif(F.url_decode(value), F.lit("__HIVE_DEFAULT_PARTITION__")).alias(column))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
                 F.max("size_bytes").alias("largest_bytes")))
