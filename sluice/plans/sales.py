"""One sales table from two sources: office invoice lines and the tills' CSV exports.

Both are brought under one declared record type and written to a table partitioned by date. Malformed
till lines go to a quarantine table, so that every non-blank input line is accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.invoices import INVOICE_CSV_COLUMNS, read_invoice_csv, with_invoice_date
from sluice.plans.landing import is_blank
from sluice.session import fresh_path
from sluice.sinks.writers import write_partitioned
from sluice.sources.tables import read_table

SALE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])
QUARANTINE_COLUMNS = ("file_name", "line_no", "line")


def require_columns(df: DataFrame, columns: tuple[str, ...], source: str) -> None:
    """Raise ``ValueError`` if ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def _sales(lines: DataFrame, source: str) -> DataFrame:
    dated = with_invoice_date(lines).withColumns(
        {"source": F.lit(source), "loaded_at": F.current_timestamp()})
    return dated.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SALE_SCHEMA))


def load_sales(office: DataFrame, till_records: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write all sales to ``out_path`` by date, and malformed till records to ``quarantine_path``.

    Earlier output in both places is replaced. Columns are checked before anything is written.
    """
    require_columns(office, INVOICE_CSV_COLUMNS, "the office table")
    require_columns(till_records, QUARANTINE_COLUMNS, "the till export")
    read = read_invoice_csv(till_records.where(~is_blank("line")).select(*QUARANTINE_COLUMNS))
    tills = read.where("invoice_line IS NOT NULL").select("invoice_line.*")
    write_partitioned(_sales(office, "office").unionByName(_sales(tills, "till")), out_path, ["date"],
                      mode="overwrite", rebalance=True)
    read.where("invoice_line IS NULL").select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SALE_SCHEMA).parquet(path).select(*SALE_SCHEMA.fieldNames())


def etl_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Office and till sales in one table, written and read back."""
    out = fresh_path(spark, "sales")
    load_sales(read_table(spark, root, "invoice_lines"), read_table(spark, root, "invoice_csv"),
               out, fresh_path(spark, "sales-quarantine"))
    return read_sales(spark, out)
