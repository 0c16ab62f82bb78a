"""CSV sources and sinks: the raw feed as exported by the tills, and the stage datasets as
CSV files for hand-off to other tools.

CSV settings keep values exactly: doubled quotes are escapes inside quoted fields, no value
is trimmed, and timestamps are written as plain local date-times. In the tills' exports an empty
field is NULL; stage datasets write NULL as ``\\N``, so that empty text stays empty text.
For exports, multi-line fields are opt-in, because they stop a file from being split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.config import DEFAULT, FeedSettings
from salesflow.operators.clean import map_na_tokens
from salesflow.schemas import RAW_FEED

# Header names of the till export, in file order, and the feed columns they fill.
EXPORT_HEADERS = {
    "InvoiceNo": "invoice_no", "StockCode": "stock_code", "Description": "description",
    "Quantity": "quantity", "InvoiceDate": "invoice_date", "UnitPrice": "unit_price",
    "CustomerID": "customer_id", "Country": "country",
}

READ_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # Every field is read as text; NA tokens are mapped afterwards, so no value is
    # turned into NULL by the CSV reader itself except a truly empty field.
    "nullValue": "", "emptyValue": "",
    # Files whose columns stand in another order than in the first one are refused.
    "enforceSchema": "false",
}

WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

# Stage datasets: NULL and empty text differ. Fields may hold line breaks, so files are read
# whole and their size is limited when they are written.
STAGE_OPTIONS = WRITE_OPTIONS | {"nullValue": "\\N"}
ROWS_PER_FILE = 1_000_000


def read_feed_csv(spark: SparkSession, path: str, multi_line: bool = False,
                  source_file: str | None = None, settings: FeedSettings = DEFAULT.feed) -> DataFrame:
    """Read till export CSV files into the raw feed schema.

    Accepts the export's own header names or the feed's column names. All fields are read
    as text, NA tokens become NULL, and quantity, unit price and customer id are converted
    to the feed's numeric types (a non-numeric value fails the job). ``source_file`` is the
    file name of each row (taken from the file path when not given); ``ingest_ts`` is the
    time the file was read."""
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    text = reader.csv(path)
    renamed = text.withColumnsRenamed({k: v for k, v in EXPORT_HEADERS.items() if k in text.columns})
    missing = [c for c in EXPORT_HEADERS.values() if c not in renamed.columns]
    if missing:
        raise ValueError(f"CSV feed lacks columns: {missing}")
    tokens = list(settings.na_tokens)
    cols = {}
    for field in RAW_FEED.fields[:8]:
        value = F.when(F.col(field.name).isin(tokens), F.lit(None)).otherwise(F.col(field.name))
        if isinstance(field.dataType, T.StringType):
            cols[field.name] = F.col(field.name)
        elif isinstance(field.dataType, T.LongType):
            # Counts may be exported with a fractional part ("12.0").
            cols[field.name] = value.cast("decimal(38,10)").cast("bigint")
        else:
            cols[field.name] = value.cast("double")
    feed = renamed.select(
        *[cols[f.name].alias(f.name) for f in RAW_FEED.fields[:8]],
        (F.lit(source_file) if source_file else F.col("_metadata.file_name")).alias("source_file"),
        F.current_timestamp().alias("ingest_ts"),
    )
    return map_na_tokens(feed, settings)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, values unchanged; fails if ``path`` exists."""
    df.write.mode("errorifexists").options(**STAGE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Re-read CSV written by :func:`write_csv` with its declared schema; a malformed row
    fails the job."""
    return (spark.read.schema(schema).options(**STAGE_OPTIONS).option("mode", "FAILFAST")
            .option("multiLine", "true").csv(path))
