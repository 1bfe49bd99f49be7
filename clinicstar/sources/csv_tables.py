"""Write typed tables as CSV with headers, and read them back losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, StructType

from clinicstar.functions.amounts import strip_trailing_zeros

# Spark's defaults would trim values, escape quotes with a backslash and truncate microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite the table at ``folder``. Nulls are empty fields and embedded quotes are doubled."""
    formatted_decimals = {
        field.name: strip_trailing_zeros(col(field.name))
        for field in rows.schema
        if isinstance(field.dataType, DecimalType)
    }
    formatted_df = rows.withColumns(formatted_decimals)
    if len(formatted_df.columns) == 1:
        # A single empty field would produce a blank line, which readers skip, so write it as "".
        formatted_df = formatted_df.select(formatted_df[0].cast("string")).fillna("")
    writer = formatted_df.write.mode("overwrite")
    writer.options(maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a table written by ``write_csv``, failing on a corrupt file or mismatched header."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # A non-empty null token lets Spark distinguish an empty field from a quoted empty string.
    null_token = uuid4().hex if len(struct_type) > 1 else ""
    reader = spark.read.schema(struct_type).options(
        nullValue=null_token, **_CSV_OPTIONS
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST", enforceSchema=False)


def write_report(rows: DataFrame, folder: str) -> DataFrame:
    """Write a report of any size and read it back."""
    write_csv(rows, folder)
    return read_csv(rows.sparkSession, folder, rows.schema)


def write_summary(rows: DataFrame, folder: str) -> DataFrame:
    """Write a report with a small, fixed row count as a single file and read it back."""
    return write_report(rows.repartition(1), folder)
