"""Load staged CSV files from external clinics directly into the Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from clinicstar.functions.parsing import null_if_missing, parse_as
from clinicstar.operators.frames import union_with_label
from clinicstar.schema import STAR_TABLES, Table
from clinicstar.sources.csv_files import CsvFiles, join_quoted_lines
from clinicstar.sources.folders import Location
from clinicstar.sources.gold import Warehouse
from clinicstar.sources.lines import read_lines
from clinicstar.sources.scratch import scratch_scope, stage_all
from clinicstar.sources.tables import Tables, replace_table

# The only strings treated as null in a staged file.
STAGE_NULL_TOKENS = ("", "NULL", "None")

REJECTS = "staged_rows"

_LINEAGE_COLUMNS = ["file_name", "line_no", "line_text"]


def cast_and_validate(df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to their declared types and add ``rejection``, null for valid rows.

    The rejection reason names the first column that cannot be parsed, does not fit its type, or is
    null despite being a key or required. Duplicate keys and orphans are left to post-load checks.
    """
    typed_columns, errors = [], []
    for field in table.fields:
        raw_value = col(field.name)
        value = parse_as(raw_value, field.form, STAGE_NULL_TOKENS).try_cast(
            field.declared_type
        )
        is_missing = null_if_missing(raw_value, STAGE_NULL_TOKENS).isNull()
        missing_error = f"missing_{field.name}" if field.required else None
        typed_columns.append(value.alias(field.name))
        errors.append(
            when(is_missing, missing_error).when(value.isNull(), f"bad_{field.name}")
        )
    return df.select(
        *_LINEAGE_COLUMNS, *typed_columns, coalesce(*errors).alias("rejection")
    )


def parse_staged_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse numbered CSV lines into one typed DataFrame per star table, routed by ``feed``."""
    files = CsvFiles(lines, STAR_TABLES, ignore_case=True)
    return stage_all(
        {
            table.name: cast_and_validate(files.rows(table), table)
            for table in STAR_TABLES
        }
    )


def get_accepted_rows(tables: Tables) -> dict[str, DataFrame]:
    """Return the rows that passed validation, keyed by table name."""
    return {name: df.filter(isnull("rejection")) for name, df in tables.items()}


def get_rejected_rows(tables: Tables) -> DataFrame:
    """Return the lines that failed validation, with their table, file and rejection reason."""
    lines = {
        name: df.select(*_LINEAGE_COLUMNS, "rejection") for name, df in tables.items()
    }
    return union_with_label(lines).filter(isnotnull("rejection"))


def load_staged_files(
    staging_dir: str, warehouse: Warehouse, *, multiline: bool = False
) -> DataFrame:
    """Overwrite the Gold tables with the files in ``<staging_dir>/<table name>``.

    Columns are matched by name, ignoring case and order. Extra fields are dropped and missing ones
    are null. A table without files is left empty. Returns the rejected lines, which are also
    written to the lake's quarantine.
    """
    dir_names = Location(warehouse.spark, staging_dir).names()
    locations = {
        t.name: f"{staging_dir}/{t.name}" for t in STAR_TABLES if t.name in dir_names
    }
    if not locations:
        raise FileNotFoundError(f"{staging_dir} has no folder named after a star table")
    with scratch_scope():
        lines = read_lines(warehouse.spark, locations)
        tables = parse_staged_lines(join_quoted_lines(lines) if multiline else lines)
        quarantined = replace_table(
            get_rejected_rows(tables), warehouse.lake.quarantine(REJECTS)
        )
        warehouse.load(get_accepted_rows(tables))
    return quarantined
