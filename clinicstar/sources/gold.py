"""The Gold layer: the star schema as catalog tables with declared types, queryable with SQL."""

import re
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clinicstar.concurrency import run_concurrently
from clinicstar.schema import (
    DIM_APPOINTMENT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_TREATMENT,
    STAR_TABLES,
    Field,
    Table,
)
from clinicstar.sources.audit import AUDIT_SCHEMA
from clinicstar.sources.folders import Location
from clinicstar.sources.lake import Lake
from clinicstar.sources.tables import Tables

LAYERS = ("bronze", "silver", "gold")
AUDIT_TABLE = "etl_audit_log"

_LOAD_ORDER = ((DIM_PATIENT, DIM_DOCTOR), (DIM_APPOINTMENT,), (FACT_TREATMENT,))


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast a typed DataFrame to the declared Gold schema of ``table``.

    Columns are matched by name, ignoring case; extra ones are dropped and missing ones are null.
    Measures are rounded half up to two decimals and become null on overflow.
    """
    input_columns = {name.lower(): name for name in reversed(df.columns)}

    def cast_field(field: Field) -> Column:
        value = (
            col(input_columns[field.name]) if field.name in input_columns else lit(None)
        )
        return value.try_cast(field.declared_type).alias(field.name)

    return df.select([cast_field(field) for field in table.fields])


@dataclass(frozen=True)
class Warehouse:
    """A lake's catalog namespaces: ``<name>_bronze``, ``<name>_silver`` and ``<name>_gold``."""

    spark: SparkSession
    lake: Lake
    name: str = "clinic"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(f"not a plain warehouse name: {self.name!r}")

    @classmethod
    def named_after(cls, spark: SparkSession, lake: Lake) -> "Warehouse":
        """Return a warehouse named by a hash of the lake root, so lakes can share a catalog."""
        return cls(spark, lake, f"clinic_{sha256(lake.root.encode()).hexdigest()[:12]}")

    def qualified(self, table: str) -> str:
        """Return the namespace-qualified name of a Gold table."""
        return f"{self.name}_gold.{table}"

    def create(self) -> None:
        """Create the namespaces and the audit table if they do not exist."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.name}_{layer} LOCATION {{folder}}",
                folder=self._absolute(self.lake.layer(layer)),
            )
        Location(self.spark, self.lake.audit_log).make_folder()
        self._register(AUDIT_TABLE, AUDIT_SCHEMA)

    def attach(self) -> None:
        """Register existing Gold tables in the catalog, for example in a new session."""
        for table in STAR_TABLES:
            if not Location(self.spark, self.lake.gold(table.name)).exists():
                raise FileNotFoundError(
                    f"{self.lake.root} has no Gold table {table.name}"
                )
        self.create()
        for table in STAR_TABLES:
            self._register(table.name, table.declared_schema)

    def load(self, star: Tables) -> None:
        """Overwrite the four star tables, loading parent tables before their children."""

        def overwrite_table(table: Table) -> None:
            writer = (
                conform_to_schema(star[table.name], table)
                .write.format("parquet")
                .mode("overwrite")
            )
            folder = self._absolute(self.lake.gold(table.name))
            writer.saveAsTable(self.qualified(table.name), path=folder)

        self.create()
        for load_group in _LOAD_ORDER:
            run_concurrently(
                self.spark, [partial(overwrite_table, table) for table in load_group]
            )

    def refresh_audit_table(self) -> None:
        """Refresh the audit table's cached metadata so queries see newly appended records."""
        self.spark.catalog.refreshTable(self.qualified(AUDIT_TABLE))

    def read_star(self) -> dict[str, DataFrame]:
        return {
            table.name: self.spark.table(self.qualified(table.name))
            for table in STAR_TABLES
        }

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names in the Gold namespace."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(f"{self.name}_gold")
        try:
            return self.spark.sql(statement)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _register(self, table: str, schema: str) -> None:
        name = self.qualified(table)
        folder = self._absolute(self.lake.gold(table))
        if not self.spark.catalog.tableExists(name):
            ddl = f"CREATE TABLE {name} ({schema}) USING parquet LOCATION {{folder}}"
            self.spark.sql(ddl, folder=folder)
            return
        metadata_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        registered_folder = (
            metadata_df.filter("col_name = 'Location'").first().data_type
        )
        if self._absolute(registered_folder) != folder:
            raise ValueError(
                f"{name} belongs to another lake: it lies at {registered_folder}"
            )

    def _absolute(self, folder: str) -> str:
        # The catalog would resolve a relative path against its own warehouse directory.
        return Location(self.spark, folder).absolute()
