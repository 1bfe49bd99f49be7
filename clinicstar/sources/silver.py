"""The Silver layer: the four star tables with exact, unrounded values."""

from dataclasses import dataclass
from typing import Literal
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from clinicstar.schema import STAR_TABLES, Table
from clinicstar.sources.csv_tables import read_csv, write_csv
from clinicstar.sources.folders import Location
from clinicstar.sources.lake import Lake
from clinicstar.sources.scratch import COMPACT_CODEC

SilverFormat = Literal["parquet", "csv"]

_RUN_MARKER_PREFIX = "_run-"


class InconsistentStarError(RuntimeError):
    """The stored star tables were not all written by the same run."""


@dataclass(frozen=True)
class Silver:
    """The Silver tables of a lake, as Parquet or as CSV with headers for external warehouses.

    The four tables cannot be replaced atomically, so each gets a run marker once fully written.
    The markers let a restarted run resume and prevent reads that mix tables from different runs.
    """

    spark: SparkSession
    lake: Lake
    file_format: SilverFormat = "parquet"

    def write(self, table: Table, df: DataFrame, run_id: str) -> None:
        folder = self.lake.silver(table.name)
        output_df = df.select(table.columns)
        if self.file_format == "csv":
            write_csv(output_df, folder)
        else:
            output_df.write.mode("overwrite").parquet(folder, compression=COMPACT_CODEC)
        self._stamp(table, run_id).touch()

    def is_written(self, table: Table, run_id: str) -> bool:
        return self._stamp(table, run_id).exists()

    def read(self, table: Table) -> DataFrame:
        folder = self.lake.silver(table.name)
        if self.file_format == "csv":
            return read_csv(self.spark, folder, table.exact_schema)
        return self.spark.read.schema(table.exact_schema).parquet(folder)

    def read_star(self) -> dict[str, DataFrame]:
        """Read all four tables after checking that they were written by the same run."""
        run_markers = {table.name: self._stamps_on(table) for table in STAR_TABLES}
        if len(set(run_markers.values())) > 1 or not all(run_markers.values()):
            raise InconsistentStarError(
                f"the last refresh of {self.lake.root} did not finish: {run_markers}"
            )
        return {table.name: self.read(table) for table in STAR_TABLES}

    def _stamps_on(self, table: Table) -> tuple[str, ...]:
        return tuple(
            Location(self.spark, self.lake.silver(table.name)).names(
                f"{_RUN_MARKER_PREFIX}*"
            )
        )

    def _stamp(self, table: Table, run_id: str) -> Location:
        marker_name = _RUN_MARKER_PREFIX + quote(run_id, safe="")
        return Location(self.spark, f"{self.lake.silver(table.name)}/{marker_name}")
