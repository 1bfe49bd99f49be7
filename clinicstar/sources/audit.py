"""The audit table: one sequentially numbered record of counters per completed run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from clinicstar.functions.clock import utc_now, timestamp_ntz_literal
from clinicstar.schema import RUN_COUNTERS
from clinicstar.sources.folders import Location

AUDIT_SCHEMA = ", ".join(
    [
        "audit_id bigint",
        *(f"{counter} bigint" for counter in RUN_COUNTERS),
        "created_at timestamp_ntz",
        "run_id string",
    ]
)


@dataclass(frozen=True)
class AuditLog:
    """An append-only table at ``folder``. ID assignment assumes no concurrent runs."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the audit records, creating an empty table if none exists."""
        Location(self.spark, self.folder).make_folder()
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.folder)

    def append(self, counters_df: DataFrame, run_id: str) -> None:
        """Append a run's single row of counters, unless ``run_id`` is already logged."""
        last_id, last_created_at, already_logged = (
            self.read()
            .agg(
                F.max("audit_id"), F.max("created_at"), bool_or(col("run_id") == run_id)
            )
            .first()
        )
        if already_logged:
            return
        now = utc_now()
        record_df = counters_df.select(
            lit((last_id or 0) + 1).cast("bigint").alias("audit_id"),
            *(col(counter).cast("bigint") for counter in RUN_COUNTERS),
            # Keep timestamps monotonic despite clock skew between the machines that start runs.
            timestamp_ntz_literal(max(now, last_created_at or now)).alias("created_at"),
            lit(run_id).alias("run_id"),
        )
        record_df.write.mode("append").parquet(self.folder)
