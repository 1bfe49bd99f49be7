"""Track changes over time: patient version history and diffs between star schema snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from clinicstar.operators.diff import classify_changes
from clinicstar.operators.frames import union_with_label
from clinicstar.operators.running import Earlier, running
from clinicstar.operators.skew import find_hot_groups
from clinicstar.plans.cleaning import standardise, valid_rows
from clinicstar.schema import PATIENTS, STAR_TABLES
from clinicstar.sources.scratch import stage
from clinicstar.sources.tables import Tables


def patient_versions(raw_patients: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version each time a patient's attributes change.

    Rows are ordered by arrival. Differences removed by standardisation do not create a version.
    """
    keys = ["patient_id"]
    order_cols = ["received_at", "row_seq"]
    attribute_cols = PATIENTS.columns[1:]
    valid_df = standardise(valid_rows(raw_patients, PATIENTS), PATIENTS)
    df = stage(
        valid_df.select(*keys, *order_cols, struct(*attribute_cols).alias("details"))
    )
    hot_keys = find_hot_groups(df, keys)
    with_previous = running(
        df, keys, order_cols, {"before": Earlier.nearest("details")}, hot=hot_keys
    )
    changes = with_previous.filter("NOT details <=> before").drop("before")
    versions = running(
        changes, keys, order_cols, {"earlier": Earlier.count()}, hot=hot_keys
    )
    valid_to_agg = {"valid_to": Earlier.nearest("received_at")}
    return running(
        versions, keys, order_cols, valid_to_agg, descending=True, hot=hot_keys
    ).selectExpr(
        "patient_id",
        "earlier + 1 AS version_no",
        "details.*",
        "received_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def star_changes(old: Tables, new: Tables) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots, ignoring load timestamps."""
    return union_with_label(
        {
            table.name: classify_changes(
                old[table.name], new[table.name], table.key, ignore=["load_timestamp"]
            ).withColumnRenamed(table.key, "business_id")
            for table in STAR_TABLES
        }
    )
