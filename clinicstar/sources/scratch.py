"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is read more than once is written as Parquet rather than cached. It then survives
executor loss, later reads benefit from column pruning, and the planner has accurate size
statistics when deciding whether to broadcast it.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clinicstar.concurrency import run_concurrently
from clinicstar.sources.folders import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# The Parquet codec for feed-sized tables, where smaller files justify the extra CPU cost.
COMPACT_CODEC = "zstd"

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("made_in_scope")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinicstar-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, empty folder that lasts until its ``scratch_scope`` or the application ends."""
    uri = f"{_shared_root(spark)}/clinicstar-{uuid4().hex}"
    _scoped_folders.get([]).append(OwnedFolder(spark, uri))
    return uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit.

    Jobs run in this scope so that a long-lived application does not accumulate staged tables.
    """
    created_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, truncating their lineage."""
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    rows.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage several independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    staged_dfs = run_concurrently(spark, [partial(stage, df) for df in tables.values()])
    return dict(zip(tables, staged_dfs, strict=True))
