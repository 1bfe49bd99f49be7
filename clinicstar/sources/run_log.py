"""The run log: the duration and output row count of each pipeline stage."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from clinicstar.functions.clock import utc_now, timestamp_ntz_literal
from clinicstar.sources.tables import literal_rows

log = logging.getLogger(__name__)


class RunLog:
    """Timings for the completed stages of one run."""

    def __init__(self) -> None:
        self._stages: dict[str, tuple[datetime, float]] = {}

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        started_at = utc_now()
        timer_start = time.perf_counter()
        yield
        seconds = round(time.perf_counter() - timer_start, 3)
        self._stages[name] = started_at, seconds
        log.info("%s took %.1f s", name, seconds)

    def append_to(
        self,
        spark: SparkSession,
        folder: str,
        run_id: str,
        row_counts: Mapping[str, int],
    ) -> None:
        """Append each stage's timing and row count to the Parquet table at ``folder``."""
        records = [
            {
                "run_id": run_id,
                "stage": name,
                "started_at": timestamp_ntz_literal(started_at),
                "seconds": seconds,
                "rows": lit(row_counts.get(name)).cast("bigint"),
            }
            for name, (started_at, seconds) in self._stages.items()
        ]
        literal_rows(spark, records).write.mode("append").parquet(folder)
