"""Persistent log of rows read, rejected and written, or the error raised, per run and stage."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threatsift.sources.storage import Location

_ENTRY_SCHEMA = (
    "run_no int, stage string, status string, rows_read bigint, rows_refused bigint, "
    "duplicates_removed bigint, rows_written bigint, error string, "
    "started_at timestamp, ended_at timestamp"
)


@dataclass(frozen=True, kw_only=True)
class StageCounts:
    rows_read: int
    rows_refused: int = 0
    duplicates_removed: int = 0
    rows_written: int


class RunLog:
    """A log with one JSON file per entry. Writes need no Spark job, so they work when jobs fail."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        return self._spark.read.schema(_ENTRY_SCHEMA).json(str(self._folder))

    def next_run_no(self) -> int:
        prefixes = (name.partition("-")[0] for name in self._folder.entry_names())
        return 1 + max(
            (int(prefix) for prefix in prefixes if prefix.isdigit()), default=0
        )

    def record(
        self, run_no: int, stage: str, stage_fn: Callable[[], StageCounts]
    ) -> None:
        """Run a stage and log its row counts. On failure, log the error and re-raise it."""
        started_at = datetime.now(UTC).isoformat()

        def write_entry(**fields) -> None:
            timestamps = {
                "started_at": started_at,
                "ended_at": datetime.now(UTC).isoformat(),
            }
            entry = {"run_no": run_no, "stage": stage} | fields | timestamps
            (self._folder / f"{run_no:06d}-{stage}.json").write_text(
                json.dumps(entry) + "\n"
            )

        try:
            counts = stage_fn()
        except Exception as error:
            write_entry(status="failed", error=f"{type(error).__name__}: {error}")
            raise
        write_entry(status="ok", **asdict(counts))
