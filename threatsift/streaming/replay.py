"""Replay stored rows through a streaming job for backfills or testing against known data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from threatsift.session import run_concurrently
from threatsift.sources import deliveries
from threatsift.sources.storage import limit_listing_parallelism, new_scratch_path
from threatsift.streaming.runner import StreamRunner


@dataclass(frozen=True)
class ReplayFeed:
    """A feed that writes stored rows to a landing directory as Parquet, in timestamp order."""

    rows: DataFrame
    arrival: str = "received_at"

    def land(self, increment_df: DataFrame, path: str) -> None:
        increment_df.write.mode("append").parquet(path)

    def watch(self, path: str) -> DataFrame:
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(path)

    def increments(self, num_increments: int) -> list[DataFrame]:
        """Split the rows into equal-length intervals by arrival time."""
        arrival_micros = unix_micros(self.arrival)
        min_ts, max_ts = self.rows.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        min_ts, span = min_ts or 0, (max_ts or 0) - (min_ts or 0) + 1
        bounds = [
            timestamp_micros(lit(min_ts + span * i // num_increments))
            for i in range(num_increments + 1)
        ]
        arrival_col = col(self.arrival)
        return [
            self.rows.filter((arrival_col >= start) & (arrival_col < end))
            for start, end in zip(bounds, bounds[1:])
        ]


@dataclass(frozen=True, kw_only=True)
class NewsFileFeed(ReplayFeed):
    """A feed that restores archived news to its original CSV files and streams the file listing."""

    landing: str

    def land(self, increment_df: DataFrame, path: str) -> None:
        deliveries.unpack_news(increment_df, self.landing)
        deliveries.record_arrivals(increment_df.sparkSession, self.landing, path)

    def watch(self, path: str) -> DataFrame:
        return deliveries.read_arrivals_stream(self.rows.sparkSession, path)


def replay(
    job: Callable[..., StreamingQuery], feeds: Sequence[ReplayFeed], increments: int = 3
) -> None:
    """Write the feeds' rows one increment at a time, running the job after each.

    `job` is called with a `StreamRunner` and one stream per feed. It stops after every increment
    and resumes from its checkpoint, like a scheduled streaming job.
    """
    spark = feeds[0].rows.sparkSession
    scratch_path = new_scratch_path(spark, "replay")
    runner = StreamRunner(f"{scratch_path}/checkpoint")
    landing_paths = [f"{scratch_path}/landing-{i}" for i in range(len(feeds))]
    for increment_dfs in zip(*(feed.increments(increments) for feed in feeds)):
        pending_writes = zip(feeds, increment_dfs, landing_paths)
        run_concurrently(
            spark, *[partial(feed.land, df, path) for feed, df, path in pending_writes]
        )
        with limit_listing_parallelism(spark):
            streams = [feed.watch(path) for feed, path in zip(feeds, landing_paths)]
            job(runner, *streams).awaitTermination()
