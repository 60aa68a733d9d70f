"""Event deduplication across micro-batches, no matter how often or late an event is delivered."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.times import HOUR_SECONDS
from waypost.operators.keyed import semi_join
from waypost.streaming.runner import StreamJob
from waypost.workspace import cached


class SeenIdStore:
    """The event IDs that a stream has processed, stored in a table instead of executor state."""

    def __init__(self, job: StreamJob, id_column: str, time_column: str):
        self._id = id_column
        self._hour = F.floor(F.unix_seconds(time_column) / HOUR_SECONDS).alias("hour")
        self._seen = job.table(
            "seen", f"{id_column} bigint, hour bigint", lambda df: df, "hour"
        )

    @contextmanager
    def first_deliveries(self, batch_df: DataFrame, tag: str) -> Iterator[DataFrame]:
        """Yield the batch's deduplicated, previously unseen events, then record their IDs.

        Duplicates share a timestamp, so only the buckets for the batch's hours are read.
        """
        with cached(batch_df):
            candidate_ids_df = self._seen.versions(near=batch_df.select(self._hour))
            duplicate_ids_df = semi_join(candidate_ids_df, batch_df.select(self._id))
            unseen_df = batch_df.dropDuplicates([self._id]).join(
                duplicate_ids_df, self._id, "left_anti"
            )
            with cached(unseen_df) as new_events_df:
                yield new_events_df
                self._seen.upsert(new_events_df.select(self._id, self._hour), tag)
