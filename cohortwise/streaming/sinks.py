"""Exactly-once streaming sinks. Each query resumes from a checkpoint stored next to its table."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortwise.functions.sql import aggregate, derive
from cohortwise.sources.merged_table import MergedTable
from cohortwise.sources.releases import Release

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking this metric requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.RLock()


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. "1 minute"), or with availableNow."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _start_lock:
        return (
            writer.option("checkpointLocation", f"{path}.progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless the session sets a state store.

    Deduplication state retains every key indefinitely, so it would outgrow the executor heap.
    """
    with _start_lock:
        unset_keys = [
            key for key in ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class AppendSink:
    """A streaming sink that appends rows to a Parquet table."""

    stream: DataFrame
    path: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self.stream.writeStream.format("parquet").option("path", self.path)
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return _start_query(writer, self.path, interval)

    def read(self) -> DataFrame:
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            self.path
        )


@dataclass(frozen=True)
class UpsertSink:
    """A sink that upserts a streaming aggregate into a table, keeping the latest row per key."""

    stream: DataFrame
    path: str
    keys: Sequence[str]

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._upsert)
        return _start_query(writer, self.path, interval)

    def read(self) -> DataFrame:
        spark = self.stream.sparkSession
        if not Release.find(spark, self.path):
            return spark.createDataFrame([], self.stream.schema)
        return self._table(self.stream).read().drop("batch_no")

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        if not self._table(updates).merge(
            str(batch_id), derive(updates, batch_no=f"{batch_id}L")
        ):
            # A replayed batch must still be evaluated so the aggregation state includes it.
            updates.write.format("noop").mode("append").save()

    def _table(self, df: DataFrame) -> MergedTable:
        return MergedTable(
            df.sparkSession, self.path, "the stream", self._latest, batches_remembered=1
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in versions.columns if name not in self.keys]
        latest_exprs = {name: f"max_by({name}, batch_no)" for name in value_columns}
        return aggregate(versions, self.keys, **latest_exprs)


def process_available_data(sinks: Iterable[AppendSink | UpsertSink]) -> None:
    """Process all available data for each sink, blocking until every query finishes."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
