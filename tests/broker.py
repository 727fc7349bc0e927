"""A broker made up for the tests: a streaming source in place of the real one.

It has the options and columns of Spark's Kafka source, so jobs reach it through
the same reader.  Its server address is a folder of Parquet files with
the records it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from streamtally.sources.tables import MESSAGE_SCHEMA

REDELIVERED = 3  # records before its range that each read delivers again
TYPES = pa.schema({
    "topic": pa.string(), "partition": pa.int32(), "offset": pa.int64(), "key": pa.binary(), "value": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"), "timestampType": pa.int32(),
})


@dataclass
class Stretch(InputPartition):
    topic: str
    partition: int
    start: int
    end: int


class Broker(DataSource):
    @classmethod
    def name(cls) -> str:
        return "made_up_broker"

    def schema(self) -> str:
        return MESSAGE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TopicReader(self.options)


class TopicReader(DataSourceStreamReader):
    def __init__(self, options):
        self.folder = options["kafka.bootstrap.servers"]
        self.topics = options["subscribe"].split(",")
        self.earliest = options["startingOffsets"] == "earliest"

    def _records(self) -> pa.Table:
        return ds.dataset(self.folder).to_table(columns=TYPES.names, filter=pc.field("topic").isin(self.topics))

    def latestOffset(self) -> dict:
        last = self._records().group_by(["topic", "partition"]).aggregate([("offset", "max")]).to_pylist()
        return {f"{r['topic']}/{r['partition']}": r["offset_max"] + 1 for r in last}

    def initialOffset(self) -> dict:
        return {} if self.earliest else self.latestOffset()

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        named = [(*name.rsplit("/", 1), start.get(name, 0), stop) for name, stop in end.items()]
        return [Stretch(topic, int(number), first, stop) for topic, number, first, stop in named if stop > first]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        own = (pc.field("topic") == partition.topic) & (pc.field("partition") == partition.partition)
        own &= (pc.field("offset") >= partition.start - REDELIVERED) & (pc.field("offset") < partition.end)
        records = ds.dataset(self.folder).to_table(columns=TYPES.names, filter=own)
        records = records.set_column(5, "timestamp", records["timestamp"].cast(pa.timestamp("us")))
        yield from records.cast(TYPES).to_batches()
