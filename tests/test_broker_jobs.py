"""Jobs that read a broker, from their first start over a restart to the end."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streamtally.plans import click_stream as CS
from streamtally.plans import counters_sql
from streamtally.plans import word_streams as WS
from streamtally.sources.streams import kafka_message_stream
from streamtally.sources.tables import WEBLOG_TOPICS, read_table
from streamtally.streaming.jobs import interval_word_counts
from streamtally.workers import ensure_importable
from tests.broker import Broker
from tests.oracle import rows_of_spark, rows_of_sql
from tests.test_streams import quiet


@pytest.fixture()
def broker(spark, tiny, scratch):
    """Address of a broker, and a function that has producers send the records
    up to an offset of every partition (all by default)."""
    ensure_importable(spark)
    spark.dataSource.register(Broker)
    address, sent = os.path.join(scratch, "broker"), [0]

    def send(until: int = 1 << 40) -> None:
        new = (F.col("offset") >= sent[0]) & (F.col("offset") < until)
        read_table(spark, tiny, "log_messages").where(new).coalesce(1).write.mode("append").parquet(address)
        sent[0] = until

    return address, send


def _subscribe(spark, address, topics, **kwargs):
    options = {"kafka.bootstrap.servers": address}
    return kafka_message_stream(spark, topics, options, starting_offsets="earliest", source=Broker.name(), **kwargs)


def test_click_job_over_a_broker(spark, tiny, scratch, broker):
    address, send = broker
    tables = CS.ClickJobTables(os.path.join(scratch, "job"))
    send(30)
    CS.click_stats_job(
        spark, _subscribe(spark, address, WEBLOG_TOPICS, group="clicks"), tables,
        stored_course=read_table(spark, tiny, "course_counts"),
        stored_search=read_table(spark, tiny, "referral_counts"),
    )
    send()
    CS.click_stats_job(spark, _subscribe(spark, address, WEBLOG_TOPICS, group="clicks"), tables)
    assert rows_of_spark(CS.counter_contents(spark, tables)) == rows_of_sql(tiny, counters_sql.CLICK_STATS_STREAM)


def test_topic_jobs_over_a_broker(spark, tiny, scratch, broker):
    address, send = broker
    send(20)
    for _ in range(2):
        for column in ("value", "key"):
            records = _subscribe(spark, address, ["chat"], group=f"{column}-words")
            quiet(WS.topic_word_count_job, records, column, f"{scratch}/{column}")
        quiet(WS.message_count_job, _subscribe(spark, address, ["chat,weblog", "chat"]), f"{scratch}/messages")
        send()
    for column, replay in (("value", WS.topic_value_word_count), ("key", WS.topic_key_word_count)):
        counts = interval_word_counts(spark, f"{scratch}/{column}/counts")
        assert rows_of_spark(counts) == rows_of_spark(quiet(replay, spark, tiny))
    messages = spark.read.parquet(f"{scratch}/messages/counts").agg(F.sum("messages")).first()[0]
    records = read_table(spark, tiny, "log_messages").where("topic IN ('chat', 'weblog')")
    assert messages == records.select("topic", "partition", "offset").distinct().count()


def test_a_job_starts_with_new_records_unless_told_otherwise(spark, scratch, broker):
    address, send = broker
    send(20)
    options = {"kafka.bootstrap.servers": address}
    start = lambda: quiet(
        WS.message_count_job, kafka_message_stream(spark, ["chat"], options, source=Broker.name()), f"{scratch}/job"
    )
    start()
    send(25)
    start()
    counted = spark.read.parquet(f"{scratch}/job/counts").agg(F.sum("messages")).first()[0]
    sent = spark.read.parquet(address).where("topic = 'chat'")
    again = sent.where("offset BETWEEN 17 AND 19")  # the broker delivers these with the new ones
    assert counted == sum(t.select("partition", "offset").distinct().count() for t in (sent.where("offset >= 20"), again))


def test_options_reach_the_reader():
    class Reader:
        def __init__(self):
            self.set = {}

        def format(self, name):
            self.set["format"] = name
            return self

        def options(self, **options):
            self.set.update(options)
            return self

        def option(self, name, value):
            self.set[name] = value
            return self

        def load(self):
            return self

        def select(self, *columns):
            self.set["columns"] = columns
            return self

    class Session:
        readStream = Reader()

    options = {"kafka.bootstrap.servers": "a:1,b:1", "kafka.security.protocol": "SSL"}
    got = kafka_message_stream(Session(), ["x,y", "x"], options, group="g", max_offsets_per_trigger=7).set
    assert got.pop("columns")[:3] == ("topic", "partition", "offset")
    assert got == {
        "format": "kafka", "subscribe": "x,y", "startingOffsets": "latest", "kafka.group.id": "g",
        "maxOffsetsPerTrigger": 7, **options,
    }
