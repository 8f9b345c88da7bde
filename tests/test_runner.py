"""Test concurrent streaming queries: triggers, failures, output modes and restarts."""

import logging
import queue

import pytest
from pyspark.errors import StreamingQueryException
from cabflow.operators.messages import read_window_stats
from cabflow.streaming.runner import Output, StreamOptions, run, running, supervise
from tests import builders
from tests.builders import timestamp_at, encode_framed, make_message, ride
from tests.checks import FailingSink, collect_rows


class CollectingSink(queue.Queue):
    """A sink that queues each micro-batch's rows for the test to read."""

    def write(self, batch_df, label=None):
        self.put(collect_rows(batch_df))
        return True


@pytest.fixture
def send(tmp_path):
    """Return a function that appends rides to the ride topic as a single file."""

    def publish_rides(*rides: dict) -> None:
        messages = [
            make_message(0, encode_framed(row), msg_timestamp=row["received_at"])
            for row in rides
        ]
        builders.add_parquet_file(tmp_path, "ride_messages", messages)

    return publish_rides


def test_queries_consume_new_messages_until_one_stops(spark, work, send, caplog):
    send(ride())
    sink = CollectingSink()
    original_conf = spark.conf.getAll
    outputs = [
        Output("watched", work.ride_topic.read_stream(), "append", sink),
        Output("other", work.ride_topic.read_stream(), "append", CollectingSink()),
    ]
    with running(outputs, StreamOptions(work.checkpoints)) as queries:
        assert len(sink.get(timeout=120)) == 1
        send(ride(), ride())
        assert len(sink.get(timeout=120)) == 2
        queries[1].stop()
        with caplog.at_level(logging.WARNING):
            supervise(queries, until_all_end=False)
    assert f"{queries[1].name} stopped" in caplog.text
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_query_failure_stops_other_queries_and_is_reported(spark, work, send, caplog):
    send(ride())
    stream = work.ride_topic.read_stream()
    sinks = {"fine": CollectingSink(), "bad": FailingSink()}
    outputs = [Output(name, stream, "append", sink) for name, sink in sinks.items()]
    with pytest.raises(StreamingQueryException, match=FailingSink.MESSAGE):
        run(outputs, StreamOptions(work.checkpoints))
    assert "output bad" in caplog.text
    assert spark.streams.active == []
