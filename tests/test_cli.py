"""End-to-end CLI tests that chain commands as an operator would. Malformed lines are synthetic."""

import json
import os
import signal
import threading

import pytest

from cabflow.cli import main
from cabflow.plans.catalog import discover_plans
from cabflow.schemas import DROPOFF_TIME
from cabflow.sources.stores import AppendLog, DayPartitionedTable
from tests.builders import make_csv_line
from tests.checks import group_rows

LONG_FLAG = "x" * 300


@pytest.fixture
def cabflow(work, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns printed rows by title."""
    (tmp_path / "csv").mkdir()
    long_flag_line = make_csv_line(store_and_fwd_flag=LONG_FLAG, total_amount="15.25")
    (tmp_path / "csv/clean.csv").write_text(f"header\n{make_csv_line()}\n")
    (tmp_path / "csv/mixed.csv").write_text(f"header\n{long_flag_line}\nnot a ride\n")

    def run(command: str, status: int = 0) -> dict[str, list[dict]]:
        command = command.replace(
            "TOPICS", "--topic-folder ~/topics --registry ~/registry"
        )
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == status
        )
        lines = [line.split(" ", 1) for line in capsys.readouterr().out.splitlines()]
        by_title = group_rows(lines, lambda line: line[0])
        return {
            title: [json.loads(row) for _, row in rows]
            for title, rows in by_title.items()
        }

    return run


def test_csv_to_printed_stats_end_to_end(spark, cabflow, tmp_path):
    cabflow("publish --input ~/csv TOPICS --quarantine ~/bad")
    quarantined_df = AppendLog(spark, str(tmp_path / "bad")).read()
    assert quarantined_df.select("file_name", "line_no").collect() == [("mixed.csv", 3)]

    read_rides_command = "read-rides TOPICS --checkpoint ~/reader --once --quarantine ~/unreadable --terminal"
    assert [
        ride["key_vendor_id"] for ride in cabflow(read_rides_command)["rides_avro"]
    ] == [1, 1]
    assert cabflow(read_rides_command) == {}

    output = cabflow("stream TOPICS --checkpoint ~/app --once --terminal")
    assert {ride["store_and_fwd_flag"] for ride in output.pop("rides")} == {
        "N",
        LONG_FLAG,
    }
    counts = {
        title: [list(row.values())[-1] for row in rows]
        for title, rows in output.items()
    }
    titles = ("trip_stats", "trip_pick_up_count_window", "trip_drop_off_count_window")
    assert counts == dict.fromkeys(titles, [2])

    results = cabflow(
        "read-results TOPICS --checkpoint ~/reader --once --quarantine ~/unreadable --terminal"
    )
    (stats,) = results["trip_stats_window"]
    assert stats["window"]["start"] == "2025-03-03T00:00:00.000+05:30"
    assert (stats["avg_window_total_amount"], stats["window_trip_count"]) == (15.0, 2)


def test_executors_write_output_to_files_by_default(spark, cabflow, tmp_path):
    cabflow("publish --input ~/csv TOPICS --quarantine ~/bad")
    assert (
        cabflow("read-rides TOPICS --checkpoint ~/reader --once --quarantine ~/dead")
        == {}
    )
    assert cabflow("stream TOPICS --results rides --checkpoint ~/app --once") == {}
    for output_dir in ("reader/printed/rides_avro", "app/printed/rides"):
        assert spark.read.text(f"{tmp_path}/{output_dir}/0*").count() == 2


def test_topic_to_backfilled_table_end_to_end(spark, cabflow, tmp_path):
    cabflow("publish --input ~/csv TOPICS --quarantine ~/bad")
    cabflow(
        "validate TOPICS --to-topic valid --checkpoint ~/c --once --quarantine ~/dead"
    )
    cabflow("upgrade TOPICS --to-topic upgraded --quarantine ~/unreadable")
    for topic in ("valid", "upgraded"):
        cabflow(
            f"land TOPICS --topic {topic} --output ~/{topic} --checkpoint ~/c/{topic} --once"
        )
        assert (
            spark.read.parquet(str(tmp_path / topic))
            .dropna(subset=DROPOFF_TIME)
            .count()
            == 2
        )
    output = cabflow(
        "stream TOPICS --landed ~/valid --results trip_stats --checkpoint ~/c --once --terminal"
    )
    assert [stats["trip_count"] for stats in output["trip_stats"]] == [2]
    cabflow("backfill --rides ~/valid --output ~/stats --days 2025-03-03")
    assert (
        DayPartitionedTable(spark, str(tmp_path / "stats"))
        .read()
        .first()
        .window_trip_count
        == 2
    )


def test_consumer_groups_resume_from_own_committed_offsets(cabflow):
    def consume(group_id: str, command: str = "read-rides") -> list[dict]:
        output = cabflow(
            f"{command} TOPICS --group {group_id} --checkpoint ~/c --quarantine ~/dead --terminal"
        )
        return sum(output.values(), [])

    cabflow("publish --input ~/csv TOPICS --quarantine ~/bad")
    assert [ride["key_vendor_id"] for ride in consume("billing")] == [1, 1]
    cabflow("publish --input ~/csv/clean.csv TOPICS --quarantine ~/bad")
    assert [ride["msg_offset"] for ride in consume("billing")] == [2]
    assert len(consume("audit/eu")) == 3

    cabflow("rekey TOPICS --to-topic by_route --quarantine ~/unmoved")
    cabflow(
        "retract TOPICS --topic by_route --to-topic trip_stats_window"
        " --checkpoint ~/c --once --quarantine ~/unreadable"
    )
    assert [
        stats["window_trip_count"] for stats in consume("billing", "read-results")
    ] == [2]


def test_rejected_file_fails_load_without_blocking_other_files(
    spark, cabflow, tmp_path
):
    cabflow(
        "load --input ~/csv --output ~/rides --quarantine ~/bad --whole-files", status=1
    )
    cabflow(
        "watch --input ~/csv --output ~/watched --quarantine ~/bad2 --checkpoint ~/c --once"
    )
    tables = (AppendLog(spark, str(tmp_path / name)) for name in ("rides", "watched"))
    counts = [table.read().count() for table in tables]
    assert counts == [1, 2]


def test_sigint_stops_streaming_command_gracefully(spark, cabflow, tmp_path):
    stop_event = threading.Event()

    def interrupt_after_first_batch() -> None:
        while not stop_event.wait(0.1):
            if (tmp_path / "c/csv_files/commits/0").exists():
                os.kill(os.getpid(), signal.SIGINT)
                return

    threading.Thread(target=interrupt_after_first_batch).start()
    try:
        cabflow(
            "watch --input ~/csv --output ~/rides --quarantine ~/bad --checkpoint ~/c"
        )
    finally:
        stop_event.set()
    assert AppendLog(spark, str(tmp_path / "rides")).read().count() == 2
    assert spark.streams.active == []


def test_plans_are_listed_and_run_by_name(spark, cabflow, tmp_path, small_dir, capsys):
    printed_rows = cabflow(f"run route_stats --data {small_dir}")["route_stats"]
    cabflow(f"run route_stats --data {small_dir} --output ~/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(printed_rows)
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_plans()
    )


def test_only_aggregates_can_be_published(cabflow):
    with pytest.raises(SystemExit):
        cabflow("stream TOPICS --checkpoint ~/app --publish rides")
