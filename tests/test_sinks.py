"""Test that writes to folder, table and topic sinks are atomic, idempotent and non-destructive."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from bookwright.files import Location
from bookwright.schema import BOOK, BINARY, LONG, TIMESTAMP, TRADE, build_schema
from bookwright.session import scratch_tables, get_shared_dir
from bookwright.sinks.editions import Editions
from bookwright.sinks.folders import OutputFolder
from bookwright.sinks.replaceable import ConcurrentWriteError, ReplaceTable
from bookwright.sinks.tables import AppendTable, open_table
from bookwright.sinks.topics import DeliveryError, FolderTopic, trade_messages
from bookwright.sources.lines import read_lines
from bookwright.sources.messages import from_kafka, subscribe_folder
from bookwright.streaming.landing import TypedEventWriter
from bookwright.streaming.stream import Stream
from tests.builders import NOON, frame, trade, write_lines
from tests.compare import assert_same_rows, records

WRITE_FAILURE = (PySparkException, Py4JJavaError)


def test_failed_write_preserves_previous_output(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))

    def run_failing_write() -> None:
        failing_df = spark.range(1).select(
            raise_error("disk full").cast("string").alias("status")
        )
        with pytest.raises(WRITE_FAILURE, match="disk full"):
            folder.replace(failing_df)

    run_failing_write()
    with pytest.raises(FileNotFoundError):
        folder.read(TRADE)
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path))

    first_df = folder.replace(frame(spark, [trade("A")]))
    run_failing_write()
    assert_same_rows(folder.read(TRADE), [trade("A")])

    folder.replace(frame(spark, [trade("B")]))
    assert_same_rows(folder.read(TRADE), [trade("B")])
    assert_same_rows(first_df, [trade("A")])


def test_retried_run_replaces_only_its_own_partition(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    editions = Editions(spark, str(tmp_path))
    df = frame(spark, [trade("9:00"), trade("10:00")]).withColumn(
        "run", col("trade_id")
    )
    folder.replace_parts(df, "run", ["9:00", "10:00", "silent"])
    initial_partitions = editions.latest_parts()
    assert editions.superseded() == []

    retry_df = df.filter("run = '9:00'").withColumn("version", lit(2))
    folder.replace_parts(retry_df, "run", ["9:00"])
    assert editions.superseded() == [initial_partitions["9:00"]]
    expected = [trade("9:00", 2), trade("10:00")]
    assert_same_rows(folder.read(TRADE), expected)
    expected_with_run = [row | {"run": row["trade_id"]} for row in expected]
    assert_same_rows(folder.read_parts(TRADE, "run"), expected_with_run)
    assert read_lines(spark, str(tmp_path)).count() == 2

    folder.replace(frame(spark, [trade("whole")]))
    assert_same_rows(folder.read(TRADE), [trade("whole")])
    assert len(editions.superseded()) == 4


def test_files_are_read_in_natural_sort_order(spark, tmp_path):
    names = [
        "day 9/part-99999",
        "day 9/part-100000",
        "day 10/part-00000",
        "é 100%/part-1",
    ]
    for name in names:
        write_lines(tmp_path / name, [name])
    lines = read_lines(spark, str(tmp_path)).orderBy("seq")
    assert [row.line_text for row in lines.collect()] == names


def test_append_listing_cost_does_not_grow_with_run_count(spark, database, monkeypatch):
    table = AppendTable(spark, f"{database}.log", BOOK)
    df = frame(spark, [trade()])
    original_sql = spark.sql
    original_relative = Location._relative

    def measure_listing_sizes(run_id: str) -> list[int]:
        sizes = []

        def record_size(result, size: int):
            sizes.append(size)
            return result

        def spy_sql(statement: str):
            return record_size(result := original_sql(statement), result.count())

        def spy_relative(*args):
            return record_size(result := original_relative(*args), len(result))

        with monkeypatch.context() as patched:
            patched.setattr(spark, "sql", spy_sql)
            patched.setattr(Location, "_relative", spy_relative)
            table.append(df, run_id)
        return sizes

    baseline = measure_listing_sizes("first")
    table.append_runs(
        df.withColumn("run_id", lit("0")), [str(run) for run in range(40)]
    )
    assert measure_listing_sizes("last") == baseline
    assert table.read().count() == 3


def test_plain_table_append_preserves_layout_and_is_idempotent(
    spark, database, monkeypatch
):
    name = f"{database}.valid"
    frame(spark, [trade("old")]).withColumn("desk", lit(7)).write.saveAsTable(name)
    schema = spark.table(name).schema
    files = set(spark.table(name).inputFiles())
    df = frame(spark, [trade("A"), trade("B")]).repartitionByRange(2, "trade_id")
    original_move, moved = Location.move_to, []

    def fail_on_second_file(source: Location, target: Location) -> None:
        moved.extend([source] if source.path.endswith(".parquet") else [])
        if len(moved) == 2:
            raise OSError("stop made up for the test")
        original_move(source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stop made up"):
        patched.setattr(Location, "move_to", fail_on_second_file)
        open_table(spark, name, BOOK).append(df, "first")
    open_table(spark, name, BOOK).append(frame(spark, [trade("C")]), "second")
    for _ in range(2):
        open_table(spark, name, BOOK).append(df, "first")
    added = [trade(key, desk=None) for key in "ABC"]
    assert_same_rows(spark.table(name), [trade("old", desk=7), *added])
    assert spark.table(name).schema == schema
    assert files < set(spark.table(name).inputFiles())


def test_upserts_are_immediately_visible_and_survive_catalog_loss(
    spark, database, tmp_path
):
    spark.sql(f"CREATE DATABASE {database}_own LOCATION '{tmp_path}/100% sure'")
    name = f"{database}_own.book"
    frame(spark, [trade("A"), trade("B")]).write.saveAsTable(name)
    table = ReplaceTable(spark, name, BOOK)
    table.replace(table.read())
    table.upsert(frame(spark, [trade("A", 2), trade("C")]))
    table.upsert(frame(spark, [trade("A", 3)]))
    expected = [trade("A", 3), trade("B"), trade("C")]
    assert_same_rows(spark.table(name), expected)

    spark.sql(f"DROP VIEW {name}")
    reopened = ReplaceTable(spark, name, BOOK, create=False)
    assert_same_rows(spark.table(name), expected)
    reopened.replace(reopened.read())
    assert_same_rows(spark.table(name), expected)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(frame(spark, [trade("stale")]))


def test_scratch_tables_are_removed_on_context_exit(spark):
    with scratch_tables(spark, "test") as materialize:
        (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()


def test_append_rejects_null_trade_id_without_partial_write(spark, database):
    table = AppendTable(spark, f"{database}.valid", BOOK)
    with pytest.raises(WRITE_FAILURE, match="null trade_id"):
        table.append(frame(spark, [trade("A"), trade(None)]).repartition(2), "run")
    assert table.read().isEmpty()
    table.append(frame(spark, [trade("A")]), "run")
    assert_same_rows(table.read(), [trade("A", run_id="run")])


def test_tables_are_recovered_after_catalog_loss(spark, database):
    log = f"{database}.log"
    book = f"{database}.book"
    run_id = "it's 09:00/a=b%20"
    AppendTable(spark, log, BOOK).append(frame(spark, [trade("A")]), run_id)
    for version in (1, 2):
        ReplaceTable(spark, book, BOOK).replace(
            frame(spark, [trade("A", version)]), {version: 1}
        )
    for name in (log, book):
        spark.sql(f"DROP TABLE {name}")

    reopened = AppendTable(spark, log, BOOK, create=False)
    reopened.append(frame(spark, [trade("retried")]), run_id)
    assert_same_rows(spark.table(log), [trade("A", run_id=run_id)])
    assert ReplaceTable(spark, book, BOOK, create=False).notes.keys() == {
        "1",
        "2",
        "previous",
    }
    assert_same_rows(spark.table(book), [trade("A", 2)])


def test_plain_spark_table_can_be_replaced_unless_partitioned(spark, database):
    df = frame(spark, [trade("A")])
    df.write.saveAsTable(f"{database}.plain")
    table = ReplaceTable(spark, f"{database}.plain", BOOK)
    table.replace(table.read().withColumn("version", col("version") + 1))
    assert_same_rows(spark.table(table.name), [trade("A", 2)])

    df.write.partitionBy("status").saveAsTable(f"{database}.parts")
    with pytest.raises(ValueError, match="without partitions"):
        ReplaceTable(spark, f"{database}.parts", BOOK)


def test_replace_table_rejects_extra_columns_and_concurrent_writes(spark, database):
    frame(spark, [trade()]).withColumn("desk", lit(1)).write.saveAsTable(
        f"{database}.wider"
    )
    with pytest.raises(ValueError, match="desk"):
        ReplaceTable(spark, f"{database}.wider", BOOK)

    slow_writer, fast_writer = (
        ReplaceTable(spark, f"{database}.book", BOOK) for _ in range(2)
    )
    fast_writer.replace(frame(spark, [trade("fast")]))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.replace(frame(spark, [trade("slow")]))
    assert_same_rows(spark.table(fast_writer.name), [trade("fast")])


def test_tables_support_special_characters_in_location(spark, database, tmp_path):
    spark.sql(f"CREATE DATABASE {database}_odd LOCATION '{tmp_path}/100% sure'")
    log = AppendTable(spark, f"{database}_odd.log", BOOK)
    log.append(frame(spark, [trade()]), "run")
    for _ in range(2):
        ReplaceTable(spark, f"{database}_odd.book", BOOK).replace(log.read())
    assert_same_rows(spark.table(f"{database}_odd.book"), [trade()])
    assert [folder.name for folder in tmp_path.iterdir()] == ["100% sure"]


def test_published_messages_reach_a_subscriber(spark, tmp_path, database):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        delivered = topic.publish(
            trade_messages(frame(spark, [trade("A"), trade(None)]))
        )
        assert [row["trade_key"] for row in records(delivered)] == ["A"]
    subscription = subscribe_folder(spark, topic.path)
    stream = Stream(subscription, f"{database}.job", str(tmp_path / "progress"))
    writer = TypedEventWriter(stream)
    stream.run(writer)
    assert_same_rows(writer.table.read().select(*TRADE.names), [trade("A")] * 2)


def test_publish_assigns_unique_ids_and_is_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages = trade_messages(frame(spark, [trade()] * 3))
    assert topic.publish(messages.filter("false")).isEmpty()
    for run_id in ("first", "second", "first"):
        assert topic.publish(messages, run_id).count() == 3
    ids = [row.message_id for row in spark.read.parquet(topic.path).collect()]
    assert len(ids) == len(set(ids)) == 6


def test_publish_fails_if_the_topic_loses_messages(spark, tmp_path, monkeypatch):
    messages = trade_messages(frame(spark, [trade("A"), trade("B")]))
    original_move = Location.move_to

    def skip_first_file(source: Location, target: Location) -> None:
        if "part-00000" not in source.path:
            original_move(source, target)

    monkeypatch.setattr(Location, "move_to", skip_first_file)
    with pytest.raises(DeliveryError, match="1 of 2"):
        FolderTopic(str(tmp_path)).publish(messages.repartitionByRange(2, "trade_key"))


def test_kafka_message_ids_are_unique_and_increase_within_a_partition(spark):
    schema = build_schema(
        key=BINARY, value=BINARY, partition=LONG, offset=LONG, timestamp=TIMESTAMP
    )
    kafka_records = [
        {
            "key": key,
            "value": None,
            "partition": partition,
            "offset": offset,
            "timestamp": NOON,
        }
        for key, partition, offset in (
            (b"first", 1, 0),
            (b"other", 0, 1),
            (b"second", 1, 1),
        )
    ]
    messages = records(from_kafka(frame(spark, kafka_records, schema)))
    ids = {row["trade_key"]: row["message_id"] for row in messages}
    assert ids["first"] < ids["second"] and len(set(ids.values())) == 3
    assert {row["body"] for row in messages} == {b""}


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
