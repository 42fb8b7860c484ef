"""Streaming tests: restarts, crash recovery, and duplicate or late-arriving rows across micro-batches."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from boardpress.sources.stores import AppendLog
from boardpress.sources.warehouse import Warehouse
from boardpress.streaming.arrivals import start_stream, read_file_stream, replay_table
from boardpress.streaming.orders import (
    track_daily_scorecard,
    track_first_orders,
    track_growth_states,
)
from boardpress.streaming.uploads import (
    track_latest_valid_extracts,
    validate_upload_stream,
)
from tests.support import plain
from tests.support.odd_tables import make_metric_csv
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    create_df,
    collect_tuples,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in range(1, 5))


def make_order(order_id, user_id, day, hour=0):
    ordered_at = datetime(day.year, day.month, day.day, hour)
    return order_id, user_id, 1, "standard", ordered_at, ordered_at, Decimal(10)


def make_upload(upload_id, content, hour):
    return upload_id, "f", content and content.encode(), datetime(2026, 9, 1, hour)


class LandingFolder:
    """A streaming source folder where each file written by a test becomes one micro-batch."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / table
        self.table = table
        self.folder.mkdir()

    def drop(self, *rows):
        create_df(self.spark, rows, self.table).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.folder))

    def stream(self):
        return read_file_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )


def await_stream_result(result_and_query):
    result, query = result_and_query
    query.awaitTermination()
    return result


@pytest.fixture
def despite_crashes(monkeypatch):
    """Return a runner that injects a crash after every table write and restarts the stream until it completes."""

    def run_with_restarts(start_query):
        original_write = AppendLog._write

        def write_and_crash(*args):
            original_write(*args)
            raise OSError("crashed")

        with monkeypatch.context() as patch:
            patch.setattr(AppendLog, "_write", write_and_crash)
            for n_crashes in range(10):
                try:
                    result = await_stream_result(start_query())
                except StreamingQueryException as error:
                    assert "crashed" in str(error)
                else:
                    assert n_crashes > 0
                    return result
        pytest.fail("The stream made no progress")

    return run_with_restarts


def test_replay_delivers_all_rows_in_multiple_batches(spark, odd_dir, tmp_path):
    tables = Warehouse(spark, odd_dir)
    batch_sizes = {}
    counting_sink = SimpleNamespace(
        absorb=lambda batch_df, label: batch_sizes.update({label: batch_df.count()})
    )
    stream = replay_table(tables, "service_orders", str(tmp_path / "landing"))
    start_stream(stream, counting_sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert list(batch_sizes) == ["batch-0", "batch-1", "batch-2"]
    assert sum(batch_sizes.values()) == tables.orders.count()


def test_daily_scorecard_deduplicates_and_applies_late_orders(
    spark, tmp_path, despite_crashes
):
    orders = LandingFolder(spark, tmp_path, "service_orders")

    def start_query():
        return track_daily_scorecard(orders.stream(), str(tmp_path / "state"))

    orders.drop(
        make_order(1, 1, JANUARY), make_order(1, 1, JANUARY), make_order(2, 1, APRIL)
    )
    await_stream_result(start_query())
    orders.drop(
        make_order(2, 1, APRIL),
        make_order(3, 1, JANUARY),
        make_order(4, 2, JANUARY),
        make_order(5, None, JANUARY),
    )
    expected = [
        (JANUARY, "standard", 2, 4, 40, "batch-1"),
        (APRIL, "standard", 1, 1, 10, "batch-0"),
    ]
    assert_same_rows(despite_crashes(start_query).read(), expected)


def test_late_orders_correct_growth_states(spark, tmp_path, despite_crashes):
    orders = LandingFolder(spark, tmp_path, "service_orders")

    def start_query():
        return track_growth_states(orders.stream(), str(tmp_path / "state"))

    orders.drop(
        make_order(1, 1, FEBRUARY), make_order(2, 1, APRIL), make_order(3, 2, MARCH)
    )
    before = [(1, FEBRUARY, 1, "new"), (1, APRIL, 1, "returning"), (2, MARCH, 1, "new")]
    assert_same_rows(await_stream_result(start_query()).read(), before)
    orders.drop(
        make_order(4, 1, MARCH),
        make_order(5, 2, JANUARY),
        make_order(1, 1, FEBRUARY),
        make_order(6, 1, FEBRUARY),
    )
    after = [
        (1, FEBRUARY, 2, "new"),
        (1, MARCH, 1, "retained"),
        (1, APRIL, 1, "retained"),
    ]
    assert_same_rows(
        despite_crashes(start_query).read(),
        [*after, (2, JANUARY, 1, "new"), (2, MARCH, 1, "returning")],
    )


def test_orders_arriving_before_signup_record_are_retained(
    spark, tmp_path, despite_crashes
):
    signups = LandingFolder(spark, tmp_path, "signups")
    orders = LandingFolder(spark, tmp_path, "service_orders")

    def start_query():
        return track_first_orders(
            signups.stream(), orders.stream(), str(tmp_path / "state")
        )

    orders.drop(
        make_order(1, 1, JANUARY),
        make_order(2, 1, JANUARY),
        *(make_order(n, 1, MARCH, 20 - n) for n in range(3, 9))
    )
    assert collect_tuples(await_stream_result(start_query()).read()) == []
    signups.drop((1, datetime(2026, 2, 1, 12)))
    assert collect_tuples(await_stream_result(start_query()).read()) == [
        (1, FEBRUARY, 8, 7, 28, 0)
    ]
    orders.drop(make_order(9, 1, FEBRUARY), make_order(8, 1, MARCH, 12))
    assert collect_tuples(despite_crashes(start_query).read()) == [
        (1, FEBRUARY, 9, 8, 0, 28)
    ]


def test_each_upload_is_logged_once_and_accepted_or_quarantined(
    spark, tmp_path, despite_crashes
):
    uploads = LandingFolder(spark, tmp_path, "extract_uploads")

    def start_query():
        return validate_upload_stream(uploads.stream(), str(tmp_path / "state"))

    # The email address is synthetic.
    valid_upload = make_upload(1, make_metric_csv(1), 0)
    pii_upload = make_upload(2, "a\nkim@example.test", 0)
    uploads.drop(valid_upload, valid_upload)
    await_stream_result(start_query())
    uploads.drop(valid_upload, pii_upload, make_upload(3, None, 0))
    validator = despite_crashes(start_query)
    verdicts = validator.verdicts.read().select("upload_id", "verdict")
    assert_same_rows(verdicts, [(1, "accepted"), (2, "pii"), (3, "deletion")])
    assert_same_rows(validator.accepted.read().select("upload_id"), [(1,), (3,)])
    assert collect_tuples(validator.quarantine.read()) == [(*pii_upload, "pii")]


def test_stale_or_invalid_uploads_do_not_replace_latest_valid_extract(
    spark, tmp_path, despite_crashes
):
    uploads = LandingFolder(spark, tmp_path, "extract_uploads")

    def start_query():
        return track_latest_valid_extracts(
            uploads.stream(),
            create_files_df(spark, {"f": "old"}),
            str(tmp_path / "state"),
        )

    uploads.drop(
        make_upload(5, make_metric_csv(10), 5), make_upload(6, make_metric_csv(9), 6)
    )
    await_stream_result(start_query())
    uploads.drop(
        make_upload(7, make_metric_csv(20), 4),
        make_upload(4, make_metric_csv(20), 5),
        make_upload(6, make_metric_csv(9), 6),
    )
    uploads.drop(make_upload(8, None, 9))
    assert collect_tuples(despite_crashes(start_query).summary()) == [
        ("f", 5, 2, plain.sha256_hex(make_metric_csv(10)))
    ]
