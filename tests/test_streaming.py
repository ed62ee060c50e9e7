"""Tests for exactly-once stream results across batches, restarts and replays. All messages are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablescope.sources.keyed_tables import AggregatingTable
from tablescope.sources.tables import SCHEMAS
from tablescope.streaming.closes import DrawdownStream
from tablescope.streaming.feeds import FileStreamSource, await_all
from tablescope.streaming.orders import OrderMetricsStream
from tablescope.streaming.reviews import ReviewSentimentStream, ReviewWordsStream
from tablescope.text.word_model import WordModel
from tests.support import assert_rows

EARLY = datetime(2021, 1, 1)
LATE = datetime(2023, 1, 1)


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a helper that appends a source file and runs a new stream instance, replaying the last batch first."""

    def run_stream(stream_cls, table_name: str, rows: list[tuple], *args):
        table(SCHEMAS[table_name], rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        # Delete the last commit file to simulate a crash between writing the batch and committing it.
        for commits_dir in tmp_path.glob("job/progress/**/commits"):
            last_batch_id = max(
                (path.name for path in commits_dir.iterdir() if path.name.isdigit()),
                key=int,
                default="0",
            )
            for commit_file in [
                *commits_dir.glob(last_batch_id),
                *commits_dir.glob(f".{last_batch_id}.crc"),
            ]:
                commit_file.unlink()
        stream = stream_cls(spark, f"{tmp_path}/job")
        await_all(
            stream.start(
                FileStreamSource(f"{tmp_path}/feed", state_partitions=2), *args
            )
        )
        await_all(
            stream.start(
                FileStreamSource(f"{tmp_path}/feed", state_partitions=2), *args
            )
        )
        return stream

    return run_stream


def order(price: float) -> str:
    return json.dumps({"user_id": 7, "items": [{"price": price}]})


def test_redelivered_orders_are_deduplicated_regardless_of_lateness(deliver):
    first_batch = [(1, LATE, order(10)), (2, LATE, "not json")]
    assert_rows(
        deliver(OrderMetricsStream, "order_feed", first_batch).users(),
        [(7, 1, 10.0, 10.0, LATE)],
    )
    stream = deliver(
        OrderMetricsStream,
        "order_feed",
        [*first_batch, (3, EARLY, order(20)), (4, EARLY, order(0))],
    )
    assert_rows(stream.users(), [(7, 2, 30.0, 15.0, LATE)])
    expected_errors = [(2, "Malformed payload"), (4, "Order total must be positive")]
    assert_rows(stream.quarantine().select("message_id", "error"), expected_errors)


@pytest.mark.parametrize("lost_column", ["error", "total_spent"])
def test_failure_between_order_table_writes_causes_no_data_loss_or_duplicates(
    deliver, monkeypatch, lost_column
):
    messages = [(1, LATE, order(10)), (2, LATE, "not json")]
    original_merge = AggregatingTable.merge

    def failing_merge(target_table, updates_df):
        if lost_column in updates_df.columns:
            raise OSError("Storage is down")
        original_merge(target_table, updates_df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Storage is down"
    ):
        patch.setattr(AggregatingTable, "merge", failing_merge)
        deliver(OrderMetricsStream, "order_feed", messages)
    stream = deliver(
        OrderMetricsStream, "order_feed", [*messages, (3, EARLY, order(20))]
    )
    assert_rows(stream.users(), [(7, 2, 30.0, 15.0, LATE)])
    assert_rows(stream.quarantine(), [(2, LATE, "not json", "Malformed payload")])


def test_totals_are_correct_after_compaction_and_replay(spark, table, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    totals_table = AggregatingTable(
        spark, str(tmp_path), "key int, n bigint", ["key"], sum_by_key
    )
    for batch_id in (0, 0, 1, 2, 3, 4, 4, 5):
        totals_table.merge_once(
            table("key int, n bigint", [(batch_id % 2, 1), (9, batch_id)]), batch_id
        )
    assert_rows(totals_table.read(), [(0, 3), (1, 3), (9, 15)])


def test_restarted_stream_reuses_original_model(deliver):
    positive_model = WordModel(
        [1] * 5, {"lamp": [0, 0, 0, 0, 9], "other": [9, 9, 9, 9, 0]}
    )
    negative_model = WordModel([9, 0, 0, 0, 0], {})
    first_batch = [(1, LATE, "p", "a lamp", None), (2, None, None, None, 1)]
    deliver(ReviewSentimentStream, "reviews", first_batch, positive_model)
    stream = deliver(
        ReviewSentimentStream,
        "reviews",
        [*first_batch, (3, EARLY, "q", "LAMP", None)],
        negative_model,
    )
    assert_rows(
        stream.scored().drop("sentiment"), [(1, "p", 5), (2, None, 3), (3, "q", 5)]
    )


def test_word_counts_accumulate_across_batches(deliver):
    first_batch = [(1, LATE, None, "Good good lamp", 5), (2, None, None, "good", None)]
    deliver(ReviewWordsStream, "reviews", first_batch)
    stream = deliver(
        ReviewWordsStream, "reviews", [*first_batch, (3, EARLY, None, "the good", 5)]
    )
    assert_rows(stream.counts(), [(5, "good", 3, 2), (5, "lamp", 1, 1)])


def test_corrections_update_and_retract_stored_metrics(deliver):
    days = [date(2022, 3, 30), date(2022, 3, 31), date(2022, 4, 1)]
    first_batch = [
        *(("A", day, close, EARLY) for day, close in zip(days, [10.0, 8.0, 4.0])),
        ("B", days[0], 1.0, EARLY),
    ]
    stream = deliver(DrawdownStream, "daily_closes", first_batch)
    assert_rows(
        stream.symbols(),
        [("A", 3, days[2], 4.0, -0.6, -0.5), ("B", 1, days[0], 1.0, 0.0, None)],
    )
    stream = deliver(
        DrawdownStream,
        "daily_closes",
        [("A", days[1], 5.0, LATE), ("B", days[0], None, LATE), first_batch[1]],
    )
    assert_rows(stream.symbols(), [("A", 3, days[2], 4.0, -0.6, -0.2)])


def test_stream_loads_custom_model_by_import_path(deliver):
    stream = deliver(
        ReviewSentimentStream,
        "reviews",
        [(1, LATE, "p", "a 4", None)],
        "tests.test_text:by_last_digit",
    )
    assert_rows(stream.scored(), [(1, "p", 4, "Positive")])
