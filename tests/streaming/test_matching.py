from millrace.session import settings
from millrace.streaming.matching import match_people
from millrace.streaming.runner import AVAILABLE_NOW, append_to_folder
from tests.support import timestamp_at, to_multiset, message


def test_join_state_survives_restarts_and_is_evicted_by_watermark(
    spark, tmp_path, inbox, checkpoint
):
    def run_batch(*messages):
        inbox.add(*messages)
        topic_streams = (
            inbox.stream().where(f"topic = '{name}'") for name in ("test", "people")
        )
        joined_df = match_people(*topic_streams)
        state_metrics_conf = {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        }
        with settings(spark, state_metrics_conf):
            query = append_to_folder(
                joined_df, f"{tmp_path}/out", checkpoint, AVAILABLE_NOW
            )
        query.awaitTermination()
        output_df = spark.read.schema(joined_df.schema).parquet(f"{tmp_path}/out")
        state_row_count = query.lastProgress.stateOperators[0].numRowsTotal
        matched_df = output_df.select(
            "test_offset_no", "event_offset_no", "event_pos", "same_salary"
        )
        return to_multiset(matched_df), state_row_count

    array_message = message(1, [{"id": 1}], topic="test")
    pairs, initial_state_row_count = run_batch(
        message(0, {"id": 1}, timestamp_at(0), topic="test"), array_message
    )
    assert not pairs
    outside_join_window = message(3, {"id": 1}, timestamp_at(10.01))
    pairs, _ = run_batch(
        message(2, [{"id": 1, "salary": 5}, {"id": 1}, {}], timestamp_at(10)),
        outside_join_window,
    )
    assert pairs == to_multiset([(0, 2, 1, False), (0, 2, 2, True)])
    later_messages = message(4, {"id": 2}, timestamp_at(999), topic="test"), message(
        5, {"id": 3}, timestamp_at(999)
    )
    assert run_batch(*later_messages) == (pairs, initial_state_row_count + 1)
