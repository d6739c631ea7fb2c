"""Test that replay is idempotent when a stream fails between writing and committing a batch."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, expr
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.operators.sgd import Training
from tallyloom.plans import ledger
from tallyloom.sources import blocks
from tallyloom.sources.inputs import load
from tallyloom.streaming import backfill
from tallyloom.streaming.spam import SpamLearning, SpamScoring
from tallyloom.streaming.text import WordCounts
from tests.building import (
    from_epoch_seconds,
    build_block,
    make_numbered_rows,
    encode_transaction,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_sql_definitions import DEFINITIONS


def stop_and_resume(spark, job, input_dir, output_dir):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_second_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", fail_after_second_batch)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, input_dir, output=str(output_dir))
    return job(spark, input_dir, output=str(output_dir))


@pytest.mark.parametrize(
    "job",
    [job for job in DEFINITIONS if job.__module__ == backfill.__name__],
    ids=lambda job: job.__name__,
)
def test_batch_replay_is_idempotent(spark, odd, tmp_path, job):
    assert_matches_sql(
        stop_and_resume(spark, job, odd, tmp_path), DEFINITIONS[job], odd
    )


def test_batch_replay_does_not_update_weights_twice(spark, odd, tmp_path):
    def read_weights(name):
        return SpamLearning(
            spark, str(tmp_path / name), Training(), unlabelled="test"
        ).weights()

    job = partial(backfill.stream_spam_learning, batches=3)
    resumed_df = stop_and_resume(spark, job, odd, tmp_path / "resumed")
    assert_same_rows(resumed_df, job(spark, odd, output=str(tmp_path / "unbroken")))
    assert_same_rows(read_weights("resumed"), read_weights("unbroken"))


def test_lines_with_malformed_features_are_quarantined(spark, tables, tmp_path):
    lines = [(1, "set", "good spam 1"), (2, "set", "bad spam 1x"), (3, "set", None)]
    input_dir = tables(spam_instances=lines, spam_weights=[("model_z", 1, 0.5)])
    predictions_df = backfill.stream_spam_scoring(
        spark, input_dir, output=str(tmp_path), batches=1
    )
    assert_same_rows(predictions_df, [(1, "good", 0.5, "spam")])
    job = SpamScoring(
        spark, str(tmp_path), load(spark, input_dir, "spam_weights"), "model_z"
    )
    assert_same_rows(job.quarantined(), [(2, "bad spam 1x")])


def test_running_job_updates_result_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = WordCounts(spark, str(tmp_path / "job"))
    query = job.start(
        spark.readStream.text(str(input_dir)).toDF("line"), interval="100 milliseconds"
    )
    try:
        for name, expected in [
            ("a", {"a": 1, "sea": 1}),
            ("b", {"a": 1, "b": 1, "sea": 2}),
        ]:
            (tmp_path / name).write_text(f"sea {name}\n")
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
            assert dict(job.result().collect()) == expected
    finally:
        query.stop()


def test_block_ingest_recovers_from_mid_batch_failure(
    spark, tables, tmp_path, monkeypatch
):
    files = [
        (
            f"blk{n}",
            from_epoch_seconds(n),
            build_block(n, *[encode_transaction(1, [n])] * 3),
        )
        for n in range(9)
    ]
    input_dir = tables(block_files=files)
    original_flatten = blocks.flatten_transactions
    failing_filter = assert_true(
        expr("file_name != 'blk4' or tx_no < 2"), "stopped on purpose"
    ).isNull()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(
            blocks,
            "flatten_transactions",
            lambda df: original_flatten(df).filter(failing_filter),
        )
        backfill.stream_block_ingest(spark, input_dir, output=str(tmp_path))
    resumed_df = backfill.stream_block_ingest(spark, input_dir, output=str(tmp_path))
    amount_col = "total_amount_satoshi"
    assert_same_rows(
        resumed_df.select(amount_col),
        ledger.ledger_etl(spark, input_dir).select(amount_col),
    )


def test_backfill_ingests_new_rows_and_rejects_out_of_order_rows(
    spark, tables, tmp_path
):
    def run_word_counts(lines: list[tuple]) -> dict[str, int]:
        input_dir = tables(corpus_lines=lines)
        result_df = backfill.stream_word_counts(
            spark, input_dir, output=str(tmp_path), batches=2
        )
        return dict(result_df.collect())

    lines = make_numbered_rows(["sea", "salt", "sea", "new sea"], "play")
    assert run_word_counts(lines[:3]) == {"sea": 2, "salt": 1}
    assert (
        run_word_counts(lines)
        == run_word_counts(lines)
        == {"sea": 3, "salt": 1, "new": 1}
    )
    with pytest.raises(ValueError, match="later line_id"):
        run_word_counts([*lines, (-999, "play", "early")])


def test_large_input_uses_bounded_batches_without_state_store(
    spark, tables, tmp_path, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    input_dir = tables(corpus_lines=make_numbered_rows(["sea"] * 3, "play"))
    job = WordCounts(spark, str(tmp_path))
    assert_same_rows(
        backfill.backfill(job, input_dir, ["corpus_lines"], 1, max_bytes=1),
        [("sea", 3)],
    )
    assert len(list(tmp_path.glob("result/changes/batch=*"))) == 3
    assert not (tmp_path / "checkpoint/state").exists()
