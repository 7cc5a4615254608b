"""Tests that batches read state from Spark's state store at a cost proportional to batch size."""

from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollcall.session import checkpoint, releasing_steps
from rollcall.streaming.state import Batch, Workspace
from tests.compare import assert_rows, collect_sorted_rows

NUM_STORED_KEYS = 100_000


def run_state_batch(workspace, batch_id, keys_df, value):
    updates_df = keys_df.withColumn("value", F.lit(value))
    state = Batch(workspace, batch_id, batch_id).state("table", updates_df)
    state.save(updates_df)
    return state.before(updates_df)


@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_batch_reads_only_its_own_keys_from_large_state(spark, tmp_path, key_type):
    def make_keys(*range_args):
        return spark.range(*range_args).select(F.col("id").cast(key_type).alias("key"))

    with closing(Workspace(str(tmp_path))) as workspace:
        run_state_batch(workspace, 0, make_keys(NUM_STORED_KEYS), "first")
        assert run_state_batch(workspace, 1, make_keys(0), "none").isEmpty()
        previous_df = run_state_batch(
            workspace, 2, make_keys(-100, NUM_STORED_KEYS, 100), "second"
        )
        assert collect_sorted_rows(previous_df, "key") == collect_sorted_rows(
            make_keys(0, NUM_STORED_KEYS, 100)
        )
        assert_rows(previous_df.select("value").distinct(), [("first",)])

        progress = workspace.queries["table"].lastProgress
        assert progress.stateOperators[0].numRowsTotal == NUM_STORED_KEYS + 1
        assert (
            progress.numInputRows == progress.stateOperators[0].numRowsUpdated == 1001
        )


def test_batch_retry_is_idempotent_and_earlier_batches_are_cleaned_up(spark, tmp_path):
    keys_df = spark.range(1).toDF("key")
    with closing(Workspace(str(tmp_path))) as workspace:
        for batch_id in range(3):
            run_state_batch(workspace, batch_id, keys_df, batch_id)
            workspace.release_before(batch_id)
    assert {folder.name[-1] for folder in tmp_path.glob("**/batch=*")} == {"2"}
    with closing(Workspace(str(tmp_path))) as restarted_workspace:
        assert_rows(run_state_batch(restarted_workspace, 2, keys_df, -1), [(0, 1)])
        assert_rows(run_state_batch(restarted_workspace, 3, keys_df, 3), [(0, 2)])


def test_releasing_steps_deletes_checkpoint_files_on_exit(spark):
    with releasing_steps():
        file = Path.from_uri(checkpoint(spark.range(1)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()
