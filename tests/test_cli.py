import pytest

from rollcall.cli import main
from rollcall.plans.index import discover_jobs
from rollcall.sinks.batches import SnapshotFolder
from rollcall.streaming.catch_up import GroupStore
from rollcall.streaming.operators import get_materialized_table
from tests.compare import assert_rows, collect_sorted_rows

GROUP = '[{"id":"a","name":"Ann","group":"g"}]'


def run(command):
    main(command.split())


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Import both input topics from text files and return the CLI options that point to them."""
    input_dir = tmp_path_factory.mktemp("inputs")
    for topic, line in {
        "users": 'a|{"id":"a","name":"Ann"}',
        "user-lists": 'g|["a"]',
    }.items():
        (input_dir / topic).write_text(line)
        run(f"import --files {input_dir}/{topic} --topic {topic} --output {input_dir}")
    return f"--lists {input_dir}/topics/topic=user-lists --users {input_dir}/topics/topic=users"


@pytest.mark.parametrize(
    "command", ["groups --rule composite", "group-changes --rule conflated"]
)
def test_replay_commands_write_user_groups(spark, inputs, tmp_path, command):
    run(f"{command} {inputs} --output {tmp_path} --strict")
    output_df = SnapshotFolder(spark, f"{tmp_path}/user-groups").read()
    assert_rows(output_df, [("g", GROUP)], "msg_key", "msg_value")


def test_catch_up_populates_group_store(spark, inputs, tmp_path):
    run(f"catch-up {inputs} --output {tmp_path} --rule composite")
    assert_rows(
        GroupStore(spark, str(tmp_path)).table.read(), [("g", GROUP)], "key", "value"
    )


def test_materialize_consumes_stream_output(spark, inputs, tmp_path):
    common_options = (
        f"--state {tmp_path}/state --until-caught-up --max-batch-records 1000"
    )
    run(
        f"stream {inputs} --output {tmp_path} {common_options} --application-id producer"
    )
    run(
        f"materialize --topic {tmp_path}/user-groups --output {tmp_path}/view {common_options}"
    )
    table = get_materialized_table(spark, f"{tmp_path}/view").read()
    assert_rows(table, [("g", ["Ann"])], "key", "value.name")


def test_exports_topic_from_compacted_log(spark, awkward_dir, tmp_path):
    log_path = f"{awkward_dir}/broker_log.parquet"
    configs_path = f"{awkward_dir}/topic_configs.parquet"
    run(
        f"compact --log {log_path} --configs {configs_path} --output {tmp_path}/archive"
    )
    archive_path = SnapshotFolder(spark, f"{tmp_path}/archive").current().path
    run(f"export --log {archive_path} --topic out --output {tmp_path}/text")
    assert [topic_dir.name for topic_dir in tmp_path.glob("text/*/topic=*")] == [
        "topic=out"
    ]


@pytest.mark.parametrize("name", ["removed_keys", "membership_history"])
def test_reports_are_written(spark, awkward_dir, tmp_path, name):
    run(f"report {name} --data {awkward_dir} --output {tmp_path}")
    output_df = SnapshotFolder(spark, str(tmp_path)).read()
    assert_rows(
        output_df, collect_sorted_rows(discover_jobs()[name](spark, awkward_dir))
    )
