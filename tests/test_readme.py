import re
from pathlib import Path

from pyspark.sql import functions as F

from rollcall.functions.payloads import encode
from rollcall.operators.grouping import member_count
from rollcall.plans.index import discover_jobs
from tests import replay
from tests.compare import assert_rows

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_job_is_listed():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []


def test_example_output_matches_replay(spark, awkward_dir, awkward_tables):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {
        "spark": spark,
        "lists_path": f"{awkward_dir}/user_lists.parquet",
        "users_path": f"{awkward_dir}/user_records.parquet",
    }
    exec(example, namespace)
    groups = namespace["groups"].select(
        "key", "version", "seq", member_count(), encode(F.col("value"))
    )
    users = awkward_tables["user_records"]
    lists = awkward_tables["user_lists"]
    assert_rows(groups, replay.exclusive_changes(users, lists))
