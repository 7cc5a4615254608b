import pytest

from rollcall.sinks.batches import BatchFolder
from rollcall.sinks.quarantine import skip_revalidation, quarantine_rejected
from rollcall.sources.topics import RECORD_SCHEMA, Topic
from rollcall.users import ID_LIST_FORMAT
from tests.builders import at, make_dataframe, topic
from tests.compare import assert_rows


@pytest.mark.parametrize("max_suspects", [0, 2, 3])
def test_skip_revalidation_accepts_same_records_regardless_of_threshold(
    spark, tmp_path, max_suspects
):
    # "[oops" is an intentionally malformed payload.
    valid = [(0, "a", "[]"), (1, "b", '["x"]'), (3, "a", None)]
    invalid = [
        (1, "c", "[oops"),
        (-(2**63), "c", "[oops"),
        (2, None, "[]"),
        (None, "d", "[oops"),
    ]
    rows = [(seq, 0, at(0), key, value) for seq, key, value in valid + invalid]
    lists = Topic(make_dataframe(spark, rows, RECORD_SCHEMA), ID_LIST_FORMAT)
    rejected = quarantine_rejected({"lists": lists}, BatchFolder(spark, str(tmp_path)))
    (validated,) = skip_revalidation([lists], rejected, max_suspects)
    assert_rows(validated.accepted(), valid, "seq", "msg_key", "msg_value")


def test_valid_topic_skips_regex_revalidation(spark, tmp_path, capsys):
    topic(spark, [("a", ["x"])]).records.write.parquet(f"{tmp_path}/lists")
    lists = Topic.read(spark, f"{tmp_path}/lists", ID_LIST_FORMAT)
    rejected = quarantine_rejected(
        {"lists": lists}, BatchFolder(spark, f"{tmp_path}/quarantine")
    )
    plan_has_rlike = []
    for source in (lists, *skip_revalidation([lists], rejected)):
        source.changes().explain("formatted")
        plan_has_rlike.append("RLIKE" in capsys.readouterr().out)
    assert plan_has_rlike == [True, False]
