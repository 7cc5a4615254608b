import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType

from rollcall.functions.keys import logical_key, schema_id
from rollcall.functions.payloads import JsonPayload, encode
from rollcall.plans.payloads import validate
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sources.topics import MalformedPayloadError
from rollcall.users import ID_LIST_FORMAT, ROSTER_FORMAT, USER_FORMAT
from tests import replay
from tests.awkward_data import MALFORMED_PAYLOADS
from tests.builders import make_dataframe, topic
from tests.compare import assert_rows

FORMATS = [
    (USER_FORMAT, replay.is_user),
    (ID_LIST_FORMAT, replay.is_id_list),
    (ROSTER_FORMAT, replay.is_roster),
]

texts = st.none() | st.text(max_size=4)
field_names = st.sampled_from(["id", "name", "group", "ID", ""])
users = st.dictionaries(field_names, texts)
values = st.recursive(
    texts | users | st.integers() | st.booleans(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(field_names, children),
    max_leaves=6,
)


@st.composite
def payloads(draw):
    """Made-up JSON in several spellings, half of it deliberately damaged in one place."""
    text = json.dumps(
        draw(values), indent=draw(st.sampled_from([None, 1])), ensure_ascii=False
    )
    pos = draw(st.integers(0, len(text)))
    corruption = draw(st.sampled_from(["", *"\"'\\,:[]{}0 \x0b\xa0", '"id":null,']))
    return (
        text[:pos] + corruption + text[pos + draw(st.integers(0, 1)) :]
        if pos % 2
        else text
    )


def get_expected_reason(text, matches_schema):
    value = replay.parse_strict_json(text)
    if value is replay.MALFORMED:
        return "not_json"
    if matches_schema(value):
        return None
    return (
        "unknown_field" if matches_schema(value, extra_fields=True) else "wrong_shape"
    )


@pytest.mark.parametrize(
    ("payload", "fits"), FORMATS, ids=["user", "id list", "roster"]
)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(samples=st.lists(payloads(), min_size=40, max_size=80))
def test_rejection_reasons_match_strict_parser(spark, payload, fits, samples):
    samples = samples + MALFORMED_PAYLOADS
    rejected = topic(spark, [("k", text) for text in samples], payload).rejected()
    reasons = [(text, get_expected_reason(text, fits)) for text in samples]
    assert_rows(rejected, [row for row in reasons if row[1]], "msg_value", "reason")


def test_malformed_list_is_not_treated_as_tombstone(spark):
    # The second payload is intentionally truncated.
    lists = topic(
        spark, [("g", ["a"]), ("g", '["a",'), ("g", "null"), ("g", "")], ID_LIST_FORMAT
    )
    assert_rows(lists.table(), [("g", ["a"])], "key", "value")


def test_large_payloads_are_fully_validated(spark):
    roster = [{"name": '\\"🦊\n' * 50_000}] + [{"group": None, "id": "a"}] * 30_000
    text = json.dumps(roster, ensure_ascii=False)
    rosters = topic(
        spark,
        [("whole", text), ("damaged at the end", text[:-1] + ",]")],
        ROSTER_FORMAT,
    )
    assert_rows(
        rosters.table().select("key", F.size("value")), [("whole", len(roster))]
    )


def test_encoding_is_canonical_and_round_trips(spark):
    name = "".join(map(chr, range(0x80))) + "é\u2028\uffff🦊"
    rows = [(("a", name, None),), ((None, None, None),), (None,)]
    df = make_dataframe(spark, rows, f"value {USER_FORMAT.schema.simpleString()}")
    encoded = encode(F.col("value"))
    expected = [
        value and replay.to_canonical_json(dict(zip(replay.FIELDS, value)))
        for (value,) in rows
    ]
    round_trip = USER_FORMAT.decode(encoded).eqNullSafe(F.col("value"))
    assert_rows(df.select(encoded, round_trip), [(line, True) for line in expected])


def test_custom_schemas_support_nested_types(spark):
    order = JsonPayload(
        StructType.fromDDL("buyer struct<`e-mail`: string>, items array<string>")
    )
    texts = [
        '{"items":["x"],"buyer":{"e-mail":null}}',
        '{"buyer":{"fax":""}}',
        '{"items":"x"}',
    ]
    rejected = topic(spark, [("k", text) for text in texts], order).rejected()
    assert_rows(rejected, [(1, "unknown_field"), (2, "wrong_shape")], "seq", "reason")
    with pytest.raises(TypeError):
        JsonPayload(ArrayType(DateType())).fits(F.col("text"))


def test_numbers_and_booleans_round_trip(spark):
    schema = "struct<n: bigint, small: tinyint, x: double, flags: array<boolean>>"
    values = [
        (-(2**63), 127, 5e-324, [True, None]),
        (2**63 - 1, -128, -1.7976931348623157e308, []),
    ]
    df = make_dataframe(spark, [(value,) for value in values], f"value {schema}")
    payload = JsonPayload(df.schema["value"].dataType)
    encoded = encode(F.col("value"))
    assert_rows(
        df.select(payload.fits(encoded) & (payload.decode(encoded) == df.value)),
        [(True,)] * 2,
    )


def test_integer_type_accepts_only_in_range_integers(spark):
    numbers = [*range(-33_000, 33_000), "1.0", "1e1", "01", "+1", '"1"', "true"]
    lists = topic(
        spark,
        [("k", f"[{n}]") for n in numbers],
        JsonPayload(StructType.fromDDL("array<smallint>")),
    )
    assert_rows(
        lists.changes().select(F.col("value")[0]),
        [(n,) for n in range(-(2**15), 2**15)],
    )


def test_undecodable_payloads_are_rejected_without_deleting_key(spark):
    # Synthetic payloads: a string over the parser's length limit, and unpaired surrogates.
    oversized = "x" * 20_000_001
    texts = [r'["?","🦊"]', f'["?","{oversized}"]', r'["\ud800"]', r'["\udd8a\ud83e"]']
    lists = topic(spark, [("g", text) for text in texts], ID_LIST_FORMAT)
    assert_rows(lists.table(), [(["?", "🦊"],)], "value")
    assert_rows(
        lists.rejected(), [(seq, "undecodable") for seq in (1, 2, 3)], "seq", "reason"
    )
    for payload, template in (
        (USER_FORMAT, '{"id":"%s"}'),
        (ROSTER_FORMAT, '[{"id":"%s"}]'),
    ):
        decoded = topic(
            spark,
            [("k", template % oversized), ("k", template % oversized[1:])],
            payload,
        ).decoded()
        assert_rows(decoded, [(0, "malformed"), (1, "value")], "seq", "status")


def test_validation_splits_raw_records_into_passed_and_rejected(spark, tmp_path):
    # "{" is an intentionally malformed payload.
    users = topic(
        spark, [("a", " { } "), ("a", None), (None, "{}"), ("b", "{")], USER_FORMAT
    )
    for _ in range(2):
        rejected = validate({"users": users}, str(tmp_path))
    snapshot = SnapshotFolder(spark, str(tmp_path)).current()
    passed = spark.read.parquet(f"{snapshot.path}/outcome=passed")
    assert_rows(passed, [(0, " { } "), (1, None)], "seq", "msg_value")
    assert_rows(
        rejected, [("{}", "null_key"), ("{", "not_json")], "msg_value", "reason"
    )


def test_strict_mode_fails_on_malformed_payloads_but_not_null_keys(spark, tmp_path):
    validate(
        {"users": topic(spark, [(None, "{}")], USER_FORMAT)},
        f"{tmp_path}/fine",
        strict=True,
    )
    with pytest.raises(MalformedPayloadError, match="seq 0.*wrong_shape"):
        validate(
            {"users": topic(spark, [("a", "[]")], USER_FORMAT)},
            f"{tmp_path}/bad",
            strict=True,
        )
    assert not (tmp_path / "bad").exists()


def test_decodes_framed_and_plain_keys(spark):
    expected = [
        (None, None, None),
        (b"", None, ""),
        (b"plain", None, "plain"),
        (b"\0\0\0\0", None, "\0\0\0\0"),
        (b"\0\0\0\0\x29", 41, ""),
        (b"\0\xff\xff\xff\xff\xc3\xa9", 2**32 - 1, "é"),
        (b"\0\0\0\0\x01\xc3", 1, None),
    ]
    keys = make_dataframe(spark, [row[:1] for row in expected], "raw binary")
    assert_rows(
        keys.select("raw", schema_id(keys.raw), logical_key(keys.raw)), expected
    )
