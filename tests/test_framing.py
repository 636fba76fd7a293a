"""Framing, field extraction and the first-failure default rule, on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from fleetflow.functions.jsonfields import int32_field, int32_value, plain_values, scalar_text
from fleetflow.operators.framing import default_on_error, extract_fields, readings, split_objects

ENVELOPE = "part int, msg_offset long, arrived_at timestamp, payload string"


def messages(spark, payloads):
    rows = [(0, i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def fragments_of(spark, payload):
    out = split_objects(messages(spark, [payload])).orderBy("pos").collect()
    return [r.fragment for r in out]


@pytest.mark.parametrize("payload, expected", [
    ('{"a":1}{"b":2}', ['{"a":1}', '{"b":2}']),
    ('{"a":1', ['{"a":1}']),
    ('{"a":1}\n', ['{"a":1}', '\n}']),
    ('', ['}']),
    ('}}}', []),
    ('{"a":1},{"b":2}', ['{"a":1}', ',{"b":2}']),
    ('[{"a":1},{"b":2}]', ['[{"a":1}', ',{"b":2}', ']}']),
    ('{"a":{"b":1}}', ['{"a":{"b":1}']),
    ('{"a":{"b":1},"c":2}', ['{"a":{"b":1}', ',"c":2}']),
    ('}{"a":1}', ['}', '{"a":1}']),
    ('{"s":"x}y"}', ['{"s":"x}', 'y"}']),
    ('  {"a":1}  ', ['  {"a":1}', '  }']),
])
def test_split_objects_cuts_at_every_brace(spark, payload, expected):
    assert fragments_of(spark, payload) == expected


def test_null_payload_gives_no_fragment(spark):
    assert split_objects(messages(spark, [None])).count() == 0


def test_positions_are_zero_based_and_envelope_kept(spark):
    rows = split_objects(messages(spark, ['{"a":1}{"b":2}{"c":3}'])).orderBy("pos").collect()
    assert [r.pos for r in rows] == [0, 1, 2]
    assert all(r.part == 0 and r.msg_offset == 0 for r in rows)


def fields(spark, fragment):
    df = spark.createDataFrame([(0, 0, 0, fragment)], "part int, msg_offset long, pos int, fragment string")
    r = extract_fields(df).collect()[0]
    return (r.is_json, r.timestamp, r.deviceid, r.latitude, r.longitude)


@pytest.mark.parametrize("fragment, expected", [
    ('{"timestamp":"t","deviceid":7,"latitude":47.625,"longitude":-122.25}', (True, "t", 7, 47.625, -122.25)),
    ('{"longitude":2.5,"latitude":1.5,"deviceid":3,"timestamp":"t"}', (True, "t", 3, 1.5, 2.5)),
    ('{"timestamp":"t","deviceid":"7","latitude":"1.5","longitude":"2"}', (True, "t", 7, 1.5, 2.0)),
    ('{"timestamp":"t","deviceid":7.9}', (True, "t", 7, None, None)),
    ('{"timestamp":"t","deviceid":-7.9}', (True, "t", -7, None, None)),
    ('{"timestamp":"t","deviceid":2147483648}', (True, "t", None, None, None)),
    ('{"timestamp":"t","deviceid":"n/a"}', (True, "t", None, None, None)),
    ('{"timestamp":"t","deviceId":5}', (True, "t", None, None, None)),
    ('{"timestamp":1700000000000}', (True, "1700000000000", None, None, None)),
    ('{"timestamp":1.50}', (True, "1.50", None, None, None)),
    ('{"timestamp":"t","timestamp" : 1e3}', (True, "1e3", None, None, None)),
    ('{"deviceid":7.9999999999999999999,"latitude":"1.5d","longitude":"0x1p3"}', (True, None, 7, None, None)),
    ('{"latitude":" -1.5e1 ","longitude":.5}', (False, None, None, None, None)),
    ('{"latitude":" -1.5e1 ","longitude":"12."}', (True, None, None, -15.0, 12.0)),
    ('{"timestamp":null,"deviceid":3}', (True, None, 3, None, None)),
    ('{"timestamp":true}', (True, None, None, None, None)),
    ('{"timestamp":"a","timestamp":"b"}', (True, "b", None, None, None)),
    ('{"timestamp":"caf\\u00e9"}', (True, "café", None, None, None)),
    (' \n{"timestamp":"t"} ', (True, "t", None, None, None)),
    ('{"timestamp":"t",}', (False, None, None, None, None)),
    ("{'timestamp':'t'}", (False, None, None, None, None)),
    ('{"timestamp":"t","latitude":NaN}', (False, None, None, None, None)),
    ('not json}', (False, None, None, None, None)),
    ('}', (False, None, None, None, None)),
    ('"x"}', (False, None, None, None, None)),
    ('[1]}', (False, None, None, None, None)),
    ('{}', (True, None, None, None, None)),
])
def test_extract_fields_reads_each_field_independently(spark, fragment, expected):
    assert fields(spark, fragment) == expected


def reading(spark, fragment):
    df = spark.createDataFrame([(0, 0, None, 0, fragment)],
                               "part int, msg_offset long, arrived_at timestamp, pos int, fragment string")
    r = default_on_error(extract_fields(df)).collect()[0]
    return (r.timestamp, r.deviceid, r.latitude, r.longitude, r.fields_read)


@pytest.mark.parametrize("fragment, expected", [
    ('not json}', ("", 0, 0.0, 0.0, 0)),
    ('{"deviceid":7,"latitude":1.0,"longitude":2.0}', ("", 0, 0.0, 0.0, 0)),
    ('{"timestamp":"t","deviceid":"x","latitude":1.0,"longitude":2.0}', ("t", 0, 0.0, 0.0, 1)),
    ('{"timestamp":"t","deviceid":7,"longitude":2.0}', ("t", 7, 0.0, 0.0, 2)),
    ('{"timestamp":"t","deviceid":7,"latitude":1.5,"longitude":null}', ("t", 7, 1.5, 0.0, 3)),
    ('{"timestamp":"t","deviceid":7,"latitude":1.5,"longitude":2.5}', ("t", 7, 1.5, 2.5, 4)),
])
def test_first_failure_defaults_every_later_field(spark, fragment, expected):
    assert reading(spark, fragment) == expected


def test_readings_never_hold_nulls_and_keep_every_fragment(spark):
    payloads = ['{"timestamp":"t","deviceid":1,"latitude":1,"longitude":2}\n', '', '}}', None,
                '[{"timestamp":"t","deviceid":2,"latitude":1,"longitude":2}]', 'plain text']
    r = readings(messages(spark, payloads))
    rows = r.collect()
    # 2 + 1 + 0 + 0 + 2 + 1 fragments
    assert len(rows) == 6
    for row in rows:
        assert all(v is not None for k, v in row.asDict().items() if k != "arrived_at")
    # Only the first object is read; a JSON array is cut into unreadable pieces.
    assert sorted(row.fields_read for row in rows) == [0, 0, 0, 0, 0, 4]


def test_one_parse_per_fragment_in_the_plan(spark):
    r = readings(messages(spark, ['{"timestamp":"t","deviceid":1,"latitude":1,"longitude":2}']))
    plan = r.where("fields_read = 4")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_numbers_are_cut_toward_zero(spark):
    want = {"0.99999999999999999999e1": 9, "-1.29e1": -12, "12e-1": 1, "0e999": 0, "1e-99999999999": 0, "1e10": None, "2147483647.9": 2147483647,
            "214748364.79e1": 2147483647, "2147483648e0": None, "e5": None, ".5e1": 5, "5.e1": 50, " 7E0 ": 7, "true": None, "00012e2": 1200}
    got = spark.createDataFrame([(x,) for x in want], "t string").select("t", int32_value(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in got} == want


def test_integer_ids_are_read_as_through_their_text(spark):
    want = {"5": 5, "-7": -7, "2147483647": 2147483647, "2147483648": None, "-2147483649": None, "9223372036854775808": None,
            "5.9": 5, "1e3": 1000, '"12"': 12, "null": None, "true": None, "[1]": None}
    values = spark.createDataFrame([(x,) for x in want], "t string").select("t", F.parse_json("t").alias("v"))
    got = values.select("t", int32_field(F.col("v")).alias("n"), int32_value(scalar_text(F.col("v"))).alias("text")).collect()
    assert {r.t: r.n for r in got} == {r.t: r.text for r in got} == want


def test_plain_objects_are_read_without_the_parser_and_no_others(spark):
    start = '{"timestamp":"t","deviceid":7,"latitude":1.50,"longitude":-2'
    plain = {f"{start}}}", f' \n{start},"site":"Kōbe","battery":38}}', f'{start},"battery":1,"battery":2}}'}
    others = {f'{start},"latitude":3}}', f'{start},"l\\u0061titude":3}}', f'{start},"x":01}}', f"{start}.}}", f"x{start}}}",
              "a\x01b\x01c\x01d", '{"deviceid":7,"timestamp":"t","latitude":1.50,"longitude":-2}'}
    rows = spark.createDataFrame([(0, x) for x in [*plain, *others]], "part int, fragment string")
    found = {r.fragment: r.v for r in rows.select("fragment", plain_values(F.col("fragment")).alias("v")).collect()}
    assert {x for x, v in found.items() if v is not None and len(v) == 4} == plain
    assert all(found[x] == ["t", "7", "1.50", "-2"] for x in plain)
    got = {r.fragment: r[2:] for r in extract_fields(rows).collect()}
    nothing = (False, None, None, None, None)
    assert got == {**{x: (True, "t", 7, 1.5, -2.0) for x in found}, **{f'{start},{k}:3}}': (True, "t", 7, 3.0, -2.0) for k in ('"latitude"', '"l\\u0061titude"')},
                   **{x: nothing for x in (f'{start},"x":01}}', f"{start}.}}", f"x{start}}}", "a\x01b\x01c\x01d")}}


def test_negative_zero_is_zero(spark):
    r = fields(spark, '{"timestamp":"t","deviceid":-0,"latitude":-0.0,"longitude":-0}')
    assert [str(x) for x in r] == ["True", "t", "0", "0.0", "0.0"]
