"""Decoding wire messages: kept records, reasons for rejects, numbers kept as written."""

import pytest

from fleetscope.sources import messages

CASES = [
    ('{"Asset_ID": "a", "Waiting_Time": 12}', None, {"Asset_ID": "a", "Waiting_Time": "12"}),
    ('  {"Asset_ID": "", "Waiting_Time": 1e2, "Latitude": -0.50} ', None,
     {"Asset_ID": "", "Waiting_Time": "1e2", "Latitude": "-0.50"}),
    ('{"Asset_ID": "c", "Waiting_Time": true, "Latitude": [1], "Longitude": {"a": 1}, "Remarks": null}', None,
     {"Asset_ID": "c", "Waiting_Time": None, "Latitude": None, "Longitude": None, "Remarks": None}),
    ('{"Asset_ID": " x ", "Remarks": "ünï \\u00e9"}', None, {"Asset_ID": " x ", "Remarks": "ünï é"}),
    # made up: half of a surrogate pair, and a whole pair
    ('{"Asset_ID": "s", "Remarks": "a\\ud83d b"}', None, {"Asset_ID": "s", "Remarks": "a\ufffd b"}),
    ('{"Asset_ID": "p", "Remarks": "\\ud83d\\ude00"}', None, {"Asset_ID": "p", "Remarks": "\U0001f600"}),
    (None, "null_value", None),
    ("", "not_json", None), ("{bad", "not_json", None), ("{'Asset_ID': 'a'}", "not_json", None),
    ('{"Asset_ID": "a"} x', "not_json", None), ('{"Asset_ID": "a", "Waiting_Time": NaN}', "not_json", None),
    ("null", "not_object", None), ("[1]", "not_object", None), ("5", "not_object", None),
    ('"text"', "not_object", None),
    ("{}", "no_asset", None), ('{"Asset_ID": null}', "no_asset", None), ('{"Asset_ID": 5}', "no_asset", None),
]


@pytest.mark.parametrize("value,reason,fields", CASES)
def test_decode_one(value, reason, fields):
    got_reason, got_fields = messages.decode_one(value)
    assert got_reason == reason
    if fields is not None:
        for k, v in fields.items():
            assert got_fields[k] == v


def test_decode_and_reject_frames(spark):
    rows = [(i, None, None, v) for i, (v, _, _) in enumerate(CASES)] + [(0, None, None, CASES[0][0])]
    df = spark.createDataFrame(rows, "offset long, arrival_ts timestamp, timestamp_ms long, value string")
    kept = {r.offset: r for r in messages.decode_messages(df).collect()}
    rejected = {r.offset: r.reason for r in messages.message_rejects(df).collect()}
    assert set(kept) == {i for i, c in enumerate(CASES) if c[1] is None}
    assert rejected == {i: c[1] for i, c in enumerate(CASES) if c[1] is not None}
    assert kept[1].Waiting_Time == "1e2"
