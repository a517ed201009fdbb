"""Validation and pricing of made-up scoring calls."""

from datetime import datetime, timedelta

import pytest

from rentalytics.operators import scoring as S
from rentalytics.operators.registry import LinearPackage

V56 = "[" + ",".join(["3203", "109839", "135", "1", "1", "0", "0", "1", "0", "1"] + ["0"] * 46) + "]"
V56B = "[" + ",".join(["1500.0", "50000", "200", "1", "1", "1", "1", "1", "1", "1"] + ["0"] * 46) + "]"

# Made-up request bodies, one per case, with the reason each must get.
BODIES = [
    (1, '{"input": [' + V56 + ']}', None, 1),
    (2, '{"input": [' + V56 + ', ' + V56B + ']}', None, 2),
    (3, '{"input": [[100, 200, 300]]}', "wrong_width", 1),
    (4, '{"input": []}', "empty_input", 0),
    (5, '{"input": [' + V56 + ', []]}', "wrong_width", 2),
    (6, '{"input": [[1, "n/a", 3]]}', "non_numeric", 1),
    (7, '{"input": [[1, null, 3]]}', "non_numeric", 1),
    (8, '{"input": [[1, true, 3]]}', "non_numeric", 1),
    (9, '{"input": [[1, [2], 3]]}', "non_numeric", 1),
    (10, '{"input": [1, 2, 3]}', "non_numeric", 3),
    (11, '{"features": [' + V56 + ']}', "missing_input", None),
    (12, '{"input": 5}', "missing_input", None),
    (13, '{"input": [[1, 2', "malformed_json", None),
    (14, '[[1, 2, 3]]', "malformed_json", None),
    (15, '{"input": [' + V56 + '], "currency": "EUR", "client_ref": "x"}', None, 1),
    (16, '{"input": [[1, "n/a"], [1, 2, 3]]}', "non_numeric", 2),
    (17, '{"input": [' + V56 + '], "client": 1, "client": 2}', None, 1),
    (18, '{"input": [[1]], "input": [' + V56 + ', ' + V56B + ']}', None, 2),
    (19, '{"input": [[1]]}, "end of body"]', "malformed_json", None),
    (20, '{"input": [[1]]} ]', "malformed_json", None),
    (21, '{"input": [[1]]}, 2', "malformed_json", None),
    (22, '', "malformed_json", None),
]


@pytest.fixture(scope="module")
def calls(spark):
    t0 = datetime(2026, 3, 1, 12, 0, 0)
    rows = [(rid, "client", t0 + timedelta(seconds=rid), body) for rid, body, _, _ in BODIES]
    # A retry of call 1, received later with the same body: the first receipt counts.
    rows.append((1, "client", t0 + timedelta(minutes=3), BODIES[0][1]))
    return spark.createDataFrame(rows, "request_id long, client_name string, received_at timestamp, body string")


def test_reject_reasons_and_vector_counts(calls):
    firsts = S.first_receipts(calls)
    got = {r.request_id: r for r in S.request_validation(firsts).collect()}
    assert len(got) == len(BODIES)
    for rid, _, reason, n in BODIES:
        assert got[rid].reject_reason == reason, rid
        assert got[rid].n_vectors == n, rid
        assert got[rid].valid == (reason is None)
    assert got[1].received_at.minute == 0


def test_pricing_and_missing_model(calls):
    firsts = S.first_receipts(calls)
    package = LinearPackage(1, "ridge", tuple(f"f{i}" for i in range(56)), (0.0,) * 56, (1.0,) * 56,
                            10.0, (0.001, 0.0001, 0.1) + (0.0,) * 53)
    rows = {r.request_id: r for r in S.price_calls(firsts, package).collect()}
    assert rows[1].prices == [round(10.0 + 3.203 + 10.9839 + 13.5, 2)]
    assert len(rows[2].prices) == 2 and rows[3].prices is None
    assert rows[3].reject_reason == "wrong_width"
    negative = LinearPackage(2, "ridge", package.feature_names, package.center, package.scale,
                             -1000.0, package.coefficients)
    assert S.price_calls(firsts, negative).where("request_id = 1").collect()[0].prices == [0.0]
    missing = {r.request_id: r for r in S.price_calls(firsts, None).collect()}
    assert missing[1].reject_reason == "model_unavailable" and missing[1].prices is None
    assert missing[4].reject_reason == "empty_input"
    assert S.score_vectors(firsts, None).count() == 0


def test_bodies_are_parsed_once(calls):
    package = LinearPackage(1, "ridge", tuple(f"f{i}" for i in range(56)), (0.0,) * 56, (1.0,) * 56, 1.0, (1.0,) * 56)
    plan = S.priced_vectors(calls, package)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.count("parse_json") == 1
