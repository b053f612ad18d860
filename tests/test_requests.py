"""Test validation and parsing of scoring requests. The invalid request bodies are synthetic test data."""

import json
import re

import pytest

from tests.tables import make_input_df, make_json_record
from underwright.domain import MODEL_FEATURES
from underwright.sources.requests import parse_requests, explode_request_records


def with_raw_age(text):
    return f'[{{"age_tit": {text}, {make_json_record("age_tit")[1:]}]'


REQUEST_BODIES = [
    *(
        None,
        "",
        "null",
        "7",
        '"[]"',
        "{}",
        make_json_record(),
        "[]",
        " [\n] ",
        "[{}]",
        "[null]",
        "[[]]",
        '[""]',
    ),
    *(
        f"[{make_json_record()}{suffix}"
        for suffix in (
            "]",
            "] \n",
            "",
            "]]",
            "] x",
            ",]",
            ",7]",
            "],[]",
            f",{make_json_record()}]",
            "]//",
        )
    ),
    f"[{make_json_record()}]".replace('"', "'"),
    f"[{make_json_record()}]".upper(),
    f"[{make_json_record('charge', 'age_tit')}]",
    f"[{make_json_record('charge')},{make_json_record('age_tit')}]",
    f"[{make_json_record('charge', age_tit='x')}]",
    f"[{make_json_record('charge', extra={'charge': 1})}]",
    f"[{make_json_record(note='say \"hi\", été', _seal='1', fault='x')}]",
    f"[{make_json_record()},{make_json_record(charge='12')}]",
    f"[{make_json_record()},{{}}]",
    *map(
        with_raw_age,
        (
            "null",
            "-0",
            "1e2",
            "1.25E-3",
            "0.1234567890123456789",
            "9" * 45,
            "true",
            "[1]",
            "{}",
            '""',
        ),
    ),
    *map(
        with_raw_age,
        (
            '"38"',
            '"-3.50"',
            '"1 200"',
            '"1e3"',
            '"38\\n"',
            '"NaN"',
            '"Infinity"',
            '"null"',
            '".5"',
        ),
    ),
    *map(
        with_raw_age,
        (
            "NaN",
            "Infinity",
            "01",
            "+1",
            "1.",
            "[1,,2]",
            '"\\x"',
            '"\t"',
            '{"a": 1, "a": 2}',
        ),
    ),
    *map(
        with_raw_age,
        (
            '"x", "age_tit": 40',
            '40, "age_tit": "x"',
            '40, "age_tit": null',
            '40, "\\u0061ge_tit": 41',
        ),
    ),
]


def refuse_constant(name):
    raise ValueError(name)


def reference_parse_request(body, strict):
    """Parse a request body with Python's JSON parser and return its status, missing features and records."""
    try:
        records = json.loads(body, parse_constant=refuse_constant)
    except (TypeError, ValueError):
        return "malformed", None, None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return "malformed", None, None
    if not records:
        return "empty", None, None
    missing_features = sorted(
        name
        for name in MODEL_FEATURES
        if not (all if strict else any)(name in record for record in records)
    )
    if missing_features:
        return "missing_features", missing_features, None
    values = [[record.get(name) for name in MODEL_FEATURES] for record in records]
    for value in (value for row in values for value in row):
        is_decimal_text = (
            strict
            and isinstance(value, str)
            and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
        )
        if not (value is None or type(value) in (int, float) or is_decimal_text):
            return "bad_value", None, None
    return (
        "ok",
        None,
        [[None if value is None else float(value) for value in row] for row in values],
    )


@pytest.mark.parametrize("strict", [False, True])
def test_request_parsing_matches_standard_json_parser(spark, strict):
    requests_df = make_input_df(
        spark, "score_requests", [{"body": body} for body in REQUEST_BODIES]
    ).repartition(2)
    parsed_rows = (
        parse_requests(requests_df, complete_records=strict, decimal_text=strict)
        .orderBy("request_id")
        .collect()
    )
    actual = [
        (
            row.status,
            row.faulty_features if row.status == "missing_features" else None,
            row.records,
        )
        for row in parsed_rows
    ]
    assert {
        body: result
        for body, result in zip(REQUEST_BODIES, actual, strict=True)
        if result != reference_parse_request(body, strict)
    } == {}


def test_rejected_request_preserves_body_and_lists_invalid_features(spark):
    body = f"[{make_json_record(charge=[1])},{make_json_record(age_tit='old')}]"
    row = parse_requests(
        make_input_df(spark, "score_requests", [{"body": body}])
    ).first()
    assert (row.status, row.n_records, row.faulty_features, row.body) == (
        "bad_value",
        2,
        ["age_tit", "charge"],
        body,
    )


def test_explode_preserves_record_positions(spark):
    body = "[" + ",".join(make_json_record(age_tit=age) for age in range(600)) + "]"
    parsed_df = parse_requests(
        make_input_df(spark, "score_requests", [{"body": body}, {"body": "[]"}])
    )
    records = explode_request_records(parsed_df, ["request_id"]).collect()
    assert [(row.request_id, row.record_no, row.age_tit) for row in records] == [
        (1, age, age) for age in range(600)
    ]
