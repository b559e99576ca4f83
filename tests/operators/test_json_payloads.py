"""Tests for JSON payload parsing. The malformed payloads are synthetic."""

import pytest

from tests.support import create_df, get_query_plan, collect_sorted_rows
from tideway.operators.json_payloads import explode_json_types, with_json_fields

EXPECTED_ZIP_BY_PAYLOAD = {
    b'{"zip":"02139"}': "02139",
    b' {\n"a" : 1 ,\t"zip" : " 02139 " } ': " 02139 ",
    b'{"zip":""}': "",
    b'{"z\\u0069p":"\\u00e9\\"\\n"}': 'é"\n',
    b'{"zip":5}': "5",
    b'{"zip":true}': "true",
    b'{"zip":[1,"a"]}': '[1,"a"]',
    b'{"zip":{"plus":4}}': '{"plus":4}',
    b'{"zip":"null"}': "null",
    b'{"zip":null}': None,
    b'{"ZIP":"1"}': None,
    b'{"shop":{"zip":"1"}}': None,
    b"{}": None,
}
NON_OBJECT_PAYLOADS = (
    None,
    b"",
    b"null",
    b"5",
    b'"text"',
    b"{bad",
    b'[{"zip":"1"}]',
    b'{"zip":"1"',
    b'{"zip":"1",}',
    b'{"zip":"1"} tail',
    b'{"zip":"1"},{"zip":"2"}',
    b'{"zip":"1"},{}]',
    b'{"zip":"1","n":NaN}',
    b'{"zip":"1","page":"\xff"}',
    b"{'zip':'1'}",
)


def payloads(spark, values):
    return create_df(spark, [(value,) for value in values], "payload binary")


def test_extracts_fields_as_strings(spark):
    parsed = with_json_fields(
        payloads(spark, EXPECTED_ZIP_BY_PAYLOAD), "payload", ["zip"]
    )
    assert (
        dict(collect_sorted_rows(parsed.filter("is_object").select("payload", "zip")))
        == EXPECTED_ZIP_BY_PAYLOAD
    )


def test_malformed_or_non_object_payloads_yield_null_fields(spark):
    parsed = with_json_fields(payloads(spark, NON_OBJECT_PAYLOADS), "payload", ["zip"])
    assert set(collect_sorted_rows(parsed)) == {
        (payload, False, None) for payload in NON_OBJECT_PAYLOADS
    }


def test_filter_on_field_does_not_reparse_json(spark):
    parsed = with_json_fields(
        payloads(spark, EXPECTED_ZIP_BY_PAYLOAD), "payload", ["zip", "hittime"]
    )
    assert get_query_plan(parsed.filter("zip IS NOT NULL")).count("from_json") == 1


@pytest.mark.parametrize(
    ("payload", "types"),
    [
        (
            b'{"a":"1","b":-1e3,"c":false,"d":null,"e":{"f":1},"g":[],"":"true","A\\"":"{"}',
            {"a": "string", "b": "number", "c": "boolean", "d": "null", "e": "object"}
            | {"g": "array", "": "string", 'A"': "string"},
        ),
        (b'{"a":1,"a":"again"}', {"a": "number"}),
        (b'{"long":"' + b"x\\n" * 50_000 + b'"}', {"long": "string"}),
        (b'[{"a":1}]', {}),
    ],
    ids=["all types", "repeated name", "long text", "array"],
)
def test_infers_top_level_field_types(spark, payload, types):
    result = explode_json_types(payloads(spark, [payload]), "payload").drop("payload")
    assert collect_sorted_rows(result) == sorted(types.items())
