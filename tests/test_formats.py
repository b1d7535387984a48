"""Tests for parsing CSV lines and JSON documents into typed rows. Malformed input is synthetic."""

import json
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from axlehouse.plans.quality import profile_json_keys
from axlehouse.schemas import DOCUMENT_SCHEMA, SNAPSHOT_READING_SCHEMA
from axlehouse.sources.formats import (
    join_quoted_lines,
    parse_csv_lines,
    parse_json_lines,
)
from axlehouse.sources.telemetry import parse_documents
from tests.support import assert_rows, make_dataframe, make_stage_lines


def collect_parse_results(parsed_df, columns) -> list:
    """Collect a tuple of values for each valid row and "reason[:column]" for each reject."""
    return [
        (
            tuple(row[name] for name in columns)
            if row["_reject"] is None
            else ":".join(filter(None, row["_reject"][:2]))
        )
        for row in parsed_df.collect()
    ]


def parse_csv(spark, ddl: str, *lines: str) -> list:
    schema = StructType.fromDDL(ddl)
    lines_df = make_dataframe(
        spark, "csv_stage", make_stage_lines("f.csv", ["header", *lines])
    )
    return collect_parse_results(parse_csv_lines(lines_df, schema), schema.names)[1:]


def get_typed_values(spark, key: str, *values) -> list:
    documents_df = make_dataframe(
        spark, "telemetry_raw", [{"data": json.dumps({key: v})} for v in values]
    )
    results = collect_parse_results(
        parse_documents(documents_df, SNAPSHOT_READING_SCHEMA), [key]
    )
    return [result[0] if isinstance(result, tuple) else result for result in results]


def test_csv_quoting_and_empty_fields(spark):
    cases = {
        "a,b\r": ("a", "b"),
        '"a,b","say ""hi"""': ("a,b", 'say "hi"'),
        ',""': (None, ""),
        '"""",': ('"', None),
        " a\\ ,\t": (" a\\ ", "\t"),
        "a,b\r\r": ("a", "b\r"),
        "#é,\U0001f69a": ("#é", "\U0001f69a"),
    }
    assert parse_csv(spark, "x string, y string", *cases) == list(cases.values())


def test_malformed_csv_lines_are_rejected(spark):
    lines = ["a", "a,b,", '"a,b', 'a,"b"c', 'a,b"', 'a,"b""', "a;b", 'a, "b"']
    assert set(parse_csv(spark, "x string, y string", *lines)) == {"bad_shape"}


def test_blank_lines_are_not_records(spark):
    assert set(parse_csv(spark, "x string", "", "\r", " \t ")) == {"not_a_record"}


def test_long_field_is_not_truncated(spark):
    text = 'a "b", ' * 50_000
    assert parse_csv(spark, "x string", '"' + text.replace('"', '""') + '"') == [
        (text,)
    ]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "bigint",
            {"-1": -1, '"+7"': 7, str(2**63 - 1): 2**63 - 1},
            ["1.0", str(2**63), '"1,2"', '""'],
        ),
        (
            "double",
            {"1.5": 1.5, ".5": 0.5, "1.0E7": 1e7},
            ["1d", "0x1p3", "NaN", "Infinity", " 1"],
        ),
        (
            "decimal(38,0)",
            {"2.5": Decimal(3), "-2.5": Decimal(-3), "2.49": Decimal(2)},
            ["9" * 39],
        ),
        (
            "date",
            {"02-03-2024": date(2024, 3, 2), "2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "31-04-2024",
                "2024/03/02",
                "2024-3-2",
                "2024",
                "0000-01-01",
            ],
        ),
        ("boolean", {"YES": True, "0": False}, ["t", "on"]),
    ],
)
def test_csv_values_are_cast_strictly(spark, kind, good, bad):
    expected = [(value,) for value in good.values()] + ["bad_value:x"] * len(bad)
    assert parse_csv(spark, f"x {kind}", *good, *bad) == expected


def test_reject_reports_first_invalid_column(spark):
    assert parse_csv(spark, "a int, `b.c` int, d int", "1,x,y") == ["bad_value:b.c"]


def test_unsupported_csv_type_raises_type_error(spark):
    with pytest.raises(TypeError):
        parse_csv(spark, "x array<int>", "1")


CSV_FIELD_STRATEGY = st.none() | st.text(st.sampled_from('ab ,"\\é\t'), max_size=6)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(CSV_FIELD_STRATEGY, CSV_FIELD_STRATEGY, CSV_FIELD_STRATEGY),
        min_size=20,
        max_size=40,
    )
)
def test_csv_round_trip_preserves_text(spark, records):
    def to_csv_line(record):
        return ",".join(
            "" if f is None else '"' + f.replace('"', '""') + '"' for f in record
        )

    assert (
        parse_csv(spark, "a string, b string, c string", *map(to_csv_line, records))
        == records
    )


def test_multiline_records_are_reassembled_per_file(spark):
    lines = ['1,"a\r', "", 'b"",","c', '"', "2,x", '3,"never closed', "4,y"]
    stray_quote_lines = [
        '1,"stray',
        "2,x",
        "3,x",
        "4,x",
        '5,"stray',
        'wrong,number","of',
        'fields",,',
    ]
    lines_df = make_dataframe(
        spark,
        "csv_stage",
        make_stage_lines("f", lines) + make_stage_lines("g", stray_quote_lines),
    )
    expected = [("f", 1, "\n".join(lines[:4]))]
    expected += [("f", line_no, lines[line_no - 1]) for line_no in (5, 6, 7)]
    expected += [
        ("g", line_no, line) for line_no, line in enumerate(stray_quote_lines, start=1)
    ]
    assert_rows(join_quoted_lines(lines_df, fields=3).drop("arrived_at"), expected)


def test_join_quoted_lines_matches_sequential_parser(spark):
    field_pattern = r'("([^"]|"")*"|[^,"\n]*)'
    rng = random.Random(0)
    lines = rng.choices('" " ," ", a,"b c" "," "" a"b" x x,y'.split(), k=1500)
    expected, start = [], 0
    while start < len(lines):
        odd_quote_indices = [
            i for i in range(start, len(lines)) if lines[i].count('"') % 2
        ][:2]
        record = (
            "\n".join(lines[start : odd_quote_indices[1] + 1])
            if odd_quote_indices[:-1] == [start]
            else ""
        )
        record = (
            record
            if re.fullmatch(f"{field_pattern},{field_pattern}", record)
            else lines[start]
        )
        expected.append((start + 1, record))
        start += record.count("\n") + 1
    joined_df = join_quoted_lines(
        make_dataframe(spark, "csv_stage", make_stage_lines("f", lines)), fields=2
    )
    assert_rows(joined_df, expected, "line_no", "line_text")


MALFORMED_JSON = [
    "{} {}",
    "{},{}",
    '{"a": 1} x',
    "{}]",
    "1,2]",
    "{'a': 1}",
    "{a: 1}",
    "[1,]",
]
MALFORMED_JSON += [
    "NaN",
    "01",
    "{}]}",
    '{"a": NaN}',
    '{"a": "\t"}',
    '{"a": [1,]}',
    '{"a": "\\x"}',
]


def test_json_line_must_contain_exactly_one_value(spark):
    valid_lines = [
        '{"a": 1}\r',
        "[1, 2]",
        "null",
        ' "text" ',
        "7",
        '{"a": 1, "a": {"b": 1, "b": 2}}',
    ]
    lines_df = make_dataframe(
        spark, "json_stage", make_stage_lines("f.json", valid_lines + MALFORMED_JSON)
    )
    expected = [(line,) for line in valid_lines] + ["bad_json"] * len(MALFORMED_JSON)
    assert (
        collect_parse_results(parse_json_lines(lines_df, DOCUMENT_SCHEMA), ["data"])
        == expected
    )


def test_document_must_contain_exactly_one_value(spark):
    documents_df = make_dataframe(
        spark, "telemetry_raw", [{"data": text} for text in [*MALFORMED_JSON, ""]]
    )
    assert set(collect_parse_results(parse_documents(documents_df), ["rpm"])) == {
        "bad_json"
    }


def test_json_validity_is_independent_of_size(spark):
    def make_document(extra_field: str) -> str:
        return f'{{"vehicle_id": 100.0, {extra_field}, "rpm": "7"}}'

    long_string = "x" * 21_000_000
    nested_array = "[" * 1000 + "]" * 1000
    large_fields = [
        f'"trace": "{long_string}"',
        f'"n": {"9" * 1001}',
        f'"{"k" * 50_001}": 1',
    ]
    large_fields += [f'"a": {nested_array[3:-3]}']
    malformed_fields = [
        f'"trace": "{long_string[:60_000]}\\x"',
        f'"n": 0{"9" * 1001}',
        '"a": [' + "{}," * 2000,
    ]
    texts = [
        *map(make_document, [*large_fields, *malformed_fields, f'"a": {nested_array}']),
        f'{{"vehicle_id": "{long_string}"}}',
    ]
    reject_reasons = ["bad_json"] * 3 + ["too_deep"]

    parsed_df = parse_json_lines(
        make_dataframe(spark, "json_stage", make_stage_lines("f.json", texts)),
        DOCUMENT_SCHEMA,
    )
    line_results = collect_parse_results(
        parsed_df.selectExpr("length(data) AS size", "_reject"), ["size"]
    )
    assert line_results == [
        *[(len(text),) for text in texts[:4]],
        *reject_reasons,
        (len(texts[-1]),),
    ]
    documents_df = make_dataframe(
        spark, "telemetry_raw", [{"data": text} for text in texts]
    )
    document_results = collect_parse_results(
        parse_documents(documents_df), ["vehicle_id", "rpm"]
    )
    assert document_results == [*[("100.0", 7)] * 4, *reject_reasons, "too_long"]
    profile_df = profile_json_keys(documents_df).filter(
        "coalesce(json_key, 'rpm') IN ('rpm', 'trace')"
    )
    expected = [("rpm", "string", 4), ("trace", "string", 1)]
    expected += [(None, "invalid", 3), (None, "too_deep", 1)]
    assert_rows(profile_df, expected, "json_key", "json_type", "documents")


EDGE_CASE_IDS = [True, 100.0, 1e21, 1.50, {"b": 1.0, "a": "é"}, [2.0, None]]
NUMBER_STRATEGY = st.none() | st.integers(-(2**62), 2**62) | st.floats(-1e15, 1e15)
DOCUMENT_STRATEGY = st.fixed_dictionaries(
    {},
    optional={
        "vehicle_id": st.none()
        | st.text(max_size=5)
        | NUMBER_STRATEGY
        | st.sampled_from(EDGE_CASE_IDS),
        "event_ts": st.sampled_from([None, "2025-01-01T10:00:00Z", "", 17]),
        "timestamp": st.sampled_from([None, "2025-01-02 10:00:00.5", "noon"]),
        "gps": st.sampled_from([None, "", [], {}, 3])
        | st.fixed_dictionaries({"lat": NUMBER_STRATEGY}),
        "speed_kmph": NUMBER_STRATEGY
        | st.sampled_from(["", "NaN", "Infinity", True, []]),
        "rpm": NUMBER_STRATEGY,
        "coolant_ok": st.sampled_from([None, True, False, 0, ""]),
        "dtc_codes": st.none()
        | st.lists(st.none() | st.text(max_size=3) | st.integers(0, 9)),
    },
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(DOCUMENT_STRATEGY, min_size=30, max_size=50))
def test_fast_path_matches_fallback_parser(spark, documents):
    def parse_with_flag(flag) -> list:
        rows = [
            {"data": json.dumps({**document, "harsh_braking": flag})}
            for document in documents
        ]
        readings_df = parse_documents(
            make_dataframe(spark, "telemetry_raw", rows), SNAPSHOT_READING_SCHEMA
        )
        return collect_parse_results(readings_df, SNAPSHOT_READING_SCHEMA.names)

    # Encoding the boolean as a string forces the fallback parser without changing the result.
    assert parse_with_flag(True) == parse_with_flag("true")


def test_rpm_is_rounded_half_away_from_zero(spark):
    assert get_typed_values(spark, "rpm", 1200.5, -0.5, "7.49", None) == [
        1201,
        -1,
        7,
        None,
    ]
    assert set(get_typed_values(spark, "rpm", "", "1,200", True, [1], 1e30)) == {
        "bad_value:rpm"
    }


def test_timezone_suffixes_are_dropped_without_conversion(spark):
    valid_timestamps = [
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00Z",
        "2025-03-09T02:30+05:30",
    ]
    assert set(get_typed_values(spark, "event_ts", *valid_timestamps)) == {
        datetime(2025, 3, 9, 2, 30)
    }
    invalid_timestamps = [1741471200, "2025", "2025-02-30T10:00:00", "10:00:00"]
    assert set(get_typed_values(spark, "event_ts", *invalid_timestamps)) == {
        "bad_value:event_ts"
    }


def test_dtc_codes_preserve_json_structure(spark):
    values = [["K1", None], "K1;K2", {"b": 1, "a": 2}, [], None]
    expected = ['["K1",null]', '"K1;K2"', '{"b":1,"a":2}', "[]", None]
    assert get_typed_values(spark, "dtc_codes", *values) == expected


def test_json_key_matching_and_precedence(spark):
    noon = datetime(2025, 1, 1, 12)
    cases = {
        '{"timestamp": "2025-01-01 12:00:00", "event_ts": null}': (noon, None),
        '{"timestamp": "junk", "event_ts": "2025-01-01T12:00:00"}': (noon, None),
        '{"timestamp": "2025-01-01 12:00:00", "event_ts": "junk"}': "bad_value:event_ts",
        '{"RPM": 1, "coolant_ok": "unsure"}': (None, None),
        '{"rpm": "junk", "rpm": 2}': (None, 2),
        '[{"rpm": 1}]': (None, None),
        None: "bad_json",
    }
    documents_df = make_dataframe(
        spark, "telemetry_raw", [{"data": text} for text in cases]
    )
    assert collect_parse_results(
        parse_documents(documents_df), ["event_ts", "rpm"]
    ) == list(cases.values())
