"""Tests for column expressions, compared with plain Python equivalents where possible."""

import csv
import io
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
)

from dataproof.functions import cron, geo, json, paths, text, time, values
from dataproof.functions.csv import split_record
from tests.support import at, evaluate

FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_on_texts(spark, texts, build_expr):
    return evaluate(
        spark, "text string", [(value,) for value in texts], build_expr(F.col("text"))
    )


@FEW_LARGE_EXAMPLES
@given(texts=st.lists(st.text(), min_size=40), budget=st.integers(0, 12))
def test_truncate_to_bytes_returns_longest_valid_utf8_prefix(spark, texts, budget):
    expected = [value.encode()[:budget].decode(errors="ignore") for value in texts]
    assert (
        evaluate_on_texts(
            spark, texts, lambda column: text.truncate_to_bytes(column, budget)
        )
        == expected
    )


@FEW_LARGE_EXAMPLES
@given(st.lists(st.lists(st.text('a",\\ é😀'), min_size=3, max_size=3), min_size=40))
def test_split_record_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_on_texts(spark, lines, lambda line: split_record(line, 3)) == records
    )


def test_split_record_returns_null_for_malformed_lines(spark):
    # Synthetic, deliberately malformed CSV lines.
    lines = ["a", "a,b,c", '"a,b', 'a"b,c', '"a"x,b', ' "a",b', "a\r,b"]
    assert evaluate_on_texts(spark, lines, lambda line: split_record(line, 2)) == [
        None
    ] * len(lines)


def test_skip_lines_drops_exact_number_of_leading_lines(spark):
    texts = ["a\nb\nc\nd", "a\nb\n", "a\nb", None]
    actual = evaluate_on_texts(spark, texts, lambda column: text.skip_lines(column, 2))
    assert actual == ["c\nd", "", "", ""]


def test_fill_template_inserts_values_literally(spark):
    rendered = evaluate_on_texts(
        spark,
        ["%s {b} $1 \\"],
        lambda column: text.fill_template("{{{a}}} 5%", a=column),
    )
    assert rendered == ["{%s {b} $1 \\} 5%"]
    with pytest.raises(ValueError, match="author"):
        text.fill_template("{author}", title=F.lit(""))


def test_output_path_replaces_only_first_extension_in_filename(spark):
    output_paths = evaluate_on_texts(
        spark,
        ["s/a.pdf", "s/a.pdf.old.pdf", "a.pdf.d/b.pdf", "s/apdf"],
        lambda path: paths.output_path(path, ".pdf", ".jpg"),
    )
    assert output_paths == ["s/a.jpg", "s/a.jpg.old.pdf", "a.pdf.d/b.jpg", "s/apdf"]


def test_glob_treats_only_asterisk_and_question_mark_as_wildcards(spark):
    names = ["a+ [1].md", "a+ [1]\n.md", "aa 1.md", "a+ [1].MD"]
    matched = evaluate_on_texts(
        spark, names, lambda name: paths.matches_glob(name, "?+ [1]*.md")
    )
    assert matched == [True, True, False, False]


def test_json_member_type_is_integer_only_for_integer_literals(spark):
    expected = {
        "6": "integer",
        "-0": "integer",
        "9" * 50: "integer",
        "6.0": "number",
        "6e0": "number",
        '"6"': "string",
        "[6]": "array",
        "{}": "object",
        "true": "boolean",
        "null": None,
    }
    documents = [f'{{"n": {value}}}' for value in expected]
    actual = evaluate_on_texts(
        spark, documents, lambda doc: json.member_type(json.parse_object(doc), doc, "n")
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    "parse", [json.parse_object, lambda doc: json.object_members(doc, ["a"])]
)
def test_json_parsers_accept_only_a_single_valid_object(spark, parse):
    # Synthetic, deliberately invalid documents.
    documents = [
        "{} x",
        "{}{}",
        "{},{}",
        '{},{"_seal":""}]',
        "[{}]",
        '{"a":1,}',
        '{"b":NaN}',
    ]
    documents += [
        "{'a':1}",
        '{"b":01}',
        '{"b":"\t"}',
        '{"b":"\\x"}',
        "\ufeff{}",
        "",
        None,
    ]
    parsed = evaluate_on_texts(
        spark, [*documents, " {}\r\n"], lambda doc: parse(doc).isNotNull()
    )
    assert parsed == [False] * len(documents) + [True]


def test_cron_latest_fire_time(spark):
    expected = {
        "0 9 * * *": at("2024-01-29 09:00"),
        "0 8 * * *": at("2024-01-30 08:00"),
        "*/25 1-7/3 * * *": at("2024-01-30 07:50"),
        "0 9 * * 7": at("2024-01-28 09:00"),
        "0 9 20 * 4": at("2024-01-25 09:00"),
        "0 9 */10 * 4": at("2024-01-11 09:00"),
        "0 0 29 2 *": at("2020-02-29 00:00"),
        "0 0 30 2 *": None,
        "0 24 * * *": None,
        "0 9 * *": None,
    }
    since = at("2016-01-01")
    until = at("2024-01-30 08:00:59")
    actual = evaluate_on_texts(
        spark, expected, lambda schedule: cron.latest_fire_time(schedule, since, until)
    )
    assert actual == list(expected.values())


def test_cron_fire_times_include_both_bounds_and_are_empty_for_reversed_range(spark):
    start = at("2024-01-05 09:00")
    end = at("2024-01-08 09:00")
    schedules = ["0 9 * * 1-5"]

    def get_fire_times(since, until):
        return evaluate_on_texts(
            spark,
            schedules,
            lambda schedule: cron.fire_times(
                cron.parse_schedule(schedule), since, until
            ),
        )

    assert get_fire_times(start, end) == [[start, end]]
    assert get_fire_times(end, start) == [[]]


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        (at(day) - timedelta(microseconds=1),) for day in ("1970-01-01", "2024-01-30")
    ]
    dates = evaluate(spark, "time timestamp", timestamps, time.utc_date("time"))
    assert dates == [date(1969, 12, 31), date(2024, 1, 29)]


def test_great_circle_distance_wraps_across_antimeridian(spark):
    coordinates = [(0.0, 179.9996, 0.0, -179.9996), (90.0, 0.0, -90.0, 0.0)]
    distance = geo.great_circle_m(*map(F.col, "abcd"))
    metres = evaluate(
        spark, "a double, b double, c double, d double", coordinates, distance
    )
    assert metres == pytest.approx([88.956, 20_015_114.4], rel=1e-5)


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (IntegerType(), {"-07": -7}, [" 1", "1.0", "3000000000", "1\n"]),
        (DecimalType(4, 2), {"-12.5": Decimal("-12.50")}, ["1.234", "123", ".5"]),
        (DoubleType(), {"1e3": 1000.0}, ["1d", "Infinity"]),
        (BooleanType(), {"True": True}, ["y", "1"]),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-01-01T"],
        ),
    ],
)
def test_strict_parsing_accepts_only_standard_formats(
    spark, data_type, accepted, refused
):
    parsed = evaluate_on_texts(
        spark,
        [*accepted, *refused],
        lambda column: values.parse_strictly(column, data_type),
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]
