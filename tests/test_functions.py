"""Tests for parsing timestamps, numbers, WKT points and names."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tablework.calls import questions, timing
from tablework.functions import clock, geo, numbers
from tablework.functions.text import make_column_names, has_suffix, match_key
from tablework.operators.columns import cast_columns_to_string
from tablework.session import overridden
from tests.support.awkward import UNPARSEABLE_TIMESTAMPS
from tests.support.tables import make_dataframe, collect_tuples


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Europe/London"])
def any_zone(spark, request):
    with overridden(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def evaluate(spark, build_expr, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(build_expr(F.col("value"))).collect()]


def test_parses_twelve_hour_timestamps(spark, any_zone):
    values = [
        "01/02/2023 12:00:00 AM",
        "01/02/2023 12:00:00 pm",
        "01/02/2023 11:59:59 Pm",
        "12/31/1969 11:00:00 PM",
    ]
    assert evaluate(spark, clock.parse_timestamp, values) == [
        datetime(2023, 1, 2, 0),
        datetime(2023, 1, 2, 12),
        datetime(2023, 1, 2, 23, 59, 59),
        datetime(1969, 12, 31, 23),
    ]


def test_timestamp_in_dst_gap_is_preserved(spark, any_zone):
    assert evaluate(spark, clock.parse_timestamp, ["03/12/2023 02:30:00 AM"]) == [
        datetime(2023, 3, 12, 2, 30)
    ]


def test_changing_time_zone_after_building_query_does_not_shift_timestamps(
    spark, any_zone
):
    df = spark.createDataFrame([("07/01/2023 01:00:00 PM",)], "text string")
    for time_zone in ("UTC", "Asia/Tokyo"):
        parsed_df = df.select(clock.parse_timestamp("text"))
        with overridden(spark, {"spark.sql.session.timeZone": time_zone}):
            assert parsed_df.first()[0] == datetime(2023, 7, 1, 13)


def test_unparseable_timestamps_return_null(spark, any_zone):
    assert set(evaluate(spark, clock.clock_seconds, UNPARSEABLE_TIMESTAMPS)) == {None}


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark, any_zone):
    values = ["02/29/2024", "12/31/1969", "02/29/2023", "2/9/2024", "2024-02-29"]
    assert evaluate(spark, clock.parse_date, values) == [
        date(2024, 2, 29),
        date(1969, 12, 31),
        None,
        None,
        None,
    ]


def test_strict_parsing_reports_invalid_value_and_allows_null(spark):
    assert evaluate(
        spark, lambda text: clock.clock_seconds(text, strict=True), [None]
    ) == [None]
    with pytest.raises(Exception, match="Not a valid MM/dd/yyyy hh:mm:ss a: n/a"):
        timing.with_typed_columns(
            make_dataframe(spark, "fire_calls", [{"available_dttm": "n/a"}]),
            strict=True,
        ).collect()


@pytest.mark.parametrize(
    ("received", "on_scene", "as_written", "elapsed"),
    [
        ("03/12/2023 01:59:00 AM", "03/12/2023 03:01:00 AM", 3720, 120),
        ("03/12/2023 02:30:00 AM", "03/12/2023 03:30:00 AM", 3600, 0),
        ("11/05/2023 01:30:00 AM", "11/05/2023 02:00:00 AM", 1800, 5400),
    ],
)
def test_delay_across_dst_transition(spark, received, on_scene, as_written, elapsed):
    calls_df = make_dataframe(
        spark, "fire_calls", [{"received_dttm": received, "on_scene_dttm": on_scene}]
    )
    assert timing.with_delay(calls_df).first()[timing.DELAY] == as_written
    assert (
        timing.with_delay(calls_df, timing.CITY_ZONE).first()[timing.DELAY] == elapsed
    )


def test_busiest_weeks_at_year_boundary(spark):
    calls_df = make_dataframe(
        spark,
        "fire_calls",
        [{"call_date": day} for day in ("01/01/2023", "12/31/2023", "12/31/2022")],
    )
    assert collect_tuples(questions.busiest_weeks(calls_df, 2023)) == [(52, 2)]
    assert collect_tuples(questions.busiest_weeks(calls_df, 2023, iso_year=True)) == [
        (52, 1)
    ]
    assert collect_tuples(questions.busiest_weeks(calls_df, 2022, iso_year=True)) == [
        (52, 2)
    ]


def test_numeric_and_boolean_parsers_return_null_for_invalid_input(spark):
    values = ["+007", "-2147483648", "2147483648", "2.0", " 1", "1\n", "1e3", "٣"]
    assert evaluate(spark, lambda text: numbers.parse_integer(text, "int"), values) == [
        7,
        -(2**31),
        *[None] * 6,
    ]
    assert evaluate(
        spark, numbers.parse_number, ["-0.45", "3", ".5", "5.", "NaN", "1d"]
    ) == [-0.45, 3, *[None] * 4]
    assert evaluate(spark, numbers.parse_boolean, ["TRUE", "false", "1", "yes"]) == [
        True,
        False,
        None,
        None,
    ]


def test_whole_number_accepts_only_integers_in_int64_range(spark):
    values = [3.0, -(2.0**63), 2.0**63, -1e19, 2.5, float("nan")]
    assert evaluate(spark, numbers.whole_number, values, "double") == [
        3,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_grid_index_is_exact_at_cell_boundaries(spark):
    expected = {
        "POINT (-141.230000 1)": -70615,
        "POINT (-141.230001 1)": -70616,
        "POINT (-141.23000000000000000001 1)": -70616,
        "POINT (0.57 1)": 285,
        "POINT (0.56999999999999999999 1)": 284,
        "POINT (1000 1)": None,
        "POINT (1  1)": None,
    }

    def compute_cell_x(wkt):
        longitude, latitude = (geo.point_coordinates(wkt)[axis] for axis in (0, 1))
        return F.when(
            geo.is_valid_location(longitude.cast("double"), latitude.cast("double")),
            geo.grid_index(longitude, 500),
        )

    assert evaluate(spark, compute_cell_x, expected) == list(expected.values())


def test_text_helpers(spark):
    assert evaluate(spark, match_key, ["  côte   vézrine ", "\ta"]) == [
        "CÔTE VÉZRINE",
        "\tA",
    ]
    assert evaluate(
        spark, lambda name: has_suffix(name, ".xlsx"), ["A.XLSX", "a.xlsx.bak"]
    ) == [True, False]
    assert make_column_names(["a", "A", "a_2", "id", ""], taken=["ID"]) == [
        "a",
        "A_2",
        "a_2_2",
        "id_2",
        "_",
    ]


def test_cast_columns_to_string(spark):
    df = spark.createDataFrame(
        [(1, 1.5, True), (None, float("nan"), None)],
        "`a.b` long, `c``d` double, e boolean",
    )
    assert collect_tuples(cast_columns_to_string(df)) == [
        ("1", "1.5", "true"),
        (None, None, None),
    ]
    assert cast_columns_to_string(df.limit(0)).dtypes == [
        ("a.b", "string"),
        ("c`d", "string"),
        ("e", "string"),
    ]
