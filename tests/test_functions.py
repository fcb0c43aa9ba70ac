"""Tests for column expressions using hand-picked values."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit, month, timestamp_micros

from rainmorrow.functions import metrics
from rainmorrow.functions.encoding import decode_flag, encode_readings, is_encodable
from rainmorrow.functions.values import (
    random_bits,
    random_fraction,
    round_half_even,
    utc_day,
)
from rainmorrow.schema import FEATURES, READINGS
from tests.support import make_report, make_reports_df


def encode_report(spark, **overrides) -> dict:
    features = encode_readings(
        {name: col(name) for name in READINGS}, month("obs_date")
    )
    row = (
        make_reports_df(spark, [make_report(1, **overrides)])
        .select(*features.values())
        .first()
    )
    return dict(zip(features, row, strict=True))


def test_wind_directions_and_months_use_cyclical_encoding(spark):
    december = datetime.date(2020, 12, 5)
    features = encode_report(
        spark, wind_dir_9am="E", wind_dir_3pm="SW", obs_date=december
    )
    assert tuple(features) == FEATURES
    sw_component = -math.sqrt(0.5)
    assert list(features.values())[-8:] == pytest.approx(
        [0, 1, 1, 0, sw_component, sw_component, 0, 1]
    )


def test_unknown_categories_and_missing_dates_encode_as_null(spark):
    overrides = {"wind_gust_dir": "CALM", "wind_dir_9am": "n", "wind_dir_3pm": ""}
    overrides["rain_today"] = "yes"
    assert list(encode_report(spark, day=None, **overrides).values())[-9:] == [None] * 9


def test_is_encodable_accepts_null_and_rejects_unknown_categories(spark):
    reports = [
        make_report(1, wind_dir_9am=None, rain_today=None),
        make_report(2, wind_dir_9am=" W"),
        make_report(3, rain_today="No "),
        make_report(4, day=None),
    ]
    encodable_df = make_reports_df(spark, reports).filter(is_encodable())
    assert [row.obs_id for row in encodable_df.collect()] == [1]


def test_rounding_scales_in_floating_point_and_breaks_ties_to_even(spark):
    rounded = [round_half_even(lit(value), 2) for value in (0.125, 1.015, 0.545)]
    assert spark.range(1).select(*rounded).first() == (0.12, 1.01, 0.55)


def test_decode_flag_preserves_null(spark):
    flags = [decode_flag(lit(value).cast("boolean")) for value in (True, False, None)]
    assert spark.range(1).select(*flags).first() == ("Yes", "No", None)


def test_utc_day_ignores_session_time_zone(spark):
    micros = "explode(array(-1L, 0L, 86399999999L)) AS micros"
    timestamps_df = (
        spark.range(1).selectExpr(micros).select(timestamp_micros("micros").alias("at"))
    )
    days = [row[0].isoformat() for row in timestamps_df.select(utc_day("at")).collect()]
    assert days == ["1969-12-31", "1970-01-01", "1970-01-01"]


def test_random_fractions_are_uniform_and_independent_across_salts(spark):
    rand_a, rand_b = (random_fraction(random_bits(42, salt, "id")) for salt in "ab")
    stats_df = spark.range(20_000).agg(
        F.min(rand_a), F.max(rand_a), avg(rand_a), corr(rand_a, rand_b)
    )
    min_value, max_value, mean, correlation = stats_df.first()
    assert 0 <= min_value and max_value < 1
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.02)


def test_regression_metrics(spark):
    df = spark.sql("VALUES (0D, 1D), (2D, 2D), (10D, 6D) AS rows(y, p)")
    errors = metrics.mean_squared_error(df.y, df.p), metrics.mean_absolute_error(
        df.y, df.p
    )
    assert df.agg(*errors).first() == pytest.approx((17 / 3, 5 / 3))


def test_classifier_metrics_skip_null_predictions(spark):
    df = spark.sql(
        "VALUES (0, .1D), (0, .4D), (1, .35D), (1, .8D), (1, NULL) AS rows(y, p)"
    )
    metrics_df = df.agg(
        metrics.log_loss(df.y, df.p),
        metrics.accuracy(df.y, df.p),
        metrics.f1_score(df.y, df.p >= 0.35),
    )
    assert metrics_df.first() == pytest.approx((0.472288, 0.75, 0.8), abs=1e-6)


def test_log_loss_is_clipped_and_undefined_f1_is_zero(spark):
    df = spark.sql("VALUES (0, 1D) AS rows(y, p)")
    metrics_df = df.agg(metrics.log_loss(df.y, df.p), metrics.f1_score(df.y, df.p > 1))
    assert metrics_df.first() == pytest.approx((-math.log(1e-7), 0))
