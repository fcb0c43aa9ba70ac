"""Test both code paths for tiered medians and modes against Python's statistics module."""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from rainmorrow.operators.tiers import (
    TierStatistics,
    count_values,
    compute_statistics_from_counts,
)
from tests.support import assert_same_rows

SCHEMA = "station string, month_no int, coarse double, fine double, word string"
STATISTIC_COLUMNS = "row_count coarse coarse_values fine fine_values word word_values word_votes".split()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    return [("empty", 4, None, None, None)] * 15 + [
        (
            rng.choice(["hot"] * 20 + ["a", "b", "", None]),
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice([0.0, -0.0, 1.5, 2.0, -7.0, None]),
            rng.choice([rng.gauss(0, 1), None]),
            rng.choice(["", "W", "\U0001f327", "～", None]),
        )
        for _ in range(500)
    ]


@pytest.fixture(params=["gathered", "counted"])
def table(request, spark, rows):
    if request.param == "counted":
        request.getfixturevalue("as_if_huge")
    return spark.createDataFrame(rows, SCHEMA)


def group_rows_by_tier(rows: list[tuple]) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for station, month_no, *values in rows:
        groups["global", None, None].append(values)
        if month_no is not None:
            groups["month", None, month_no].append(values)
            if station is not None:
                groups["station_month", station, month_no].append(values)
    return groups


def expected_tiers(rows: list[tuple]) -> list[tuple]:
    expected = []
    for key, group_rows in group_rows_by_tier(rows).items():
        columns = zip(*group_rows, strict=True)
        *numeric_columns, words = (
            [value for value in column if value is not None] for column in columns
        )
        stats = [len(group_rows)]
        for values in numeric_columns:
            stats += [statistics.median(values) if values else None, len(values)]
        mode = min(statistics.multimode(words), default=None)
        expected.append((*key, *stats, mode, len(words), Counter(words)[mode]))
    return expected


def test_all_tiers_are_exact(table, rows):
    stats_df = TierStatistics(table, ["coarse", "fine"], ["word"]).all_tiers()
    actual = stats_df.select(
        "tier", "station", "month_no", *STATISTIC_COLUMNS
    ).collect()
    assert_same_rows(actual, expected_tiers(rows))


def test_station_month_statistics_from_value_counts(table, rows):
    keys = ["station", "month_no"]
    columns = (["coarse", "fine"], ["word"])
    stats_df = compute_statistics_from_counts(
        count_values(table.dropna(subset=keys), *columns), keys, *columns
    )
    actual = stats_df.selectExpr(
        "'station_month'", "station", "month_no", *STATISTIC_COLUMNS
    ).collect()
    assert_same_rows(
        actual, [row for row in expected_tiers(rows) if row[0] == "station_month"]
    )


def test_approximate_medians_are_within_rank_tolerance(table, rows):
    groups = group_rows_by_tier(rows)
    approx_stats = TierStatistics(table, ["fine"]).sketched(rank_error=0.002).collect()
    assert len(approx_stats) == len(groups)
    for row in approx_stats:
        values = [
            v
            for _, v, _ in groups[row.tier, row.station, row.month_no]
            if v is not None
        ]
        assert row.fine_values == len(values) and (row.fine is None) == (not values)
        assert sum(value < row.fine for value in values) <= 0.51 * len(values)
        assert sum(value > row.fine for value in values) <= 0.51 * len(values)
