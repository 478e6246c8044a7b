"""Test reports and audits against small, hand-computed examples covering ties, nulls and boundary conditions."""

from datetime import date

import pytest

from palimpsest.cli import discover_queries
from tests.builders import (
    OPEN_END,
    day,
    make_full_pull,
    item,
    measure,
    collect_rows,
    make_snapshot,
    merge_tables,
    write_tables,
)

QUERIES = discover_queries()
JAN, FEB, MAR, APR, MAY = (f"2020-0{month}-01" for month in range(1, 6))

# January is withdrawn for two versions, has a gap between validity intervals and changes sign. February is
# published late, then republished unchanged. March is missing, and April is zero.
HISTORY = [
    item(JAN, FEB, "2020-02-29", "2"),
    item(JAN, MAR, "2020-03-31", "."),
    item(JAN, APR, "2020-04-20", None),
    item(JAN, MAY, OPEN_END, "-1"),
    item(FEB, MAR, "2020-03-31", "."),
    item(FEB, APR, "2020-04-30", "4"),
    item(FEB, MAY, OPEN_END, "4.0"),
    item(APR, MAY, OPEN_END, "0"),
]

# Expected output of each query for HISTORY, excluding the series_id column.
EXPECTED_FOR_HISTORY = {
    "silver_inventory": [(8, 3, 3, 4, 4), (8, 3, 3, 4, 4)],
    "successive_estimates": [
        (JAN, 2, FEB, 2.0, MAY, -1.0, None, None, -1.0),
        (FEB, 2, APR, 4.0, MAY, 4.0, None, None, 4.0),
        (APR, 1, MAY, 0.0, None, None, None, None, 0.0),
    ],
    "withdrawn_spells": [
        (JAN, MAR, "2020-04-20", 2, 2.0, -1.0, "withdrawn"),
        (FEB, MAR, "2020-03-31", 1, None, 4.0, "delayed"),
    ],
    "repair_version_history": [
        (JAN, FEB, "2020-02-29", 1, 2.0, 0, False),
        (JAN, MAR, "2020-04-30", 2, None, 1, True),
        (JAN, MAY, OPEN_END, 3, -1.0, 0, False),
        (FEB, MAR, "2020-03-31", 1, None, 0, False),
        (FEB, APR, OPEN_END, 2, 4.0, 1, True),
        (APR, MAY, OPEN_END, 1, 0.0, 0, False),
    ],
    "release_contents": [
        (FEB, 1, 1, 0, 0, JAN, JAN, None, None),
        (MAR, 2, 1, 1, 1, JAN, FEB, None, 29),
        (APR, 2, 0, 2, 0, JAN, FEB, None, 31),
        (MAY, 3, 1, 2, 0, JAN, APR, 0.0, 30),
    ],
    "publication_lags": [(2020, 2, 30, 45.0, 60)],
    "sign_flips": [(3, 1, 1, 0, 1 / 3, JAN)],
    "revision_by_horizon": [(30, 1, 0.0, 0.0, 0.0), (90, 1, 1.0, -3.0, 3.0)],
    "missing_periods": [(MAR, "M", FEB, APR)],
    "earlier_full_pull": [
        (JAN, FEB, "2020-02-29", 2.0, "2020-04-30", APR),
        (JAN, MAR, "2020-03-31", None, "2020-04-30", APR),
        (JAN, APR, "2020-04-20", None, "2020-04-30", APR),
        (FEB, MAR, "2020-03-31", None, "2020-04-30", APR),
        (FEB, APR, OPEN_END, 4.0, "2020-04-30", APR),
    ],
    "month_end_panel": [
        ("2020-02-29", JAN, 2.0, -1.0, 1),
        ("2020-03-31", None, None, None, 0),
        ("2020-04-30", FEB, 4.0, 4.0, 1),
        ("2020-05-31", APR, 0.0, 0.0, 3),
    ],
    "quarterly_rollup_history": [
        (JAN, FEB, "2020-02-29", 1, 2.0, JAN),
        (JAN, APR, "2020-04-30", 1, 4.0, FEB),
        (JAN, MAY, OPEN_END, 2, 1.5, FEB),
        (APR, MAY, OPEN_END, 1, 0.0, APR),
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, *table_sets, **parameters):
        return QUERIES[name](
            spark, write_tables(tmp_path, **merge_tables(*table_sets)), **parameters
        )

    return run_query


def month(offset):
    return date(2010 + offset // 12, offset % 12 + 1, 1).isoformat()


def revised(period, initial_value, revised_value):
    """Return two versions of an observation: a January 2020 release and a revision exactly three years later."""
    return [
        item(period, JAN, "2022-12-31", str(initial_value)),
        item(period, "2023-01-01", OPEN_END, str(revised_value)),
    ]


def observations(*snapshots):
    return {"raw_observations": sum(snapshots, [])}


@pytest.mark.parametrize("name", EXPECTED_FOR_HISTORY)
def test_query_handles_history_with_nulls_gaps_and_repeated_values(ask, name):
    assert (
        collect_rows(
            ask(name, make_full_pull("A", HISTORY), measure("A")).drop("series_id")
        )
        == EXPECTED_FOR_HISTORY[name]
    )


def test_observation_histories_preserve_null_positions(ask):
    result_df = ask(
        "observation_histories",
        make_full_pull("A", [*HISTORY[:4][::-1], item(MAR, MAY, OPEN_END, ".")]),
    )
    assert collect_rows(
        result_df,
        "observation_date",
        "versions",
        "published_values",
        "lowest_value",
        "highest_value",
    ) == [
        (JAN, 4, [2.0, None, None, -1.0], -1.0, 2.0),
        (MAR, 1, [None], None, None),
    ]


def test_lookahead_bias_counts_duplicate_lookups_and_skips_zeros_and_null_dates(ask):
    lookup_dates = [
        (JAN, "2020-02-15"),
        (JAN, "2020-02-15"),
        (JAN, "2020-03-15"),
        (APR, MAY),
        (JAN, None),
    ]
    lookups = [
        {
            "lookup_id": n,
            "backtest_id": 1,
            "series_id": "A",
            "observation_date": day(period),
            "known_on": as_of and day(as_of),
        }
        for n, (period, as_of) in enumerate(lookup_dates)
    ]
    result_df = ask(
        "lookahead_bias", make_full_pull("A", HISTORY), {"asof_lookups": lookups}
    )
    assert collect_rows(result_df) == [(1, 5, 3, 2, 1, 0, 150.0)]


def test_series_is_overdue_only_beyond_twice_its_typical_release_interval(ask):
    assert (
        collect_rows(
            ask("overdue_releases", make_full_pull("A", HISTORY), day=day("2020-06-30"))
        )
        == []
    )
    assert collect_rows(ask("overdue_releases", day=day("2020-07-01"))) == [
        ("A", MAY, 30.0, 61)
    ]


def test_bronze_inventory_counts_malformed_rows_and_late_arriving_vintages(ask):
    raw_tables = observations(
        make_snapshot(
            "A",
            MAY,
            [HISTORY[0], HISTORY[0], item("junk", None, None, "x")],
            as_of=None,
        ),
        make_snapshot("A", MAY, HISTORY[:1]),
        make_snapshot("A", FEB, HISTORY[:1], ingested="2021-01-01", as_of="2020-02-29"),
    )
    result_df = ask("bronze_inventory", raw_tables).selectExpr(
        "* except (last_ingested_at)", "unix_seconds(last_ingested_at) s"
    )
    assert collect_rows(result_df) == [
        ("raw_observations", "A", 5, 3, 1, 2, FEB, MAY, 2, 1_609_459_200)
    ]


def test_snapshot_deltas_compare_full_pulls_and_may_count_a_version_twice(ask):
    raw_tables = observations(
        make_snapshot(
            "A",
            MAR,
            [
                item(JAN, FEB, OPEN_END, "1"),
                item(FEB, MAR, OPEN_END, "."),
                item(MAR, MAR, OPEN_END, "3"),
            ],
        ),
        make_snapshot("A", APR, [item(JAN, FEB, APR, "9")], as_of=APR),
        make_snapshot(
            "A",
            MAY,
            [
                item(JAN, FEB, APR, "."),
                item(FEB, MAR, OPEN_END, None),
                item(APR, MAY, OPEN_END, "4"),
            ],
        ),
    )
    assert collect_rows(ask("snapshot_deltas", raw_tables).drop("ingested_at")) == [
        ("A", MAY, MAR, 1, 1, 1, 1)
    ]


def test_metadata_changes_are_case_sensitive_and_null_safe_and_ignore_rebuilt_snapshots(
    ask,
):
    raw_rows = make_snapshot("A", JAN, [{"title": "Jobs"}]) + make_snapshot(
        "A", FEB, [{"title": "Other"}], as_of=FEB
    )
    raw_rows += make_snapshot("A", MAR, [{"title": "jobs", "units": "people"}])
    assert collect_rows(
        ask("metadata_changes", {"raw_series": raw_rows}).drop("snapshot_sha256")
    ) == [
        ("A", MAR, "title", "Jobs", "jobs"),
        ("A", MAR, "units", None, "people"),
    ]


def test_rebasing_requires_80_percent_of_observations_to_change(ask):
    def make_doubled_series(series_id, num_changed):
        items = [
            version for n in range(num_changed) for version in revised(month(n), 10, 20)
        ]
        return make_full_pull(
            series_id,
            items
            + [item(month(n), JAN, OPEN_END, ".") for n in range(num_changed, 15)],
        )

    assert collect_rows(
        ask(
            "rebasing_events",
            make_doubled_series("A", 12),
            make_doubled_series("B", 11),
        )
    ) == [("A", "2023-01-01", 15, 12, 2.0)]
    assert collect_rows(
        ask("rebased_versions").drop("observation_date").distinct()
    ) == [
        ("A", JAN, None, 1, 2.0, None),
        ("A", JAN, 10.0, 1, 2.0, 20.0),
        ("A", "2023-01-01", 20.0, 0, 1.0, 20.0),
    ]


def test_rebasing_changes_levels_but_not_growth_rates(ask):
    items = (
        revised(month(0), 100, 200)
        + revised(month(1), 150, 300)
        + revised(month(2), 0, 1)
    )
    result_df = ask(
        "revision_vs_rebasing",
        make_full_pull("A", items),
        measure("A", "percent_change"),
    )
    assert collect_rows(result_df) == [("A", month(1), 150.0, 300.0, 100.0, 100.0, 0.0)]


def test_ties_are_broken_by_earliest_period_and_lowest_series_id(ask):
    def make_revised_series(series_id, *revisions):
        items = [
            version
            for n, revision in enumerate(revisions)
            for version in revised(month(n), 1, 1 + revision)
        ]
        return merge_tables(make_full_pull(series_id, items), measure(series_id))

    largest_df = ask(
        "largest_revisions",
        make_revised_series("A", 0, 1, -3, 3, 1, 1, 1),
        make_revised_series("B", 2),
        make_revised_series("C", 0),
    )
    assert collect_rows(
        largest_df, "series_id", "place", "observation_date", "revision"
    ) == [
        ("A", 1, month(2), -3.0),
        ("A", 2, month(3), 3.0),
        ("A", 3, month(1), 1.0),
        ("A", 4, month(4), 1.0),
        ("A", 5, month(5), 1.0),
        ("B", 1, month(0), 2.0),
    ]
    assert collect_rows(ask("revision_overview")) == [
        ("value", 3, 9, 1, 1, "A", 2.0, "A", 2.0)
    ]


def test_error_corrections_are_classified_as_noise_given_at_least_twelve_observations(
    ask,
):
    def make_noisy_series(series_id, count):
        items = [
            version
            for n in range(count)
            for version in revised(month(n), n % 2 + n // 2 % 2, n % 2)
        ]
        return merge_tables(make_full_pull(series_id, items), measure(series_id))

    actual = collect_rows(
        ask("news_or_noise", make_noisy_series("A", 12), make_noisy_series("B", 11))
    )
    assert actual == [("A", 12, pytest.approx(-0.5), pytest.approx(0), "noise")]


def test_identical_series_compares_parsed_values_not_raw_strings(ask):
    reformatted = [
        {
            **version,
            "value": {"4": "4e0", ".": None}.get(version["value"], version["value"]),
        }
        for version in HISTORY * 2
    ]
    result_df = ask(
        "identical_series",
        make_full_pull("B", HISTORY),
        make_full_pull("A", reformatted),
        make_full_pull("C", HISTORY[1:]),
    )
    assert collect_rows(result_df) == [("A", "A", 2, 8), ("B", "A", 2, 8)]


def test_interrupted_writes_reports_whether_next_ingest_will_recover(ask):
    partial_writes = {
        "raw_series": make_snapshot("A", MAR, [{}]) + make_snapshot("D", MAR, [{}])
    }
    partial_writes |= observations(make_snapshot("B", MAR, HISTORY))
    assert collect_rows(
        ask(
            "interrupted_writes",
            *(make_full_pull(series_id, HISTORY[:1]) for series_id in "ABC"),
            partial_writes,
        )
    ) == [
        ("A", MAR, FEB, FEB, "unfinished"),
        ("B", FEB, FEB, MAR, "companion_missing"),
        ("D", MAR, None, None, "unfinished"),
    ]


def test_backtest_requires_twelve_pairs_and_has_lower_error_on_revised_data(ask):
    # Initial values rise by one per month and revised values by two, so only the fit on revised data is exact.
    def make_linear_series(series_id, num_train, num_test):
        items = []
        for n in range(num_train + num_test):
            release_date = "2024-06-28" if n < num_train else "2024-06-29"
            items += [
                item(month(n), release_date, "2024-12-31", str(n)),
                item(month(n), "2025-01-01", OPEN_END, str(2 * n)),
            ]
        return merge_tables(make_full_pull(series_id, items), measure(series_id))

    actual = collect_rows(
        ask(
            "realtime_forecast_backtest",
            make_linear_series("A", 13, 1),
            make_linear_series("B", 13, 0),
            make_linear_series("C", 12, 1),
        )
    )
    expected = [("A", 12, 1, 1.0, 1.0, 13.0, 0.0), ("B", 12, 0, 1.0, 1.0, None, None)]
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]
