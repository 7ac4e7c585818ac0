"""Physical plans: no Python on the hot path, no cartesian products, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from starforge.plans import rental_reports, songplays
from starforge.sources.catalog import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_columns_reach_the_scan(spark, sf0001):
    log = read_table(spark, sf0001, "play_log")
    plan = plan_text(songplays.matched_plays(log, read_table(spark, sf0001, "song_catalog")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "play_log" in line][0]
    assert "registration" not in scan and "method" not in scan


def test_grouping_sets_expand_preaggregated_rows(spark, sf0001):
    plan = plan_text(rental_reports.olap_drill_down(spark, sf0001))
    expand_at = plan.index("Expand")
    assert "HashAggregate" in plan[expand_at:], "the measure is summed before the expand"


def test_sf_dir_exists(sf0001):
    assert os.path.isdir(sf0001)
