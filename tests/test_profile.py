"""Profiles without a fixed result, checked against exact versions."""

from __future__ import annotations

import pytest

from salesflow import jobs


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_approximate_cardinality_is_within_two_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact = {r.column_name: r.distinct_values for r in jobs.profile_cardinality(spark, data_dir).collect()}
    approx = {r.column_name: r.approx_distinct for r in jobs.approx_profile_cardinality(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for column, n in exact.items():
        assert abs(approx[column] - n) <= 0.02 * n, (column, approx[column], n)


def test_profile_table_agrees_with_the_single_profiles(spark, sf01):
    table = {(r.metric, r.column_name): r.value for r in jobs.profile_raw_feed(spark, sf01).collect()}
    for r in jobs.profile_nulls(spark, sf01).collect():
        assert table[("null_count", r.column_name)] == r.null_count
        assert table[("null_percent", r.column_name)] == r.null_percent
    shape = jobs.profile_shape(spark, sf01).collect()
    assert table[("rows", None)] == shape[0].rows and table[("columns", None)] == len(shape)
    dup = jobs.profile_duplicates(spark, sf01).collect()[0]
    assert table[("duplicate_rows", None)] == dup.duplicate_rows
