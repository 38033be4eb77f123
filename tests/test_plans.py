"""Tests for the physical plan properties that determine whether the marts scale."""

import contextlib
import io
import re

import pytest

from tests.support.tables import configured
from zonewise.plans.addresses.grading import (
    AddressGrader,
    clean_address_fields,
    read_raw_addresses,
)
from zonewise.plans.childcare.mart import childcare_location_audit
from zonewise.plans.incidents.mart import incident_location_audit
from zonewise.sources.catalog import Sources


def explain_plan(spark, df) -> str:
    buffer = io.StringIO()
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("job", "dates"),
    [
        (incident_location_audit, ["datacriacaoatendimento"]),
        (childcare_location_audit, ["datacadastro", "data"]),
    ],
)
def test_marts_use_only_equi_joins_avoid_python_udfs_and_prune_scans(
    spark, city, job, dates
):
    plan = explain_plan(spark, job(spark, city.path))
    assert not re.search("NestedLoop|Cartesian|Python|Arrow|SinglePartition", plan)
    assert all(f"GreaterThanOrEqual({column},2026-01-01" in plan for column in dates)
    assert "datacarga" not in plan


def test_spatial_join_with_small_layer_does_not_shuffle_points(spark, city):
    sources = Sources(spark, city.path)
    plan = explain_plan(
        spark,
        AddressGrader(sources).official_index.join_first(
            clean_address_fields(read_raw_addresses(sources))
        ),
    )
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange", plan)


def test_graded_addresses_are_not_broadcast_based_on_size_estimate(spark, city):
    sources = Sources(spark, city.path)
    graded_df = (
        AddressGrader(sources)
        .grade(clean_address_fields(read_raw_addresses(sources)))
        .select("id", "verdict")
    )
    assert "SortMergeJoin" in explain_plan(
        spark, spark.range(10**9).join(graded_df, "id")
    )
