"""Test approximate and statistical jobs against error bounds, held-out rows or a sequential reference."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support.plane import to_metres
from tests.support.tables import SampleDataset, sorted_rows
from zonewise.cli import discover_jobs
from zonewise.definitions import has_definition
from zonewise.plans.addresses.grading import approx_locate_addresses
from zonewise.plans.addresses.learning import (
    learn_divergence_risk,
    learn_neighbourhood_from_text,
)
from zonewise.plans.addresses.names import approx_frequent_unmapped_names
from zonewise.plans.addresses.quality import verdict_audit_sample
from zonewise.plans.childcare.placement import cluster_queue_demand, demand_median_sites
from zonewise.plans.incidents.dashboard import approx_distinct_incident_addresses
from zonewise.plans.incidents.forecast import forecast_daily_incidents
from zonewise.sources.catalog import Sources


@pytest.fixture(scope="module")
def graded(city):
    return city.expected("graded_addresses").to_pandas().set_index("id").sort_index()


@pytest.fixture(scope="module")
def homes(city):
    return (
        city.expected("queued_homes")
        .to_pandas()
        .drop_duplicates("criancaid")
        .set_index("criancaid")
        .sort_index()
    )


def to_indexed_pandas(df, key="id"):
    return df.toArrow().to_pandas().set_index(key).sort_index()


def test_approximate_location_meets_accuracy_threshold(spark, city, graded):
    actual = to_indexed_pandas(approx_locate_addresses(spark, city.path))
    assert (actual.objectid.fillna(-1) == graded.objectid.fillna(-1)).mean() > 0.97


def test_distinct_address_estimates(spark, city):
    groups = defaultdict(list)
    for row in city.expected("year_incidents").to_pylist():
        for group in [
            (b, m)
            for b in (row["bairro"], None)
            for m in (row["mes_ano"], None)
            if row["objectid"]
        ]:
            groups[group].append(row["enderecoid"])
    actual = {
        row[:2]: row
        for row in approx_distinct_incident_addresses(spark, city.path).collect()
    }
    assert {group: row.incidents for group, row in actual.items()} == {
        group: len(ids) for group, ids in groups.items()
    }
    assert all(
        actual[group].addresses == pytest.approx(len(set(ids)), rel=0.05, abs=2)
        for group, ids in groups.items()
    )


def test_frequent_unmapped_names(spark, city, graded):
    counts = Counter(graded[~graded.mapped].bairro_chave.dropna())
    actual = dict(approx_frequent_unmapped_names(spark, city.path).collect())
    assert (
        actual.keys()
        >= {key for key, n in counts.items() if n >= 0.005 * counts.total()}
        != set()
    )
    assert all(
        counts[key] >= 0.004 * counts.total() >= 4 * abs(n - counts[key])
        for key, n in actual.items()
    )


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, city, graded):
    sample = to_indexed_pandas(verdict_audit_sample(spark, city.path))
    columns = ["sistema", "verdict", "bairro"]
    assert sample[columns].equals(graded.loc[sample.index, columns])
    below_median = []
    for stratum, members in graded.groupby(columns[:2]):
        stratum_sample = sample.groupby(columns[:2]).get_group(stratum)
        assert len(stratum_sample) == min(
            100, len(members)
        ) and stratum_sample.weight.sum() == pytest.approx(len(members))
        below_median += list(stratum_sample.index < np.median(members.index))
    assert 0.4 < np.mean(below_median) < 0.6

    sources = Sources(spark, city.path)
    repartitioned_sources = sources.replacing(
        endereco=sources.read("endereco").repartition(11)
    )
    assert to_indexed_pandas(verdict_audit_sample(spark, repartitioned_sources)).equals(
        sample
    )
    assert not to_indexed_pandas(verdict_audit_sample(spark, sources, seed=1)).equals(
        sample
    )


def test_neighbourhood_model_outperforms_entered_name_on_held_out_rows(
    spark, city, graded
):
    rows = to_indexed_pandas(learn_neighbourhood_from_text(spark, city.path)).join(
        graded
    )
    test = rows[rows.split == "test"]
    assert len(rows) == len(graded) and rows.confidence.between(0, 1).all()
    assert (test.predicted_bairro == test.bairro_coordenada).mean() > (
        test.verdict == "OK"
    ).mean() + 0.15
    assert set(rows.predicted_bairro) <= set(
        rows[rows.split == "train"].bairro_coordenada
    )
    by_features = rows.groupby(["bairro_chave", "cep"], dropna=False)
    assert (by_features[["predicted_bairro", "confidence"]].nunique() == 1).all(
        axis=None
    )


def test_held_out_coordinates_do_not_leak_into_model(spark, town):
    sources = Sources(spark, town.path)
    masked_df = sources.read("endereco").selectExpr(
        "* EXCEPT (latitude)", "IF(id % 5 = 0, NULL, latitude) AS latitude"
    )
    predictions_df, masked_predictions_df = (
        learn_neighbourhood_from_text(spark, s).drop("split")
        for s in (sources, sources.replacing(endereco=masked_df))
    )
    assert sorted_rows(predictions_df) == sorted_rows(masked_predictions_df)


def test_divergence_risk_has_high_auc_and_is_calibrated_on_held_out_rows(
    spark, city, graded
):
    rows = to_indexed_pandas(learn_divergence_risk(spark, city.path)).join(graded)
    test = rows[rows.split == "test"]
    is_divergent = test.verdict == "BAIRRO DIVERGENTE"
    area_under_roc = (
        test.risk.rank()[is_divergent].mean() - (is_divergent.sum() + 1) / 2
    ) / (~is_divergent).sum()
    assert len(rows) == len(graded) and rows.risk.between(0, 1).all()
    assert area_under_roc > 0.85 and abs(test.risk.mean() - is_divergent.mean()) < 0.06


def test_forecast_outperforms_mean_baseline_without_data_leakage(spark, city):
    sources = Sources(spark, city.path)
    key = ["bairro", "data_ocorrencia"]
    forecast = to_indexed_pandas(forecast_daily_incidents(spark, sources), key)
    located = [
        row
        for row in city.expected("dated_incidents").to_pylist()
        if row["bairro_coordenada"]
    ]
    daily_counts = Counter(
        (row["bairro_coordenada"], row["created"].date()) for row in located
    )
    training_counts = Counter(
        name
        for name, day in daily_counts.elements()
        if date(2025, 1, 1) <= day < date(2026, 9, 1)
    )
    assert list(forecast.index) == sorted(
        (name, date(2026, 9, day)) for name in training_counts for day in range(1, 31)
    )
    assert list(forecast.actual) == [daily_counts[row] for row in forecast.index]
    assert list(forecast.baseline) == pytest.approx(
        [training_counts[name] / 608 for name, _ in forecast.index]
    )
    assert ((forecast.forecast - forecast.actual) ** 2).sum() < (
        (forecast.baseline - forecast.actual) ** 2
    ).sum()

    training_only_sources = sources.replacing(
        atendimento=sources.read("atendimento").where(
            "datacriacaoatendimento < '2026-09-01'"
        )
    )
    training_only_forecast = to_indexed_pandas(
        forecast_daily_incidents(spark, training_only_sources), key
    )
    assert list(training_only_forecast.forecast) == pytest.approx(
        list(forecast.forecast)
    )


def test_demand_clusters_are_compact_and_converged(spark, city, homes):
    rows = to_indexed_pandas(cluster_queue_demand(spark, city.path), "criancaid")
    assert rows.index.equals(homes.index) and set(rows.cluster_id) == set(range(10))
    points = to_metres(homes.longitude, homes.latitude)
    centres = to_metres(rows.centre_longitude, rows.centre_latitude)
    assert np.allclose(
        abs(points - centres), abs(points[:, None] - np.unique(centres)).min(axis=1)
    )
    inertia = (abs(points - centres) ** 2).sum()
    assert inertia <= points.var() * len(points) / 5
    assert (
        sum(
            points[rows.cluster_id == n].var() * (rows.cluster_id == n).sum()
            for n in range(10)
        )
        >= 0.98 * inertia
    )


def test_median_sites_cover_every_neighbourhood_with_a_queue(spark, city, homes):
    sites = {row.bairro: row for row in demand_median_sites(spark, city.path).collect()}
    assert {name: site.children for name, site in sites.items()} == Counter(
        homes.bairro
    )
    for name, members in homes.groupby("bairro"):
        points = to_metres(members.longitude, members.latitude)
        assert sites[name].mean_distance_m <= 1.001 * min(
            statistics.mean(abs(points - site)) for site in [*points, points.mean()]
        )


JOBS_REQUIRING_CITY_ARCHIVES = ("full_refresh", "boundary_revision_impact")


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in discover_jobs()
        if not has_definition(name) and name not in JOBS_REQUIRING_CITY_ARCHIVES
    ],
)
def test_empty_input_returns_no_rows_except_grand_totals(spark, tmp_path, name):
    expected = (
        [(None, None, 0, 0)] if name == "approx_distinct_incident_addresses" else []
    )
    assert (
        discover_jobs()[name](spark, SampleDataset.of(tmp_path).path).collect()
        == expected
    )
