"""Maintained tables equal a fresh build after the run date has moved, with or without new files."""

from datetime import date
from functools import cache, partial

import pytest

from tests.support.stops import Stopped, fail_on_write
from tests.support.tables import assert_same_rows, append_source_file, sorted_rows
from tests.support.town import EARLY, TABLES, address, block, build_town, feature
from zonewise.plans.childcare.cohorts import AWARD_STATES
from zonewise.plans.childcare.mart import childcare_mart
from zonewise.plans.incidents.maintenance import incident_mart_merge
from zonewise.plans.incidents.mart import MART_COLUMNS, incident_mart
from zonewise.plans.nightly import nightly_mart_update
from zonewise.session import run_concurrently
from zonewise.sources.tables import StoredTable
from zonewise.streaming.incidents import stream_incident_mart
from zonewise.streaming.vouchers import stream_latest_award

# Across New Year, on within the year, and back again.
RUN_DATES = [date(2025, 12, 31), date(2026, 3, 4), date(2026, 10, 1), date(2026, 3, 4)]


def assert_marts_are_fresh(spark, town, output, run_date):
    def compare(job):
        fresh = job(spark, town.path, run_date=run_date).toArrow()
        assert_same_rows(StoredTable(spark, output, job.__name__).read(), fresh)

    run_concurrently(
        spark, partial(compare, incident_mart), partial(compare, childcare_mart)
    )


def test_the_merge_and_both_streams_follow_the_date_without_new_files(
    spark, town, tmp_path
):
    output = str(tmp_path)
    fresh_mart = cache(
        lambda day: incident_mart(spark, town.path, run_date=day).toArrow()
    )
    fresh_awards = f"""
        SELECT DISTINCT ON (criancaid) criancaid, intencaovagaid, data, situacao FROM valecrechehistorico
        WHERE criancaid IS NOT NULL AND situacao IN {AWARD_STATES} AND year(data) = year($day) AND data::DATE <= $day
        ORDER BY criancaid, data DESC, intencaovagaid DESC NULLS LAST, situacao DESC"""
    sizes = []
    for day in RUN_DATES:
        fresh, merged, streamed, awards = run_concurrently(
            spark,
            partial(fresh_mart, day),
            partial(
                incident_mart_merge, spark, town.path, output, run_date=day, cutoffs=[]
            ),
            partial(stream_incident_mart, spark, town.path, output, run_date=day),
            partial(stream_latest_award, spark, town.path, output, run_date=day),
        )
        assert_same_rows(merged.select(*MART_COLUMNS), fresh)
        assert_same_rows(streamed, fresh)
        assert (
            sorted_rows(awards)
            == town.connect().execute(fresh_awards, {"day": day}).fetchall()
        )
        sizes.append(len(fresh))
    assert 0 < sizes[0] < sizes[1] < sizes[2]


def test_a_stopped_history_resumes_and_repeating_it_writes_nothing(
    spark, town, tmp_path
):
    # One mart stops with a delivery taken in but not applied, and the other with a run applied but not logged.
    with fail_on_write("childcare_mart", 3), fail_on_write(
        "incident_mart_changes", 1
    ), pytest.raises(Stopped):
        nightly_mart_update(spark, town.path, str(tmp_path))
    assert_same_rows(
        nightly_mart_update(spark, town.path, str(tmp_path)),
        town.expected("nightly_mart_update"),
    )
    for name in ("incident_mart", "childcare_mart"):
        assert_same_rows(
            StoredTable(spark, str(tmp_path), name).read(), town.expected(name)
        )
        assert StoredTable(spark, str(tmp_path), f"{name}_ledger").last_batch() == 2

    files = set(tmp_path.rglob("*"))
    assert_same_rows(
        nightly_mart_update(spark, town.path, str(tmp_path)),
        town.expected("nightly_mart_update"),
    )
    assert set(tmp_path.rglob("*")) == files


def test_nights_with_no_delivery_late_lookup_rows_and_changed_dimensions(
    spark, tmp_path
):
    town = build_town(tmp_path / "in")
    output = str(tmp_path / "out")

    def night(day):
        return sorted_rows(
            nightly_mart_update(spark, town.path, output, [day], ids_per_range=10).drop(
                "run_date"
            )
        )

    night(date(2026, 9, 30))
    assert night(date(2026, 10, 1)) == [
        ("contemplado", 2, date(2026, 6, 30), "Berçário", "Água fria", -1),
        ("contemplado", 2, date(2026, 10, 1), "Berçário", "Água fria", 1),
        ("fila_ativa", 22, date(2026, 1, 10), "Berçário", "Água fria", 1),
        ("incidents", 43, date(2026, 10, 1), "Maria da Penha", "Água fria", 1),
    ]
    assert StoredTable(spark, output, "incident_mart").last_written() == ["2026-10-01"]
    assert StoredTable(spark, output, "childcare_mart").last_written() == ["0", "2"]

    append_source_file(town.folder, "endereco", [address(999, "Ilha", 3.5, 3.5)])
    append_source_file(town.folder, "crianca", [(77, 1, 1, "2025-01-01")])
    append_source_file(town.folder, "intencaovaga", [(90, 5, "2026-02-02", 1, False)])
    append_source_file(town.folder, "intencaovagaunidade", [(900, 19, 3, 1, 30)])
    append_source_file(
        town.folder,
        "atendimentonatureza",
        [(48, 1, EARLY), *TABLES["atendimentonatureza"]],
    )
    assert {row[1] for row in night(date(2026, 10, 2))} == {5, 25, 47, 48, 77}
    assert_marts_are_fresh(spark, town, output, date(2026, 10, 2))
    assert (
        StoredTable(spark, output, "incident_mart_ledger")
        .read()
        .filter("batch = 2")
        .count()
        == 1
    )

    append_source_file(
        town.folder,
        "dim_geometria",
        [feature("bairros", 13, "NOVO", block(0, 0, 1, 0.75))],
    )
    append_source_file(town.folder, "natureza", [(99, "Roubo", True)])
    changes = night(date(2026, 10, 3))
    assert {row[4:] for row in changes if row[1] != 48} == {("Novo", 1)}
    assert {(row[3], row[5]) for row in changes if row[1] == 48} == {
        ("Defesa Civil", -1),
        ("Crime", 1),
    }
    assert_marts_are_fresh(spark, town, output, date(2026, 10, 3))
