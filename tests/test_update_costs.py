"""Incremental updates shuffle and stage only the rows they need."""

from contextlib import contextmanager
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.tables import SampleDataset, configured, sorted_rows
from tests.support.town import EARLY, address
from zonewise.functions.calendar import year_to_date
from zonewise.plans.addresses.grading import AddressLookup
from zonewise.plans.current import FactLog
from zonewise.plans.nightly import ChangeLog, nightly_mart_update
from zonewise.sources.catalog import Sources
from zonewise.sources.tables import StoredTable
from zonewise.streaming.vouchers import LatestAwardsTable
from zonewise.workspace import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def writes():
    """Capture the path and physical plan of every Parquet write."""
    original_write = DataFrameWriter.parquet
    captured_writes = []

    def capture_write(writer, path, *args):
        captured_writes.append((path, get_executed_plan(writer._df)))
        original_write(writer, path, *args)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield captured_writes


def test_fact_log_compares_only_records_with_existing_keys(spark, tmp_path):
    fact_log = FactLog(spark, str(tmp_path), "ledger", "id", ids_per_range=5000)
    existing_facts = [
        (key, fact) for key in (-65, -1, 0, 63, 64, 4999, 5000) for fact in (None, 1)
    ]
    new_facts = [
        (-64, 1),
        (-1, 2),
        (1, None),
        (63, 2),
        (5000, 2),
        *((key, 1) for key in range(5001, 15_000)),
    ]
    for batch in (
        existing_facts,
        existing_facts + new_facts,
        new_facts + existing_facts,
    ):
        facts_df = materialize(spark.createDataFrame(batch, "id long, fact int"))
        with writes() as captured_writes:
            fact_log.record_unknown(facts_df)
        assert (
            sum(
                spark.read.parquet(path).count()
                for path, _ in captured_writes
                if "/stage-" in path
            )
            < len(new_facts) / 10
        )
        assert not any("REBALANCE" in plan for _, plan in captured_writes)
    stored_rows = fact_log.table.read().select("id", "fact", "batch").collect()
    assert (
        len(stored_rows) == len(existing_facts + new_facts)
        and fact_log.table.last_batch() == 2
    )
    assert set(stored_rows) == {(*fact, 1) for fact in existing_facts} | {
        (*fact, 2) for fact in new_facts
    }


def test_fact_log_writes_one_file_per_range_for_unclustered_ids(spark, tmp_path):
    fact_log = FactLog(spark, str(tmp_path), "ledger", "id", ids_per_range=1000)
    fact_log.record_unknown(
        spark.range(0, 400, numPartitions=40).selectExpr("id % 2 * 1000 + id AS id")
    )
    assert (fact_log.table.read().count(), len(fact_log.table.read().inputFiles())) == (
        400,
        2,
    )


def test_bucketed_addresses_are_not_shuffled_when_shuffle_partitions_exceed_buckets(
    spark, tmp_path
):
    dataset = SampleDataset.of(
        tmp_path, endereco=[address(n, str(n), 1, 1) for n in range(3000)]
    )
    shuffle_partitions = str(3 * spark.sparkContext.defaultParallelism)
    with configured(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": shuffle_partitions}
    ):
        matched_df = AddressLookup(Sources(spark, dataset.path)).typed(
            materialize(spark.range(0, 4000, 2).toDF("enderecoid"))
        )
        plan_above_scan, bucketed_scan, _ = get_executed_plan(matched_df).partition(
            "Bucketed: true"
        )
        assert bucketed_scan and "Exchange" not in plan_above_scan
        assert sorted(row.id for row in matched_df.collect()) == list(range(0, 3000, 2))


def test_marts_use_bucketed_addresses_and_log_changes_in_one_shuffle(
    spark, town, tmp_path
):
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), writes() as captured_writes:
        changes_df = nightly_mart_update(
            spark, town.path, str(tmp_path), [date(2026, 9, 30)]
        )
    plans = {
        path.split("/")[-2]: plan
        for path, plan in captured_writes
        if path.endswith("/_loads")
    }
    for mart in ("incident_mart", "childcare_mart"):
        assert "endereco.parquet" not in plans[mart]
        assert plans[f"{mart}_changes"].count("Exchange") == 1
        assert "Exchange" not in plans[f"{mart}_lookup_hashes"]
    assert "Exchange" not in get_executed_plan(changes_df)


@pytest.fixture
def awards(spark, tmp_path):
    """Return a latest-awards table of three children, one per ID range, and a function to advance it to a date."""
    award_dates = {1: "2026-01-05", 11: "2026-02-05", 21: "2026-11-05"}
    changes = [
        (child_id, child_id, day, "Contemplado", EARLY)
        for child_id, day in award_dates.items()
    ]
    sources = Sources(
        spark, SampleDataset.of(tmp_path / "in", valecrechehistorico=changes).path
    )
    output = str(tmp_path)
    table = StoredTable(spark, output, "awards", partition_by="id_range")
    latest_awards = LatestAwardsTable(
        table, FactLog(spark, output, "ledger", "criancaid", ids_per_range=10), sources
    )
    latest_awards.ledger.record_unknown(latest_awards.facts(sources))
    return latest_awards, lambda day: latest_awards.advance(year_to_date(day))


def test_table_is_fully_rebuilt_only_when_far_behind(awards):
    latest_awards, advance = awards
    advance(date(2026, 1, 5))
    advance(date(2026, 2, 5))
    assert latest_awards.table.last_written() == ["1"]
    advance(date(2026, 12, 1))
    assert latest_awards.table.last_written() == ["0", "1", "2"]
    assert sorted_rows(latest_awards.table.read().select("criancaid")) == [
        (1,),
        (11,),
        (21,),
    ]


def test_change_log_reports_net_changes_for_two_runs_on_same_date(
    spark, tmp_path, awards
):
    latest_awards, advance = awards
    change_log = ChangeLog(
        latest_awards, ("situacao", "criancaid", "to_date(data)", "'any'", "'any'")
    )
    run_dates = [date(2026, 1, 31), date(2026, 2, 28)]
    for run_date in run_dates:
        advance(run_date)
        change_log.catch_up()
    late_dataset = SampleDataset.of(
        tmp_path / "later",
        valecrechehistorico=[(12, 11, "2026-02-20", "Contemplado", EARLY)],
    )
    latest_awards.ledger.record_unknown(
        latest_awards.facts(Sources(spark, late_dataset.path))
    )
    advance(run_dates[1])
    change_log.catch_up()
    assert sorted_rows(
        change_log.read(run_dates).select(
            "run_date", "record_id", "record_day", "delta"
        )
    ) == [
        (run_dates[0], 1, date(2026, 1, 5), 1),
        (run_dates[1], 11, date(2026, 2, 20), 1),
    ]
