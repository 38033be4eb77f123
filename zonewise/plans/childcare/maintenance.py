"""Incremental refresh of the stored childcare mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonewise.functions.calendar import UNBOUNDED_PERIOD, Period
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.partitioning import id_range
from zonewise.plans.addresses.grading import AddressLookup
from zonewise.plans.childcare.cohorts import (
    APPLICATIONS,
    APPROVAL_STATES,
    AWARD_STATES,
    MIN_AGE_DATE_EXPR,
    VOUCHER_LOG,
    get_queue_entries,
    get_voucher_changes,
)
from zonewise.plans.childcare.mart import (
    CHILD_PARTITION_COLUMN,
    union_cohort_entries,
    enrich_and_locate,
    to_storage_schema,
)
from zonewise.plans.current import IncrementalTable, FactLog, ChangeSet
from zonewise.session import run_concurrently
from zonewise.sources.catalog import Sources
from zonewise.sources.tables import StoredTable
from zonewise.workspace import materialize

CHOICES_TABLE = "intencaovagaunidade"


class IncrementalChildcareMart(IncrementalTable):
    """Childcare mart that is updated incrementally as new batches arrive and the run date changes.

    All rows for a child are recomputed when one of their voucher changes or applications arrives or takes effect,
    when they reach the queue's minimum age, or when their child record, address, applications or choices are
    inserted, updated or deleted.
    """

    KEY, MOMENT = "criancaid", "data"
    FACT_TABLES = (VOUCHER_LOG,)
    LOOKUP_TABLES = {
        APPLICATIONS: KEY,
        CHOICES_TABLE: "intencaovagaid",
        "crianca": "id",
        "endereco": "id",
        "configuracaocorteetario": None,
        "vagaporunidade": None,
        "dim_geometria": None,
    }

    def __init__(
        self,
        table: StoredTable,
        fact_log: FactLog,
        sources: Sources,
        addresses: AddressLookup,
    ):
        super().__init__(table, fact_log, sources)
        self._addresses = addresses

    @staticmethod
    def facts(batch_sources: Sources) -> DataFrame:
        """Return all voucher awards and approvals, regardless of date."""
        return get_voucher_changes(
            batch_sources, AWARD_STATES + APPROVAL_STATES, *UNBOUNDED_PERIOD
        ).drop("data_referencia")

    def _build(self, period: Period) -> DataFrame:
        """Build the full mart, using only the children and addresses referenced by the period's entries."""
        full_sources = self.sources.replacing(
            valecrechehistorico=self.ledger.table.read()
        )
        run_date = period[1]
        entries_df = materialize(union_cohort_entries(full_sources, run_date))
        child_ids_df = entries_df.selectExpr(f"{self.KEY} AS id").distinct()
        all_children_df = full_sources.read(
            "crianca", "id", "enderecoid", "datanascimento"
        )
        children_df = materialize(
            all_children_df.dropDuplicates(["id"]).join(child_ids_df, "id")
        )
        filtered_sources = full_sources.narrowed(
            crianca=children_df, endereco=self._addresses.typed(children_df)
        )
        return to_storage_schema(
            enrich_and_locate(entries_df, filtered_sources, run_date),
            self.ledger.ids_per_range,
        )

    def _due_on(self, period: Period) -> list[DataFrame]:
        birth_dates_df = self.sources.read("crianca", "id", "datanascimento")
        children_df = birth_dates_df.selectExpr(
            "id AS criancaid", "to_date(datanascimento) AS born"
        )
        reached_min_age_df = children_df.filter(
            f"{MIN_AGE_DATE_EXPR} BETWEEN DATE '{period[0]}' AND DATE '{period[1]}'"
        )
        return [
            *super()._due_on(period),
            get_queue_entries(self.sources, *period),
            reached_min_age_df,
        ]

    def _concerned_by(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        # Use the source table: children whose address was missing have no stored row, so the address index omits them.
        if table_name == "endereco":
            child_addresses_df = self.sources.read("crianca", "id", "enderecoid").toDF(
                self.KEY, "id"
            )
            return skew_safe_join(child_addresses_df, keys_df, "id", "left_semi")
        if table_name == CHOICES_TABLE:
            return skew_safe_join(
                self.table.read().select(self.KEY, "intencaovagaid"),
                keys_df,
                "intencaovagaid",
                "left_semi",
            )
        return super()._concerned_by(table_name, keys_df)

    def _changes(self, change_set: ChangeSet) -> DataFrame:
        return change_set.keys.select(self.KEY).withColumn(
            CHILD_PARTITION_COLUMN, id_range(self.KEY, self.ledger.ids_per_range)
        )

    def _rows(self, changes_df: DataFrame, change_set: ChangeSet) -> DataFrame:
        """Recompute mart rows for the changed children, filtering the sources to them before any shuffle."""
        full_sources = self.sources.replacing(valecrechehistorico=change_set.nearby)
        run_date = change_set.period[1]

        def read_by_keys(
            table_name: str, join_key: str, keys_df: DataFrame
        ) -> DataFrame:
            return skew_safe_join(
                full_sources.read(table_name),
                keys_df.toDF(join_key),
                join_key,
                "left_semi",
            )

        child_ids_df = changes_df.select(self.KEY)
        filtered_sources = full_sources.narrowed(
            intencaovaga=read_by_keys(APPLICATIONS, self.KEY, child_ids_df),
            valecrechehistorico=skew_safe_join(
                change_set.nearby, child_ids_df, self.KEY, "left_semi"
            ),
        )
        entries_df, children_df = run_concurrently(
            full_sources.spark,
            lambda: materialize(union_cohort_entries(filtered_sources, run_date)),
            lambda: materialize(read_by_keys("crianca", "id", child_ids_df)),
        )
        filtered_sources = full_sources.narrowed(
            crianca=children_df,
            endereco=self._addresses.typed(children_df),
            intencaovagaunidade=read_by_keys(
                CHOICES_TABLE,
                "intencaovagaid",
                entries_df.select("intencaovagaid").distinct(),
            ),
        )
        return to_storage_schema(
            enrich_and_locate(entries_df, filtered_sources, run_date),
            self.ledger.ids_per_range,
        )
