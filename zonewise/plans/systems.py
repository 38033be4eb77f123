"""Adapters for building the marts directly from the source systems' normalised tables.

Each system has its own addresses, so each gets its own :class:`Sources`. ``read`` returns one of
the system's tables by its unqualified name, for example ``lambda name: spark.table(f"guard.public_{name}")``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from zonewise.plans.childcare.cohorts import APPROVAL_STATES
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.normalized import (
    join_child_guardian,
    join_incident_channel,
    union_voucher_history,
)

TableReader = Callable[[str], DataFrame]


def guard_system(sources: Sources, read: TableReader) -> Sources:
    """Return ``sources`` with the incident tables read from the municipal guard's system."""
    passthrough_tables = {
        name: read(name) for name in ("atendimentonatureza", "natureza", "endereco")
    }
    return sources.replacing(
        atendimento=join_incident_channel(read("atendimento"), read("origem")),
        **passthrough_tables,
    )


def education_system(sources: Sources, read: TableReader) -> Sources:
    """Return ``sources`` with the childcare tables read from the education system.

    That system stores awards in the voucher history table and approvals in the current vouchers table.
    """
    passthrough_names = (
        "endereco",
        "intencaovaga",
        "intencaovagaunidade",
        "vagaporunidade",
        "configuracaocorteetario",
    )
    return sources.replacing(
        crianca=join_child_guardian(
            read("crianca"), read("responsavel"), read("pessoa")
        ),
        valecrechehistorico=union_voucher_history(
            read("valecrechehistorico"), read("valecreche"), APPROVAL_STATES
        ),
        **{name: read(name) for name in passthrough_names},
    )


class SourceSystem(NamedTuple):
    """A source system, defined by its ``tag`` in a shared address table and a function that denormalises its tables."""

    tag: str
    flatten: Callable[[Sources, TableReader], Sources]

    def open(self, spark: SparkSession, source: Source, normalised: bool) -> Sources:
        """Open the system's tables from a dedicated source, flattening them if they are ``normalised``."""
        sources = Sources.of(spark, source)
        return self.flatten(sources, sources.stored) if normalised else sources

    def within(self, shared_sources: Sources) -> Sources:
        """Return the shared sources with the address table filtered to this system's rows."""
        return shared_sources.replacing(
            endereco=shared_sources.read("endereco").filter(f"sistema = '{self.tag}'")
        )


GUARD = SourceSystem("guarda", guard_system)
EDUCATION = SourceSystem("educacao", education_system)
