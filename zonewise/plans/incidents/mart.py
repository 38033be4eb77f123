"""The incident mart: the year's incidents, classified, labelled and assigned to neighbourhoods by coordinate."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, bool_or, col, desc, expr, to_date, trunc, when

from zonewise.functions.calendar import (
    RUN_DATE,
    iso_weekday,
    in_date_range,
    weekday_name,
    year_reporting_period,
)
from zonewise.functions.labels import decode, first_flag_label, get_flag, pack_flags
from zonewise.functions.text import contains_any, trim
from zonewise.functions.verdicts import NO_COORDINATE
from zonewise.operators.joins import HotKeys, skew_safe_join
from zonewise.plans.address_index import ADDRESS_SELECT_EXPR
from zonewise.plans.addresses.grading import AddressGrader, addresses, lookup_addresses
from zonewise.plans.addresses.names import alias_table
from zonewise.session import run_concurrently
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.tables import StoredTable
from zonewise.workspace import resolve_output_dir

# Nature IDs that the municipal guard's source system reserves for specific incident types.
CIVIL_DEFENCE_ID = 1
DRUGS_ID = 12


class IncidentType(NamedTuple):
    """An incident type: its flag column, its label, and the predicate that matches its natures."""

    column: str
    label: str
    rule: Callable[[], Column]


# Types are in priority order: an incident is assigned the first one that matches any of its natures.
CRIME = IncidentType(
    "flg_crime", "Crime", lambda: col("flagrante") & (col("id") != DRUGS_ID)
)
INCIDENT_TYPES = (
    CRIME,
    IncidentType(
        "flg_maria_penha",
        "Maria da Penha",
        lambda: contains_any("nomenatureza", "maria da penha"),
    ),
    IncidentType(
        "flg_defesa_civil", "Defesa Civil", lambda: col("id") == CIVIL_DEFENCE_ID
    ),
    IncidentType(
        "flg_transito",
        "Trânsito",
        lambda: contains_any("nomenatureza", "transito", "trânsito"),
    ),
    IncidentType("flg_drogas", "Drogas", lambda: col("id") == DRUGS_ID),
)
OTHER_TYPE = "Outros"

# Status codes and reporting channels, mapped to their dashboard labels.
STATUSES = {1: "Aberto", 2: "Em Atendimento", 3: "Encerrado", 4: "Atendido"}
OPEN_STATUSES = (1, 2)
HOTLINE_NUMBER = "156"
HOTLINE, UNRECORDED, GUARD_SYSTEM = range(3)
CHANNELS = {
    HOTLINE: "Central 156",
    UNRECORDED: "Sem Nº Ocorrência",
    GUARD_SYSTEM: "Sigesguarda",
}

MART_TABLE = "incident_mart"
MART_SCHEMA = {
    "atendimento_id": "bigint",
    "data_ocorrencia": "date",
    "mes_ano": "date",
    "tipo_ocorrencia": "string",
    "bairro": "string",
    "cep": "string",
    "latitude": "double",
    "longitude": "double",
    "status": "string",
    "origem_registro": "string",
    "dia_semana": "string",
}
MART_COLUMNS = tuple(MART_SCHEMA)
BY_MONTH, BY_DAY = "mes_ano", "data_ocorrencia"


def read_incidents(
    sources: Sources, start_date: date, end_date: date, *extra_cols: str
) -> DataFrame:
    """Read the incidents created in the date range as fixed-width codes, without deduplicating."""
    columns = (
        "id",
        "datacriacaoatendimento",
        "statusatendimento",
        "origem",
        "enderecoid",
    )
    channel = (
        when(col("origem") == HOTLINE_NUMBER, HOTLINE)
        .when(trim("origem") != "", GUARD_SYSTEM)
        .otherwise(UNRECORDED)
    )
    return (
        sources.read("atendimento", *columns, *extra_cols)
        .filter(in_date_range("datacriacaoatendimento", start_date, end_date))
        .withColumn("origem", channel)
        .toDF(
            "atendimento_id",
            "created",
            "status_code",
            "channel",
            "enderecoid",
            *extra_cols,
        )
    )


def build_nature_flags(sources: Sources) -> DataFrame:
    """Return each ``naturezaid`` with its matching incident types packed into the ``flags`` bitmask."""
    return (
        sources.read("natureza")
        .select("id", pack_flags(t.rule() for t in INCIDENT_TYPES))
        .toDF("naturezaid", "flags")
    )


def read_nature_links(sources: Sources, *extra_cols: str) -> DataFrame:
    """Read the links from incidents to known natures, with the flags from :func:`build_nature_flags`."""
    links = sources.read(
        "atendimentonatureza", "atendimentoid", "naturezaid", *extra_cols
    )
    matched_links = links.filter("atendimentoid IS NOT NULL").join(
        build_nature_flags(sources), "naturezaid"
    )
    return matched_links.selectExpr(
        "atendimentoid AS atendimento_id", "flags", *extra_cols
    )


def union_incidents_and_natures(
    sources: Sources, start_date: date, end_date: date, *extra_cols: str
) -> DataFrame:
    """Union incident rows and nature links as input for :func:`aggregate_incidents`."""
    return read_incidents(sources, start_date, end_date, *extra_cols).unionByName(
        read_nature_links(sources, *extra_cols), allowMissingColumns=True
    )


def aggregate_incidents(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per incident that has both an incident row and a nature in :func:`union_incidents_and_natures`.

    A single aggregation deduplicates the incidents, merges their natures and joins the two, so the plan
    has one shuffle and no sort.
    """
    incident_cols = (
        expr(f"max({name}) AS {name}")
        for name in ("created", "status_code", "channel", "enderecoid")
    )
    merged = df.groupBy("atendimento_id").agg(
        *incident_cols, expr("bit_or(flags) AS flags"), *aggregates
    )
    return merged.filter("created IS NOT NULL AND flags IS NOT NULL").withColumn(
        "tipo_ocorrencia", incident_type_column()
    )


def incident_type_column() -> Column:
    """Return the label of the highest-priority incident type set in ``flags``."""
    return first_flag_label("flags", (t.label for t in INCIDENT_TYPES), OTHER_TYPE)


def label(incidents: DataFrame) -> DataFrame:
    """Add the calendar, status and channel labels."""
    day = to_date("created")
    return incidents.withColumns(
        {
            "data_ocorrencia": day,
            "mes_ano": trunc(day, "month"),
            "ordem_dia_semana": iso_weekday(day),
            "dia_semana": weekday_name(day),
            "status": decode("status_code", STATUSES),
            "origem_registro": decode("channel", CHANNELS),
        }
    )


def year_incidents(sources: Sources, year: int | None, run_date: date) -> DataFrame:
    """Return the year's classified incidents up to the run date, deduplicated and labelled, without address details."""
    return label(
        aggregate_incidents(
            union_incidents_and_natures(sources, *year_reporting_period(year, run_date))
        )
    )


def join_addresses(
    incidents: DataFrame, addresses_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join incidents to addresses on ``enderecoid``, handling skewed keys."""
    return skew_safe_join(
        incidents,
        addresses_df.withColumnRenamed("id", "enderecoid"),
        "enderecoid",
        hot=hot_keys,
    )


def build_mart_rows(
    sources: Sources, start_date: date, end_date: date, grader: AddressGrader
) -> DataFrame:
    """Build the mart rows for the date range. An incident in overlapping zones produces one row per zone.

    Only referenced addresses are located. This happens before the join, so each address is located only once.
    """
    addresses_df, incidents, hot_keys = run_concurrently(
        sources.spark,
        lambda: grader.correct_per_zone(
            lookup_addresses(read_incidents(sources, start_date, end_date), sources)
        ),
        lambda: aggregate_incidents(
            union_incidents_and_natures(sources, start_date, end_date)
        ),
        lambda: sources.hot_keys("atendimento", "enderecoid"),
    )
    return enrich_incidents(incidents, addresses_df, hot_keys)


def enrich_incidents(
    incidents: DataFrame, addresses_df: DataFrame, hot_keys: HotKeys, *extra_cols: str
) -> DataFrame:
    """Join :func:`aggregate_incidents` output to corrected addresses, add labels and select the stored mart columns."""
    return label(join_addresses(incidents, addresses_df, hot_keys)).selectExpr(
        *MART_COLUMNS, *extra_cols, ADDRESS_SELECT_EXPR
    )


def get_mart_table(
    spark: SparkSession, output: str, name: str = MART_TABLE
) -> StoredTable:
    """Return a stored mart table, partitioned by month unless it has already been repartitioned by day."""
    table = StoredTable(spark, output, name)
    table.partition_by = table.partition_by or BY_MONTH
    return table


def get_mart_grader(table: StoredTable, sources: Sources) -> AddressGrader:
    """Return a grader that uses the same name aliases as the stored mart's initial build."""
    return _grader(sources, table.notes().get("aliases"))


def _grader(sources: Sources, aliases: str | None) -> AddressGrader:
    return AddressGrader(
        sources, alias_table(sources.spark, aliases).read() if aliases else None
    )


def classify_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five type flags and the resulting type for every incident that has a known nature."""
    sources = Sources.of(spark, source)
    incident_ids = sources.read("atendimento", "id").selectExpr(
        "id AS atendimento_id", "true AS known"
    )
    return (
        read_nature_links(sources)
        .unionByName(incident_ids, allowMissingColumns=True)
        .groupBy("atendimento_id")
        .agg(bit_or("flags").alias("flags"), bool_or("known").alias("known"))
        .filter("known AND flags IS NOT NULL")
        .select(
            "atendimento_id",
            *(
                get_flag("flags", bit).alias(t.column)
                for bit, t in enumerate(INCIDENT_TYPES)
            ),
            incident_type_column().alias("tipo_ocorrencia"),
        )
    )


def label_incidents(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Deduplicate and label the year's incidents up to the run date, including those without natures."""
    deduped = read_incidents(
        Sources.of(spark, source), *year_reporting_period(year, run_date)
    ).dropDuplicates(["atendimento_id"])
    return label(deduped).select(
        "atendimento_id",
        "data_ocorrencia",
        "mes_ano",
        "ordem_dia_semana",
        "dia_semana",
        "status",
        "origem_registro",
    )


def incident_mart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int | None = None,
    run_date: date = RUN_DATE,
    aliases: str | None = None,
) -> DataFrame:
    """Rebuild the stored incident mart for the map dashboard, and return it sorted by date descending.

    ``aliases`` is an optional directory containing the ``name_aliases`` table, used to standardise entered names.
    """
    sources = Sources.of(spark, source)
    table = get_mart_table(spark, resolve_output_dir(spark, output))
    mart_df = build_mart_rows(
        sources, *year_reporting_period(year, run_date), _grader(sources, aliases)
    )
    table.replace(mart_df, notes={"aliases": aliases})
    return table.read().orderBy(desc("data_ocorrencia"), "atendimento_id")


def incident_location_audit(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Validate each mart row's entered neighbourhood against its coordinate, and report the corrected value."""
    sources = Sources.of(spark, source)
    incidents = year_incidents(sources, year, run_date).select(
        "atendimento_id", "data_ocorrencia", "enderecoid"
    )
    graded = AddressGrader(sources).grade_per_zone(addresses(sources))
    return join_addresses(
        incidents, graded, sources.hot_keys("atendimento", "enderecoid")
    ).selectExpr(
        "atendimento_id",
        "objectid",
        "data_ocorrencia",
        "bairro_original",
        "bairro_coordenada",
        f"coalesce(verdict, '{NO_COORDINATE}') AS validacao_coordenada",
        "bairro",
    )
