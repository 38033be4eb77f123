"""Build the three childcare demand cohorts: queued, voucher awarded and voucher approved."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, to_date

from zonewise.functions.calendar import RUN_DATE, in_date_range, year_to_date
from zonewise.functions.labels import decode
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.range_join import range_join
from zonewise.operators.ranking import first_per_key
from zonewise.plans.addresses.grading import clean_address_fields, read_raw_addresses
from zonewise.sources.catalog import Source, Sources

# Cohort labels stored in the situacao column.
QUEUED = "fila_ativa"
AWARDED = "contemplado"
APPROVED = "deferido"

# Voucher states that qualify a child for a cohort. Cancelled vouchers still count as demand.
AWARD_STATES = (
    "Contemplado",
    "ContemplacaoCanceladaViaAdm",
    "ContemplacaoCanceladaViaPortal",
)
APPROVAL_STATES = (
    "Deferido",
    "DeferimentoCanceladoViaAdm",
    "DeferimentoCanceladoViaPortal",
)

# Display name and member class codes for each class group code.
GROUP_NAMES = {7: "Berçário", 8: "Maternal"}
GROUP_CLASSES = {7: (1, 2, 7), 8: (3, 4, 8)}

APPLICATIONS = "intencaovaga"
VOUCHER_LOG = "valecrechehistorico"

ACTIVE_STATUS = 1
MIN_AGE_MONTHS = 4

# add_months clamps to month end, so adding to the birth date is not equivalent to subtracting from the run date.
MIN_AGE_DATE_EXPR = f"add_months(born, {MIN_AGE_MONTHS})"
LATEST_FIRST = "data DESC, intencaovagaid DESC NULLS LAST"

COHORT_SCHEMA = {
    "intencaovagaid": "bigint",
    "criancaid": "bigint",
    "data_referencia": "date",
    "cep": "string",
    "latitude": "double",
    "longitude": "double",
    "bairro": "string",
    "nucleoid": "bigint",
    "nucleo": "string",
    "grupo_turma": "int",
    "turma": "string",
    "situacao": "string",
}
COHORT_COLUMNS = tuple(COHORT_SCHEMA)


def class_group() -> Column:
    """Map the class code ``turma`` to its ``grupo_turma``, or null if the class belongs to no group."""
    group_by_class = {
        class_code: group_code
        for group_code, class_codes in GROUP_CLASSES.items()
        for class_code in class_codes
    }
    return decode("turma", group_by_class).alias("grupo_turma")


def children(sources: Sources) -> DataFrame:
    """Return deduplicated children with ``criancaid``, the guardian's ``enderecoid`` and the birth date ``born``."""
    children_df = sources.read(
        "crianca", "id", "enderecoid", "datanascimento"
    ).dropDuplicates(["id"])
    return children_df.selectExpr(
        "id AS criancaid", "enderecoid", "to_date(datanascimento) AS born"
    )


def with_class_groups(df: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per input row and class group with an age band that contains ``born``."""
    age_bands_df = sources.read("configuracaocorteetario").select(
        class_group(),
        expr("unix_date(to_date(datainicial)) AS first"),
        expr("unix_date(to_date(datafinal)) AS last"),
    )
    matched_df = range_join(
        df, "unix_date(born)", age_bands_df.filter("grupo_turma IS NOT NULL")
    )
    return matched_df.withColumn("turma", decode("grupo_turma", GROUP_NAMES))


def with_raw_address(df: DataFrame, sources: Sources, source_table: str) -> DataFrame:
    """Inner join raw addresses on ``enderecoid``, using the hot keys of ``source_table`` to handle skew."""
    addresses_df = read_raw_addresses(sources).withColumnRenamed("id", "enderecoid")
    return skew_safe_join(
        df,
        addresses_df,
        "enderecoid",
        "inner",
        sources.hot_keys(source_table, "enderecoid"),
    )


def get_first_choices(sources: Sources, *extra_columns: str) -> DataFrame:
    """Return the ``nucleoid`` of each application's first-choice unit. Unranked choices sort last."""
    choices_df = sources.read(
        "intencaovagaunidade",
        "id",
        "intencaovagaid",
        "nucleoid",
        "ordempreferencia",
        *extra_columns,
    )
    return first_per_key(
        choices_df, ["intencaovagaid"], "ordempreferencia NULLS LAST, id"
    ).drop("id", "ordempreferencia")


def with_region_name(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the region name ``nucleo``, taking the lexicographic maximum if a ``nucleoid`` has several spellings."""
    region_names_df = sources.read("vagaporunidade", "nucleoid", "nucleo")
    return skew_safe_join(
        df,
        region_names_df.groupBy("nucleoid").agg(F.max("nucleo").alias("nucleo")),
        "nucleoid",
    )


def get_queue_entries(sources: Sources, start_date: date, end_date: date) -> DataFrame:
    """Return active applications registered in the date range that have no approved voucher."""
    return (
        sources.read(APPLICATIONS)
        .filter(
            expr(f"status = {ACTIVE_STATUS} AND NOT valecrechedeferido")
            & in_date_range("datacadastro", start_date, end_date)
        )
        .selectExpr("id AS intencaovagaid", "criancaid", "datacadastro AS data")
        .distinct()
        .selectExpr("*", "to_date(data) AS data_referencia", f"'{QUEUED}' AS situacao")
    )


def get_voucher_changes(
    sources: Sources, states: tuple[str, ...], start_date: date, end_date: date
) -> DataFrame:
    """Return voucher transitions into any of ``states`` in the date range, excluding rows with a null child ID."""
    history_df = sources.read(
        VOUCHER_LOG, "intencaovagaid", "criancaid", "data", "situacao"
    )
    condition = (
        col("situacao").isin(*states)
        & isnotnull("criancaid")
        & in_date_range("data", start_date, end_date)
    )
    return history_df.filter(condition).withColumn("data_referencia", to_date("data"))


def get_award_entries(
    sources: Sources, start_date: date, end_date: date, *extra_keys: str
) -> DataFrame:
    """Return the latest award in the date range for each combination of child and ``extra_keys``."""
    latest_df = first_per_key(
        get_voucher_changes(sources, AWARD_STATES, start_date, end_date),
        ["criancaid", *extra_keys],
        LATEST_FIRST,
    )
    return latest_df.drop("data").withColumn("situacao", lit(AWARDED))


def get_approval_entries(
    sources: Sources, start_date: date, end_date: date
) -> DataFrame:
    """Return approvals in the date range, deduplicated by application, child and day."""
    changes_df = get_voucher_changes(sources, APPROVAL_STATES, start_date, end_date)
    return (
        changes_df.drop("data", "situacao")
        .distinct()
        .withColumn("situacao", lit(APPROVED))
    )


def get_eligible_entries(
    entries_df: DataFrame,
    sources: Sources,
    run_date: date,
    *source_tables: str,
    members: DataFrame,
) -> DataFrame:
    """Return one row per cohort entry and matching class group, with the child's cleaned home address.

    The minimum age applies only to the queue. ``source_tables`` are the entries' source tables, used to detect hot
    keys. Addresses are joined to children before entries so that skew on a child does not spread to the address key.
    ``members`` prefilters those children; it should be cheap to compute and must include every child in the entries.
    """
    member_children_df = children(sources).join(
        members.select("criancaid").distinct(), "criancaid", "left_semi"
    )
    child_addresses_df = with_raw_address(
        with_class_groups(member_children_df, sources), sources, "crianca"
    )
    hot_keys = {
        key: num_splits
        for table in source_tables
        for key, num_splits in sources.hot_keys(table, "criancaid").items()
    }
    joined_df = skew_safe_join(
        entries_df, child_addresses_df, "criancaid", "inner", hot_keys
    )
    return clean_address_fields(
        joined_df.filter(
            f"situacao != '{QUEUED}' OR {MIN_AGE_DATE_EXPR} <= DATE '{run_date}'"
        )
    )


def enrich_entries(
    entries_df: DataFrame, sources: Sources, run_date: date, *source_tables: str
) -> DataFrame:
    """Return the output of :func:`get_eligible_entries` with each entry's first-choice region."""
    hot_keys = (
        sources.hot_keys(VOUCHER_LOG, "intencaovagaid")
        if VOUCHER_LOG in source_tables
        else None
    )
    with_choice_df = skew_safe_join(
        entries_df, get_first_choices(sources), "intencaovagaid", hot=hot_keys
    )
    return with_region_name(
        get_eligible_entries(
            with_choice_df, sources, run_date, *source_tables, members=entries_df
        ),
        sources,
    )


def build_queue_cohort(sources: Sources, run_date: date) -> DataFrame:
    """Build the queue cohort without joining unit choices. ``data`` is the registration timestamp."""
    entries_df = get_queue_entries(sources, *year_to_date(run_date))
    return get_eligible_entries(
        entries_df, sources, run_date, APPLICATIONS, members=entries_df
    )


def child_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned address of each child's guardian. Children without one are excluded from every cohort."""
    sources = Sources.of(spark, source)
    child_addresses_df = clean_address_fields(
        with_raw_address(children(sources), sources, "crianca")
    )
    return child_addresses_df.select(
        "criancaid", "cep", "latitude", "longitude", "bairro"
    )


def child_class_groups(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the class groups matching each child's birth date, and whether the child meets the queue's minimum age."""
    sources = Sources.of(spark, source)
    return with_class_groups(children(sources), sources).selectExpr(
        "criancaid",
        "grupo_turma",
        "turma",
        f"{MIN_AGE_DATE_EXPR} <= DATE '{run_date}' AS old_enough",
    )


def first_choice_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return each application's first-choice unit and region, or nulls if it has no choices."""
    sources = Sources.of(spark, source)
    applications_df = sources.read(APPLICATIONS, "id").toDF("intencaovagaid").distinct()
    with_choice_df = applications_df.join(
        get_first_choices(sources, "unidadeid"), "intencaovagaid", "left"
    )
    return with_region_name(with_choice_df, sources).select(
        "intencaovagaid", "unidadeid", "nucleoid", "nucleo"
    )


def queue_cohort(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the year-to-date active queue, with home address, class group and first-choice region."""
    sources = Sources.of(spark, source)
    entries_df = get_queue_entries(sources, *year_to_date(run_date))
    return enrich_entries(entries_df, sources, run_date, APPLICATIONS).select(
        *COHORT_COLUMNS
    )


def awarded_cohort(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each child's latest year-to-date voucher award, with home address, class group and first-choice region."""
    sources = Sources.of(spark, source)
    entries_df = get_award_entries(sources, *year_to_date(run_date))
    return enrich_entries(entries_df, sources, run_date, VOUCHER_LOG).select(
        *COHORT_COLUMNS
    )


def approved_cohort(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return year-to-date voucher approvals, with home address, class group and first-choice region."""
    sources = Sources.of(spark, source)
    entries_df = get_approval_entries(sources, *year_to_date(run_date))
    return enrich_entries(entries_df, sources, run_date, VOUCHER_LOG).select(
        *COHORT_COLUMNS
    )
