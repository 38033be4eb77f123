"""Referential integrity and duplicate checks for source data issues that the marts' joins would hide."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from zonewise.sources.catalog import Source, Sources

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "atendimento": {"enderecoid": "endereco"},
    "atendimentonatureza": {"atendimentoid": "atendimento", "naturezaid": "natureza"},
    "crianca": {"enderecoid": "endereco"},
    "intencaovaga": {"criancaid": "crianca"},
    "intencaovagaunidade": {"intencaovagaid": "intencaovaga"},
    "valecrechehistorico": {"criancaid": "crianca", "intencaovagaid": "intencaovaga"},
}


def source_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report, for each foreign key, its table's total and duplicate row counts and its null and orphaned key counts."""
    sources = Sources.of(spark, source)
    reports = []
    for table, foreign_keys in FOREIGN_KEYS.items():
        df = sources.read(table)
        distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        for column, parent_table in foreign_keys.items():
            key_counts = distinct_rows.groupBy(column).agg(
                F.sum("copies").alias("uses"), count("*").alias("distinct_uses")
            )
            parent_ids = (
                sources.read(parent_table, "id")
                .distinct()
                .selectExpr(f"id AS {column}", "true AS found")
            )
            reports.append(
                key_counts.join(parent_ids, column, "left").selectExpr(
                    f"'{table}.{column}' AS reference",
                    "coalesce(sum(uses), 0) AS row_count",
                    "coalesce(sum(uses - distinct_uses), 0) AS repeated_rows",
                    f"coalesce(sum(IF({column} IS NULL, uses, 0)), 0) AS null_keys",
                    f"coalesce(sum(IF({column} IS NOT NULL AND found IS NULL, uses, 0)), 0) AS orphans",
                )
            )
    return reduce(DataFrame.union, reports)
