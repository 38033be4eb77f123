"""SQL UDFs that expose the name, cleaning and location rules to models written in SQL.

| Name | Returns |
| --- | --- |
| ``name_key(text)`` | the normalised key used to match a name |
| ``sentence_case(text)`` | the name formatted for display |
| ``canonical_name(text)`` | the official spelling, falling back to the name's key in sentence case |
| ``official_name(key)`` | the official name that a key maps to, or null |
| ``clean_postal_code(text)``, ``clean_coordinate(text)`` | the cleaned value, or null if it is invalid |
| ``zones_at(longitude, latitude)`` | the ``objectid`` and ``name`` of every official zone that contains a point |
| ``official_zone(longitude, latitude)`` | the first zone from ``zones_at``, or null |
| ``location_verdict(longitude, latitude, typed, located)`` | whether the typed name matches the located name |
| ``name_map`` | a relation mapping each ``bairro_chave`` to its ``official_name`` |

Spark inlines the function bodies into the caller's query plan, so no Python runs and name and zone lookups become
joins. Use the lookup functions only in a select list or a filter. To group or join by one, select it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from zonewise.functions.address import coordinate, postal_code
from zonewise.functions.text import name_key, sentence_case
from zonewise.functions.verdicts import verdict
from zonewise.operators.spatial_join import ZoneIndex, cell_of_point, zones_in_cell
from zonewise.plans.addresses.grading import AddressGrader
from zonewise.sources.catalog import Sources
from zonewise.sources.publishing import ExternalTable

_POINT_PARAMS = "longitude DOUBLE, latitude DOUBLE"
_TEXT_RULES = {
    "name_key": name_key,
    "sentence_case": sentence_case,
    "clean_postal_code": postal_code,
    "clean_coordinate": coordinate,
}


class _SqlRegistry:
    """Registers SQL functions and relations: persistently if given a namespace, otherwise for this session only."""

    def __init__(self, spark: SparkSession, namespace: str | None):
        self._spark, self._namespace = spark, namespace
        self.prefix = f"{namespace}." if namespace else ""

    def relation(self, name: str, df: DataFrame) -> None:
        if self._namespace:
            ExternalTable(self._spark, self._namespace, name).replace(
                df, dict(df.dtypes)
            )
        else:
            df.createOrReplaceTempView(name)

    def function(self, name: str, parameters: str, body: str | Column) -> None:
        sql = body if isinstance(body, str) else self._as_sql(body, parameters)
        modifier = "" if self._namespace else "TEMPORARY"
        self._spark.sql(
            f"CREATE OR REPLACE {modifier} FUNCTION {self.prefix}{name}({parameters}) RETURN {sql}"
        )

    def _as_sql(self, rule: Column, parameters: str) -> str:
        """Have Spark render a column expression as SQL, so jobs and SQL models share one definition of each rule."""
        df = self._spark.createDataFrame([], parameters).select(rule.alias("value"))
        return df._jdf.queryExecution().analyzed().expressions().head().child().sql()


def register_sql_functions(
    sources: Sources, namespace: str | None = None, aliases: DataFrame | None = None
) -> str:
    """Create or replace the SQL functions for the sources' boundaries and return their name prefix.

    Without a ``namespace`` the functions are session-scoped. With one, they and their tables are persisted in the
    catalog, and any session can call them without this library. ``aliases`` (columns ``typed, target``) extends the
    name map. Re-register the functions whenever the boundaries change.
    """
    grader = AddressGrader(sources, aliases)
    registry = _SqlRegistry(sources.spark, namespace)
    prefix = registry.prefix
    registry.relation("name_map", grader.names)
    for name, rule in _TEXT_RULES.items():
        registry.function(name, "text STRING", rule("text"))
    official_name_sql = f"(SELECT max(m.official_name) FROM {prefix}name_map m WHERE m.bairro_chave = key)"
    registry.function("official_name", "key STRING", official_name_sql)
    canonical_name_sql = f"coalesce({prefix}official_name({prefix}name_key(text)), {prefix}sentence_case({prefix}name_key(text)))"
    registry.function("canonical_name", "text STRING", canonical_name_sql)
    _register_location_functions(
        registry,
        grader.official_index.narrowed(
            "true", objectid="objectid", name="bairro_coordenada"
        ),
    )
    registry.function(
        "location_verdict",
        f"{_POINT_PARAMS}, typed STRING, located STRING",
        verdict("typed", "located"),
    )
    return prefix


def _register_location_functions(registry: _SqlRegistry, index: ZoneIndex) -> None:
    """Register the zone lookups, which equi-join a point to its cell in each grid and test only that cell's edges."""
    prefix = registry.prefix
    cells = index.by_cell().selectExpr("cell", "struct(whole, cut) AS content")
    registry.relation("zone_cells", cells)
    join_hint = "BROADCAST(c)" if index.broadcast else "MERGE(c)"
    cell_lookup_sql = f"(SELECT /*+ {join_hint} */ any_value(c.content) FROM {prefix}zone_cells c WHERE c.cell = wanted)"
    registry.function("zone_cell", "wanted BIGINT", cell_lookup_sql)
    content_param = f"content {dict(cells.dtypes)['content']}"
    registry.function(
        "zones_in_cell",
        f"{content_param}, {_POINT_PARAMS}",
        zones_in_cell("content.whole", "content.cut"),
    )
    zone_exprs = (
        f"{prefix}zones_in_cell({prefix}zone_cell({cell_of_point(grid)}), longitude, latitude)"
        for grid in index.grids
    )
    registry.function(
        "zones_at",
        _POINT_PARAMS,
        f"sort_array(array_distinct({' || '.join(zone_exprs)}))",
    )
    registry.function(
        "official_zone", _POINT_PARAMS, f"get({prefix}zones_at(longitude, latitude), 0)"
    )
