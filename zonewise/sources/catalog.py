"""Source table schemas, and a reader that loads tables by name with their declared column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators.columns import conform_to_schema, normalize_columns
from zonewise.operators.joins import HotKeys, find_hot_keys
from zonewise.sources.files import escape_glob

CATALOG_PREFIX = "catalog:"

# Values of the camada column for the two boundary layers.
NEIGHBOURHOODS = "bairros"
REGIONS = "regionais"

SCHEMAS: dict[str, dict[str, str]] = {
    "atendimento": {
        "id": "bigint",
        "datacriacaoatendimento": "timestamp_ntz",
        "statusatendimento": "int",
        "origem": "string",
        "enderecoid": "bigint",
        "datacarga": "timestamp_ntz",
    },
    "atendimentonatureza": {
        "atendimentoid": "bigint",
        "naturezaid": "bigint",
        "datacarga": "timestamp_ntz",
    },
    "natureza": {"id": "bigint", "nomenatureza": "string", "flagrante": "boolean"},
    "endereco": {
        "id": "bigint",
        "sistema": "string",
        "bairro": "string",
        "cep": "string",
        "latitude": "string",
        "longitude": "string",
    },
    "crianca": {
        "id": "bigint",
        "responsavelid": "bigint",
        "enderecoid": "bigint",
        "datanascimento": "timestamp_ntz",
    },
    "intencaovaga": {
        "id": "bigint",
        "criancaid": "bigint",
        "datacadastro": "timestamp_ntz",
        "status": "int",
        "valecrechedeferido": "boolean",
    },
    "intencaovagaunidade": {
        "id": "bigint",
        "intencaovagaid": "bigint",
        "nucleoid": "bigint",
        "ordempreferencia": "int",
        "unidadeid": "bigint",
    },
    "vagaporunidade": {
        "unidadeid": "bigint",
        "nucleoid": "bigint",
        "nucleo": "string",
        "turma": "int",
        "vagas": "int",
        "enderecoid": "bigint",
    },
    "configuracaocorteetario": {
        "turma": "int",
        "datainicial": "timestamp_ntz",
        "datafinal": "timestamp_ntz",
    },
    "valecrechehistorico": {
        "intencaovagaid": "bigint",
        "criancaid": "bigint",
        "data": "timestamp_ntz",
        "situacao": "string",
        "datacarga": "timestamp_ntz",
    },
    "dim_geometria": {
        "camada": "string",
        "objectid": "bigint",
        "codigo": "double",
        "tipo": "string",
        "nome": "string",
        "fonte": "string",
        "cd_regiona": "int",
        "nm_regiona": "string",
        "nome_leg": "string",
        "cod_leg": "string",
        "shape_area": "double",
        "shape_len": "double",
        "geometry_wkt": "string",
    },
    "arquivo_limites": {
        "caminho": "string",
        "camada": "string",
        "datacarga": "timestamp_ntz",
        "conteudo": "binary",
    },
    "arquivo_tracado": {
        "caminho": "string",
        "camada": "string",
        "datacarga": "timestamp_ntz",
        "conteudo": "binary",
    },
}


class Sources:
    """Reader for a job's input tables.

    ``location`` is a folder containing ``<table>.parquet`` files or folders, or ``catalog:<namespace>``
    for tables registered in the Spark catalog. ``tables`` overrides stored tables of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._replaced = dict(tables or {})
        self._tables = dict(self._replaced)
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}
        self._whole: Sources | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Sources:
        """Resolve a job's ``source`` argument to a ``Sources`` instance."""
        return source if isinstance(source, Sources) else cls(spark, source)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        updated = Sources(self.spark, self.location, self._replaced | overrides)
        updated._tables = self._tables | overrides
        return updated

    def narrowed(self, **subsets: DataFrame) -> Sources:
        """Like :meth:`replacing`, but for subsets of the tables. Hot keys still come from the full tables."""
        updated = self.replacing(**subsets)
        updated._whole = self
        return updated

    def reopened(self) -> Sources:
        """Return a copy that lists files again. A table otherwise keeps the file listing from its first read."""
        return Sources(self.spark, self.location, self._replaced)

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or folder."""
        return f"{self.location}/{table}.parquet"

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, or all declared columns by default. Raise if one is missing."""
        declared_schema = SCHEMAS[table]
        read_schema = {
            name: declared_schema[name] for name in columns or declared_schema
        }
        return conform_to_schema(self._opened(table), read_schema, table)

    def columns(self, table: str) -> list[str]:
        """Return the declared columns that are present in the table."""
        actual_columns = self._opened(table).columns
        return [name for name in SCHEMAS[table] if name in actual_columns]

    def hot_keys(self, table: str, column: str) -> HotKeys:
        """Return the foreign key values that are frequent enough to need salting in joins."""
        if self._whole:
            return self._whole.hot_keys(table, column)
        if (table, column) not in self._hot_keys:
            self._hot_keys[table, column] = find_hot_keys(
                self.read(table, column), column
            )
        return self._hot_keys[table, column]

    def catalog_name(self, table: str) -> str | None:
        """Return the qualified table name, or None if the location is not a catalog namespace."""
        in_catalog = self.location.startswith(CATALOG_PREFIX)
        return (
            f"{self.location.removeprefix(CATALOG_PREFIX)}.{table}"
            if in_catalog
            else None
        )

    def files(self, table: str) -> DataFrame | None:
        """List a table's files as ``table, path, length, modified`` without reading them.

        Returns None for overridden tables and catalog tables.
        """
        if table in self._replaced or self.catalog_name(table):
            return None
        listing = self.spark.read.format("binaryFile").load(self.path(table))
        modified_sql = "unix_millis(modificationTime) AS modified"
        return listing.filter("length > 0").selectExpr(
            f"'{table}' AS table", "path", "length", modified_sql
        )

    def from_files(self, table: str, paths: list[str]) -> Sources:
        """Return a copy in which a table is restricted to a subset of its :meth:`files`."""
        if not paths:
            return self.replacing(**{table: self.read(table).limit(0)})
        is_single_file = paths[0].endswith(f"/{table}.parquet")
        reader = (
            self.spark.read
            if is_single_file
            else self.spark.read.option("basePath", self.path(table))
        )
        return self.replacing(**{table: reader.parquet(*map(escape_glob, paths))})

    def stored(self, table: str) -> DataFrame:
        """Read any table at the location as stored, whether or not it has a declared schema."""
        qualified_name = self.catalog_name(table)
        return (
            self.spark.table(qualified_name)
            if qualified_name
            else self.spark.read.parquet(self.path(table))
        )

    def _opened(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self.stored(table)
        return normalize_columns(self._tables[table])


Source = str | Sources
