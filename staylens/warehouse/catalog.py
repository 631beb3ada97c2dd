"""Catalog names and storage locations for the staging tables, star schema and views."""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.quoting import identifier, literal
from staylens.sources.files import SharedPath
from staylens.sources.scratch import create_scratch_folder
from staylens.sources.sinks import sink_table_append, sink_table_replace

# Maps each table name prefix to its schema.
_SCHEMAS = {
    "stg": "staging",
    "dim": "warehouse",
    "fact": "warehouse",
    "vw": "analytics",
}

# Column DDL for the four dimensions. Strings have no length limit, so names are never truncated.
DIMENSION_COLUMNS = {
    "dim_neighbourhood": (
        "neighbourhood_id INT, neighbourhood_name STRING, area STRING, price_multiplier DECIMAL(3, 2), "
        "created_at TIMESTAMP DEFAULT current_timestamp()"
    ),
    "dim_property_type": "property_type_id INT, room_type STRING, category STRING, typical_guests INT",
    "dim_date": (
        "date_id DATE, year INT, quarter INT, month INT, month_name STRING, week INT, day_of_month INT, "
        "day_name STRING, is_weekend BOOLEAN, is_holiday BOOLEAN"
    ),
    "dim_investment_grade": (
        "grade_id INT, grade_name STRING, score_min INT, score_max INT, recommendation STRING"
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Manages the ``staging``, ``warehouse`` and ``analytics`` schemas stored under ``location``.

    The files are the source of truth: a session with an empty catalog registers the tables it finds
    there. ``prefix`` is prepended to the schema names so that one catalog can hold several markets.
    """

    spark: SparkSession
    location: str
    prefix: str = ""
    _checked_schemas: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _schema_lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, isolated warehouse that lasts until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex[:12]}_",
        )

    def name(self, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{identifier(self.prefix + _get_schema_name(table))}.{table}"

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self._schema_path(_get_schema_name(table))}/{table}"

    def create(self) -> None:
        """Create the schemas and the four dimension tables if they do not exist."""
        for schema in dict.fromkeys(_SCHEMAS.values()):
            self._create_schema(schema)
        for dimension in DIMENSION_COLUMNS:
            self.register(dimension)

    def register(self, table: str) -> None:
        """Register a table in the catalog, including any data written by an earlier session."""
        self._create_schema(_get_schema_name(table))
        if self.spark.catalog.tableExists(self.name(table)):
            return
        columns_ddl = ""
        table_dir = SharedPath(self.spark, self.path(table))
        if table in DIMENSION_COLUMNS:
            columns_ddl = f"({DIMENSION_COLUMNS[table]})"
            table_dir.make_folder()
        elif not table_dir.exists():
            raise FileNotFoundError(
                f"The warehouse at {self.location} has no {table} yet"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} {columns_ddl} "
            f"USING parquet LOCATION {literal(self.path(table))}"
        )

    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table or view."""
        self.register(table)
        return self.spark.table(self.name(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table and return it."""
        self._create_schema(_get_schema_name(table))
        sink_table_replace(df, self.name(table), self.path(table))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the updated table."""
        self.register(table)
        sink_table_append(df, self.name(table), self.path(table))
        return self.read(table)

    def replace_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self._create_schema(_get_schema_name(view))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def _schema_path(self, schema: str) -> str:
        return SharedPath(self.spark, f"{self.location}/{schema}").qualified()

    def _create_schema(self, schema: str) -> None:
        with self._schema_lock:
            if schema in self._checked_schemas:
                return
            name = identifier(self.prefix + schema)
            path = self._schema_path(schema)
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {literal(path)}"
            )
            actual_path = unquote(
                dict(self.spark.sql(f"DESCRIBE SCHEMA {name}").collect())["Location"]
            )
            if actual_path != path:
                raise ValueError(
                    f"Schema {name} belongs to {actual_path}; give the warehouse at {path} a prefix"
                )
            self._checked_schemas.add(schema)


def _get_schema_name(table: str) -> str:
    return _SCHEMAS[table.partition("_")[0]]
