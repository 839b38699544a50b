"""Managed tables in the session's catalog."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from quayside.scratch import unique_work_folder
from quayside.storage import (
    glob_exists,
    join_path,
    exists,
    resolve_hadoop_path,
    move_folder,
    require_replaceable,
    is_same_path,
)

log = logging.getLogger(__name__)

# Schema used to re-register a table whose folder has no data files to infer a schema from.
_PLACEHOLDER_SCHEMA = StructType().add("placeholder", "string")


class SchemaConflictError(ValueError):
    """Raised when an incoming column's data type differs from its type in the table."""


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`{}`".format(name.replace("`", "``"))


def ensure_schema(
    spark: SparkSession, name: str, location: str | None = None, comment: str = ""
) -> None:
    """Create a schema if it does not exist. Tables are stored under ``location``, or in the warehouse by default.

    A session with neither a metastore nor a custom warehouse defaults to a folder in the shared scratch space,
    since Spark's default warehouse is in the working directory, which executors cannot access. Raises
    ``ValueError`` if the schema already exists at a path other than ``location``.
    """
    if spark.catalog.databaseExists(quote_identifier(name)):
        existing_location = spark.catalog.getDatabase(
            quote_identifier(name)
        ).locationUri
        if location is not None and not is_same_path(
            spark, existing_location, str(location)
        ):
            raise ValueError(
                f"schema {name} keeps its tables in {existing_location}, not in {location}; name another schema"
            )
        return
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    if location is None and is_in_memory_catalog and _has_default_warehouse(spark):
        location = unique_work_folder(spark, "schema")
    statement = f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} COMMENT :comment"
    if location is None:
        spark.sql(statement, args={"comment": comment})
    else:
        spark.sql(
            f"{statement} LOCATION :location",
            args={"comment": comment, "location": str(location)},
        )


def _has_default_warehouse(spark: SparkSession) -> bool:
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.startswith("file:") and warehouse.rstrip("/").endswith(
        "/spark-warehouse"
    )


@dataclass(frozen=True)
class CatalogTable:
    """A managed table in an existing schema. ``file_format`` may be any installed data source, such as "delta".

    If the table folder contains anything other than job output, writes raise ``FileExistsError`` and change nothing.
    """

    spark: SparkSession
    schema_name: str
    table_name: str
    file_format: str = "parquet"

    @property
    def name(self) -> str:
        """The qualified name, for use in SQL."""
        return (
            f"{quote_identifier(self.schema_name)}.{quote_identifier(self.table_name)}"
        )

    def location(self) -> str:
        """Return the table's storage location as recorded in the catalog."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return [row.data_type for row in details if row.col_name == "Location"][-1]

    def read(self) -> DataFrame:
        """Read the table by name through the catalog."""
        return self.spark.table(self.name)

    def read_by_path(self) -> DataFrame:
        """Read the table directly from its storage location, as a reader without the catalog would."""
        return self.spark.read.load(self.location(), format=self.file_format)

    def recreate(self, schema: StructType) -> None:
        """Drop any table or view with this name and create an empty table with the given schema."""
        self._drop()
        self.spark.catalog.createTable(
            self.name, source=self.file_format, schema=schema
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, creating the table if needed. Columns are matched by name, case-insensitively.

        Existing columns missing from ``df`` are filled with nulls, and new columns are appended. A type mismatch
        raises ``SchemaConflictError``. The data is written to a staging table that is swapped in once complete,
        so ``df`` may read from this table, and a failed write leaves the table unchanged.
        """
        staging_table = self._sibling("staged")
        backup_table = self._sibling("replaced")
        if not self._kind() and backup_table._kind():
            backup_table._rename_to(self)
        if (table_type := self._kind()) not in (None, "MANAGED"):
            raise ValueError(f"{self.name} is not a managed table")
        existing_schema = self.read().schema if table_type else StructType()
        merged_fields = [
            *existing_schema,
            *_find_new_columns(existing_schema, df.schema),
        ]
        catalog_columns = (
            self.spark.catalog.listColumns(self.name) if table_type else []
        )
        partition_columns = [
            column.name for column in catalog_columns if column.isPartition
        ]

        staging_table._drop()
        _align_to_schema(df, merged_fields).write.saveAsTable(
            staging_table.name, self.file_format, partitionBy=partition_columns or None
        )
        backup_table._drop()
        if table_type:
            self._rename_to(backup_table)
        staging_table._rename_to(self)
        backup_table._drop()
        log.info("wrote table %s to %s", self.name, self._folder())

    def _sibling(self, suffix: str) -> "CatalogTable":
        return replace(self, table_name=f"{self.table_name}__{suffix}")

    def _folder(self) -> str:
        return join_path(
            self.spark.catalog.getDatabase(
                quote_identifier(self.schema_name)
            ).locationUri,
            self.table_name.lower(),
        )

    def _rename_to(self, target: "CatalogTable") -> None:
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {target.name}")

    def _drop(self) -> None:
        # Dropping a view or an external table may expose an orphaned table folder from an earlier session.
        while table_type := self._kind():
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.name}"
            )

    def _kind(self) -> str | None:
        """Validate the folder and return the table type, or None if the table is absent and cannot be re-registered."""
        folder = self._folder()
        require_replaceable(self.spark, folder)
        if not self.spark.catalog.tableExists(self.name) and not self._register_again(
            folder
        ):
            return None
        return self.spark.catalog.getTable(self.name).tableType

    def _register_again(self, folder: str) -> bool:
        """Re-register data files from an earlier session as a managed table, and return whether there were any.

        An in-memory catalog loses its tables when the session ends but leaves their folders, and Spark refuses to
        create a managed table over one. The folder is therefore moved to a temporary path while the table is
        created, then restored with all its files.
        """
        spark = self.spark
        temp_folder = f"{folder}.registering"
        if exists(spark, folder):
            move_folder(spark, folder, temp_folder)
        if not exists(spark, temp_folder):
            return False
        try:
            has_data_files = glob_exists(spark, join_path(temp_folder, "{part-*,*=*}"))
            schema = (
                spark.read.load(temp_folder, format=self.file_format).schema
                if has_data_files
                else _PLACEHOLDER_SCHEMA
            )
            spark.catalog.createTable(self.name, source=self.file_format, schema=schema)
            file_system, empty_table_path = resolve_hadoop_path(spark, folder)
            file_system.delete(empty_table_path, True)
        finally:
            move_folder(spark, temp_folder, folder)
        if not has_data_files:
            spark.sql(f"DROP TABLE {self.name}")
        return has_data_files


def _align_to_schema(df: DataFrame, fields: list[StructField]) -> DataFrame:
    incoming_names = {name.lower() for name in df.columns}
    select_exprs = [
        (
            col(quote_identifier(field.name))
            if field.name.lower() in incoming_names
            else lit(None).cast(field.dataType)
        )
        for field in fields
    ]
    return df.select(*select_exprs).toDF(*(field.name for field in fields))


def _find_new_columns(
    existing_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing_schema
    }
    for field in incoming_schema:
        incoming_type = field.dataType.simpleString()
        if (
            expected_type := existing_types.get(field.name.lower(), incoming_type)
        ) != incoming_type:
            raise SchemaConflictError(
                f"column {field.name} is {expected_type} in the table but {incoming_type} in the delivery"
            )
    return [
        field for field in incoming_schema if field.name.lower() not in existing_types
    ]
