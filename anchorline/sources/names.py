"""Register stored files as catalog tables and views.

Repointing a table or view is a single catalog operation. Readers that use the catalog name therefore see either the
old files or the new ones, never a missing or mixed set, even on storage without atomic renames.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from anchorline.functions.values import literal
from anchorline.sources.files import Folder
from anchorline.sources.schemas import Schema, to_ddl
from anchorline.sources.tables import SourceError

_PUBLISHED_COMMENT = "Published by anchorline"


def ensure_namespace(spark: SparkSession, namespace: str | None, target: str) -> str:
    """Create ``namespace`` if it does not exist and return its name, which defaults to one derived from ``target``."""
    namespace = namespace or f"study_{hashlib.sha256(target.encode()).hexdigest()[:12]}"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {literal(Folder(spark, target).uri)}"
    )
    return namespace


def check_name_conflicts(spark: SparkSession, names: Sequence[str]) -> None:
    """Raise :class:`SourceError` if a name belongs to anything but an earlier publication."""
    catalog = spark.catalog
    if conflicts := [
        n
        for n in names
        if catalog.tableExists(n)
        and catalog.getTable(n).description != _PUBLISHED_COMMENT
    ]:
        raise SourceError(
            f"{', '.join(conflicts)} cannot be replaced, being no earlier publication"
        )


def register_external_table(folder: Folder, name: str, schema: Schema) -> None:
    """Create or repoint the external table ``name`` over a folder of immutable Parquet files."""
    location_clause = f"LOCATION {literal(folder.uri)}"
    if folder.spark.catalog.tableExists(name):
        folder.spark.sql(f"ALTER TABLE {name} SET {location_clause}")
    else:
        folder.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet COMMENT '{_PUBLISHED_COMMENT}' {location_clause}"
        )


def register_file_view(
    folder: Folder, name: str, schema: Schema, files: Sequence[str]
) -> None:
    """Create or update the view ``name`` over the given Parquet files, ignoring any others in the folder."""
    path_glob = f"{folder.uri}/{{{','.join(files)}}}".replace("`", "``")
    query = f"SELECT {', '.join(f'`{column}`' for column in schema)} FROM parquet.`{path_glob}`"
    if folder.spark.catalog.tableExists(name):
        folder.spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        folder.spark.sql(
            f"CREATE VIEW {name} COMMENT '{_PUBLISHED_COMMENT}' AS {query}"
        )
