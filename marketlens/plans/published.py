"""Sets of tables that readers can open by name and that change together.

Layout under a root folder:

    tables/<table>/version=<v>/   the rows of one version
    manifest/                     one row per version published from this folder

Several folders, such as the warehouses of two sources, can publish under the
same names. Which version the names show is kept once per namespace, in the
session's shared folder. Publishing appends one row there, which commits as one
file, so every name switches at the same moment, also from one folder to
another. A run stopped before that leaves a version folder that no reader looks at.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import checkpoint_root

MANIFEST = T.StructType([T.StructField("version", T.StringType()), T.StructField("published_at", T.TimestampNTZType())])
SHOWN = T.StructType([*MANIFEST.fields, T.StructField("root", T.StringType())])
LATEST = "max_by(version, struct(published_at, version))"
NO_ROWS = "none"


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class PublishedTables:
    """The tables of one catalog namespace, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str, schemas: Mapping[str, T.StructType]):
        self.spark, self.root, self.namespace, self.schemas = spark, root.rstrip("/"), namespace, schemas

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    def folder(self, version: str, table: str) -> str:
        return f"{self.root}/tables/{table}/version={version}"

    @property
    def shown(self) -> str:
        """Where the namespace keeps the versions that its names have shown."""
        return f"{checkpoint_root(self.spark)}/marketlens/names/{self.namespace}"

    def create(self) -> None:
        """Create the namespace and its tables, empty, if absent.

        Published rows are kept, whichever folder they come from. One run at a
        time may create or publish in a namespace; readers may go on meanwhile.
        """
        empty = lambda schema: self.spark.createDataFrame([], schema).write.mode("ignore")
        empty(MANIFEST).parquet(self.manifest)
        empty(SHOWN).parquet(self.shown)
        for name, schema in self.schemas.items():
            empty(schema).parquet(self.folder(NO_ROWS, name))
        last = self.spark.read.schema(SHOWN).parquet(self.shown).agg(F.max_by("root", F.struct("published_at", "version"))).first()[0]
        # A name reads the folder shown now and this one. Only the version that
        # is shown has rows, so replacing the views one by one changes nothing.
        roots = [self.root] + ([last] if last not in (None, self.root) and self._is_there(last) else [])
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        for name, schema in self.schemas.items():
            columns = ", ".join(f"`{f.name}`" for f in schema.fields)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS " + " UNION ALL ".join(
                f"SELECT {columns} FROM parquet.`{root}/tables/{name}` "
                f"WHERE version = (SELECT {LATEST} FROM parquet.`{self.shown}`)" for root in roots))

    def _is_there(self, root: str) -> bool:
        try:
            return all(self.spark.read.parquet(f"{root}/tables/{name}").columns for name in self.schemas)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def write(self, version: str, name: str, rows: DataFrame) -> DataFrame:
        """Write one table of an unpublished version and return it as written."""
        rows.write.mode("overwrite").parquet(self.folder(version, name))
        return self.rows(version, name)

    def rows(self, version: str, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self.folder(version, name))

    def publish(self, version: str) -> None:
        """Let every name read ``version``, whose tables must all be written."""
        self.create()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        for row, schema, folder in (((version, now), MANIFEST, self.manifest), ((version, now, self.root), SHOWN, self.shown)):
            self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)

    def current(self) -> str | None:
        """The latest published version, or None before the first one."""
        try:
            versions = self.spark.read.schema(MANIFEST).parquet(self.manifest)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return versions.agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]

    def read(self) -> dict[str, DataFrame]:
        """The tables of the latest published version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return {name: self.rows(version, name) for name in self.schemas}
