"""Declared-schema access to the programme's tables.

``Tables(spark, base_dir)`` reads ``<base_dir>/<name>.parquet`` with the
schema declared in :mod:`padrino.sources.schemas`.  Reads are lazy: nothing
is scanned until an action runs, and Catalyst prunes columns and pushes
filters into the Parquet scan.  Any table can be replaced by a DataFrame
(for example one read over JDBC or from a newer snapshot version) with
:meth:`Tables.override`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino.sources import schemas


_ROW_BOUNDS: dict[tuple[str, str], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int, cache_key: str | None = None) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    Used for the fixed dimensions (regions, agencies, end states, current
    terms).  Beyond the bound the frame is returned unhinted and adaptive
    query execution chooses the join strategy from runtime statistics.
    ``cache_key`` (a table path) lets repeated plans in one application
    reuse a check of the same immutable input.
    """
    key = (df.sparkSession.sparkContext.applicationId, cache_key) if cache_key else None
    if key is not None and key in _ROW_BOUNDS:
        small = _ROW_BOUNDS[key]
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _ROW_BOUNDS[key] = small
    return F.broadcast(df) if small else df


class Tables:
    """Lazy, schema-checked handles on the programme's input tables."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, DataFrame] = {}
        self._overridden: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, base: str | Tables) -> Tables:
        """``base`` itself if it is a ``Tables`` (with its replaced tables), else the tables in that folder."""
        return base if isinstance(base, cls) else cls(spark, base)

    def copy(self) -> Tables:
        """The same handles; replacing a table in the copy leaves this one alone."""
        other = Tables(self.spark, self.base_dir, self.fmt)
        other._frames, other._small, other._overridden = dict(self._frames), dict(self._small), set(self._overridden)
        return other

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.{self.fmt}")

    def override(self, name: str, df: DataFrame) -> "Tables":
        """Use ``df`` (bound by name to the declared schema) for table ``name``."""
        schema = schemas.TABLES[name]
        self._frames[name] = df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        self._small.pop(name, None)
        self._overridden.add(name)
        return self

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = schemas.TABLES[name]
            self._frames[name] = self.spark.read.schema(schema).format(self.fmt).load(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self[name]
        raise AttributeError(name)

    def dimension(self, name: str) -> DataFrame:
        """A fixed-size dimension, broadcast once its row bound is checked."""
        if name not in self._small:
            cache_key = self.path(name) if name not in self._overridden else None
            self._small[name] = bounded_broadcast(self[name], schemas.FIXED_DIMENSIONS[name], cache_key)
        return self._small[name]

    # Commonly used derived dimensions -------------------------------------------------

    def dropoff_states(self) -> DataFrame:
        """End-state keys meaning a completed journey (``ds_end_state = 'drop off'``)."""
        return (
            self.dimension("ops_dim_end_state")
            .filter(F.col("ds_end_state") == "drop off")
            .select(F.col("sk_end_state").alias("fk_end_state_id"))
            .distinct()
        )
