"""Scan source tables with their declared schemas.

A source is a Parquet file or folder ``{location}/{name}.parquet``.  Its
stored schema is checked against the declared one before any data is read:
a missing column or a different type fails the read, so a report never runs
on silently coerced input.  Extra stored columns are ignored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import CHANGE_LOGS, DIMENSION_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A source table does not have its declared columns and types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def schema_differences(declared: StructType, found: StructType) -> list[str]:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(f"{field.name}: declared {field.dataType.simpleString()}, "
                            f"found {found_types[field.name].simpleString()}")
    return problems


# Sources whose stored schema was already checked in this process, by path
# and a fingerprint of the files (modification time and total length).
_CHECKED: set[tuple[str, int, int]] = set()


def table_exists(spark: SparkSession, location: str, name: str) -> bool:
    return _fingerprint(spark, table_path(location, name)) is not None


def _fingerprint(spark: SparkSession, path: str) -> tuple[int, int] | None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    return int(fs.getFileStatus(jpath).getModificationTime()), int(fs.getContentSummary(jpath).getLength())


def scan_table(spark: SparkSession, location: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``location`` and conform it to its schema.

    Only schema metadata is touched here; the scan itself stays lazy, so
    column pruning and filter pushdown still reach the Parquet reader.  The
    stored schema is checked once per process and set of files; later reads
    of the same files use the declared schema directly, without inference.
    """
    declared = schema or (TABLES | CHANGE_LOGS)[name]
    path = table_path(location, name)
    fingerprint = _fingerprint(spark, path)
    if fingerprint is not None and (path, *fingerprint) in _CHECKED:
        return spark.read.schema(declared).parquet(path)
    raw = spark.read.parquet(path)
    problems = schema_differences(declared, raw.schema)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    if fingerprint is not None and schema is None:
        _CHECKED.add((path, *fingerprint))
    return raw.select(*[f.name for f in declared.fields])


class Tables:
    """Lazily scanned source tables of one location, by name.

    ``catalog_rows`` counts the code list once; joins use it to decide whether
    a code-list side may be broadcast (see ``operators.joins.dimension``).
    """

    def __init__(self, spark: SparkSession, location: str,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._memo: dict[str, DataFrame | int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.location, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, e.g. a stream or a test fixture."""
        merged = dict(self._frames)
        merged.update(frames)
        out = Tables(self.spark, self.location, merged)
        if "catalog" not in frames and "referrer_owners" not in frames:
            for key in ("dimension_rows", "catalog_keys_repeat", "_dimension_stats"):
                if key in self.__dict__:
                    out.__dict__[key] = self.__dict__[key]
        return out

    def memo(self, key: str, build) -> DataFrame | int:
        """A derived frame or count made once per table set, so every plan that uses it shares one subplan."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @cached_property
    def dimension_rows(self) -> dict[str, int]:
        """Row counts of the fixed code lists, measured once per run."""
        return {name: self._dimension_stats[name][0] for name in DIMENSION_TABLES}

    @cached_property
    def catalog_keys_repeat(self) -> bool:
        """True when some (kind, id) of the catalog has more than one row."""
        rows, keys = self._dimension_stats["catalog"]
        return keys != rows

    @cached_property
    def _dimension_stats(self) -> dict[str, tuple[int, int]]:
        from pyspark.sql import functions as F
        out = {}
        for name in DIMENSION_TABLES:
            df = self[name]
            if name == "catalog":
                r = df.agg(F.count(F.lit(1)), F.count_distinct("kind", "id")).first()
                out[name] = (r[0], r[1])
            else:
                n = df.count()
                out[name] = (n, n)
        return out


def load_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)
