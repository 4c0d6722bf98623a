"""A versioned dimension store on plain Parquet.

Rows are dealt to parts by a hash of their id. A batch of changes writes new
files, under ``<root>/v=<version>``, only for the parts that it touches, and then
records under ``<root>/_published`` which version holds each part. Readers follow
the newest record, so a half-written version is never seen, and a version that
was already published changes nothing when it comes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dims import dim_upsert
from tidemark.session import path_exists

# A store gets this many parts, or more if they would hold too many rows.
MIN_PARTS = 16
PART_ROWS = 1_000_000


def write_marker(spark: SparkSession, folder: str, version: int, parts: list[int | None] | None = None) -> None:
    """Record that ``version`` is complete."""
    row = spark.createDataFrame([(version, parts)], "version bigint, parts array<bigint>")
    row.coalesce(1).write.mode("overwrite").json(f"{folder}/{version}")


def read_markers(spark: SparkSession, folder: str) -> dict[int, list[int | None] | None]:
    """Complete versions in order, from a handful of small marker files."""
    if not path_exists(spark, folder):
        return {}
    rows = (spark.read.schema("version bigint, parts array<bigint>").option("recursiveFileLookup", "true")
            .json(folder).collect())
    return {r.version: r.parts for r in sorted(rows, key=lambda r: r.version)}


class DimStore:
    """The rows of one dimension table, kept under ``root`` and keyed by ``id``."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def published(self) -> list[int]:
        """Published version numbers."""
        return list(read_markers(self.spark, f"{self.root}/_published"))

    def _read(self, held: dict[int, int | None]) -> DataFrame:
        paths = [f"{self.root}/v={version}/part={part}" for part, version in held.items() if version is not None]
        if not paths:
            return self.initial.limit(0)
        return self.spark.read.schema(self.initial.schema).parquet(*paths)

    def current(self, upto: int | None = None) -> DataFrame:
        """All rows as of the newest version, or the newest up to ``upto``."""
        found = [parts for version, parts in read_markers(self.spark, f"{self.root}/_published").items()
                 if upto is None or version <= upto]
        return self._read(dict(enumerate(found[-1]))) if found else self.initial

    def update(self, images: DataFrame, version: int) -> None:
        """Apply routed images ``(seq, data)`` and publish the result.

        The first update writes all parts, later ones those with changed ids.
        """
        markers = read_markers(self.spark, f"{self.root}/_published")
        if version in markers:
            return
        if markers:
            held = list(list(markers.values())[-1])
            touched = [r.part for r in images.select(_part(F.col("data")["id"], len(held)).alias("part"))
                       .distinct().collect()]
            before = self._read({part: held[part] for part in touched})
        else:
            held = [None] * max(MIN_PARTS, 1 + self.initial.count() // PART_ROWS)
            touched, before = list(range(len(held))), self.initial
        if touched:
            path = f"{self.root}/v={version}"
            (dim_upsert(before, images, tuple(self.initial.columns)).withColumn("part", _part(F.col("id"), len(held)))
             .repartition("part").write.mode("overwrite").partitionBy("part").parquet(path))
            for part in touched:
                held[part] = version if path_exists(self.spark, f"{path}/part={part}") else None
        write_marker(self.spark, f"{self.root}/_published", version, held)


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def ensure_dim_tables(spark: SparkSession, specs: DataFrame, database: str = "default",
                      location: str | None = None) -> list[str]:
    """Create each dimension table in ``specs`` if it does not exist: all
    columns text, the key and creation suffix kept as table properties.
    Existing tables are never altered. Returns the names created."""
    created = []
    for spec in specs.collect():
        name = f"{database}.{spec.table_name}"
        if spark.catalog.tableExists(name):
            continue
        cols = ", ".join(f"`{c}` STRING" for c in spec.columns)
        props = f"TBLPROPERTIES ('pk' = '{spec.pk}', 'extend' = '{spec.extend.replace(chr(39), '')}')"
        where = f"LOCATION '{location.rstrip('/')}/{spec.table_name}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet {where} {props}")
        created.append(name)
    return created
