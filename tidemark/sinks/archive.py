"""The raw log archive: text folders by arrival day, as a collector lands them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Ends every archived message. JSON text never holds the control character, so
# messages that contain line breaks are read back whole.
RECORD_END = "\x1e\n"


def write_archive(rows: DataFrame, path: str) -> None:
    """Write ``line`` of each row unchanged, under a folder per ``dt``."""
    (rows.select("dt", "line").write.mode("errorifexists").option("lineSep", RECORD_END)
     .partitionBy("dt").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived messages as ``(line, dt)``."""
    return (spark.read.schema("line string, dt string").option("lineSep", RECORD_END)
            .text(path))


def archive_days(spark: SparkSession, path: str) -> list[str]:
    """The archive's day folders in date order."""
    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(root)
    names = [f.getPath().getName() for f in found]
    return sorted(n.split("=", 1)[1] for n in names if n.startswith("dt="))
