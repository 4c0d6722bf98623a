"""Statistics kept by business day in stored tables, and totals read from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.logs import visitor_stats_job
from tidemark.plans.stats import product_stats_job, province_stats_job
from tidemark.session import scratch_dir
from tidemark.sinks.stats import write_stats

STATS = {"visitor_stats": visitor_stats_job, "product_stats": product_stats_job,
         "province_stats": province_stats_job}
# Total, the table it is summed from, and the measure there.
COUNTS = {"uv_ct": ("visitor_stats", "uv_ct"), "pv_ct": ("visitor_stats", "pv_ct"),
          "sv_ct": ("visitor_stats", "sv_ct"), "uj_ct": ("visitor_stats", "uj_ct"),
          "dur_sum": ("visitor_stats", "dur_sum")}
AMOUNTS = {"gmv": ("product_stats", "order_amount"), "payment_amount": ("product_stats", "payment_amount"),
           "refund_amount": ("product_stats", "refund_amount")}
TOTALS = {**COUNTS, **AMOUNTS, "order_lines": ("province_stats", "order_count")}


def add_days(stats: dict[str, DataFrame], root: str, days: list[str] | None = None) -> dict[str, DataFrame]:
    """Store statistics under ``root``, one table each, by the date of ``stt``.

    ``days`` (``yyyy-MM-dd``) limits what is added. Days already stored stay as
    they are, unless they are among those added: these are replaced. Returns the
    stored tables.
    """
    stored = {}
    for name, rows in stats.items():
        added = rows if days is None else rows.filter(F.substring("stt", 1, 10).isin(days))
        write_stats(added, f"{root}/{name}", tuple(rows.columns), mode="overwrite")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        stored[name] = rows.sparkSession.read.schema(f"{columns}, dt string").parquet(f"{root}/{name}")
    return stored


def day_totals(stored: dict[str, DataFrame]) -> DataFrame:
    """Totals per day over all stored tables, 0 where a day lacks such rows."""
    parts = []
    for name, rows in stored.items():
        sums = [F.sum(column).alias(total) for total, (table, column) in TOTALS.items() if table == name]
        parts.append(rows.groupBy(F.col("dt").cast("date").alias("dt")).agg(*sums))
    joined = reduce(lambda a, b: a.join(b, "dt", "full_outer"), parts)
    kind = lambda total: "decimal(38,2)" if total in AMOUNTS else "bigint"
    return joined.select("dt", *[F.coalesce(F.col(t), F.lit(0)).cast(kind(t)).alias(t) for t in TOTALS])


def shop_day_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole warehouse, keep its statistics by day, and total each day."""
    stats = {name: job(spark, tables_dir) for name, job in STATS.items()}
    return day_totals(add_days(stats, scratch_dir(spark, "day-stats")))
