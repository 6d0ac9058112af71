"""A feature build over a long range that can stop and restart.

The build runs in stages, and each stage writes its result below a state
folder that belongs to the output table and to the run's inputs and
parameters:

1. ``days`` and ``panel``: session marks and latest ticks of each instrument-day, and the marks with the daily risk values;
2. ``target``   the winsorised forward target (needs the whole range);
3. ``rolling``  daily and intraday lags of the days with a target, and their weights;
4. ``table``    the assembled table with regimes, by date;
5. publication: a new version of the output, with these dates and the earlier
   version's other ones.

A stage counts as done when Spark has committed its output (the
``_SUCCESS`` file), so a restart skips finished stages and redoes at most
the one that was running. Readers take the latest committed version of the output, so they
see all of a build or nothing of it, and never a date half written. A ``_COMPLETE`` file marks the end, after which running the
job again changes nothing. The state also belongs to the input files: once
a delivery is added, the same call builds anew.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.config import DEFAULT, PanelConfig
from tickpanel.operators import bars as ob
from tickpanel.operators import features as of
from tickpanel.operators import sessions as os_
from tickpanel.plans import feature_build as pl
from tickpanel.sources import sinks
from tickpanel.sources import tables as st


def _exists(spark: SparkSession, path: str) -> bool:
    return sinks.table_exists(spark, path)


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def input_digest(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the names, sizes and times of the input files; their content is not read."""
    rows = []
    for name in ("bars", "daily_risk", "regime_models"):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{tables_dir.rstrip('/')}/{name}.parquet")
        each = F.xxhash64("path", "length", "modificationTime")
        rows.append(files.agg(F.count("*"), F.bit_xor(each), F.sum(each.cast("decimal(20,0)"))).first())
    return hashlib.sha1(repr([tuple(r) for r in rows]).encode()).hexdigest()


def state_dir(spark: SparkSession, output: str, tables_dir: str, start, end, cfg: PanelConfig) -> str:
    """The state folder of one build: below the output, keyed by input files and parameters."""
    key = json.dumps([tables_dir, input_digest(spark, tables_dir), str(start), str(end), repr(cfg)])
    return f"{output.rstrip('/')}/_build_state/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def _stage(spark: SparkSession, path: str, make, partition_by: str | None = None) -> DataFrame:
    """Write ``make()`` to ``path`` unless a committed copy is there; return the stored copy."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        w = make().write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(path)
    return spark.read.parquet(path)


def resume_build(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    start=None,
    end=None,
    cfg: PanelConfig = DEFAULT,
    stop_after: str | None = None,
) -> bool:
    """Build the feature table for files dated in [start, end] into ``output``, resuming if possible.

    Returns True once every date is published. ``stop_after`` (a stage name)
    ends the run early after that stage, as a stop would.
    """
    s, e = st.parse_day(start, "start"), st.parse_day(end, "end")
    state = state_dir(spark, output, tables_dir, s, e, cfg)
    if _exists(spark, f"{state}/_COMPLETE"):
        return True

    bars = st.scan_bars(st.read_table(spark, tables_dir, "bars"), s, e)
    daily = st.scan_daily(st.read_table(spark, tables_dir, "daily_risk"), s, e, check=False)
    models = st.read_table(spark, tables_dir, "regime_models")

    days = _stage(spark, f"{state}/days", lambda: pl.marked_ticks(bars, cfg))
    day = _stage(spark, f"{state}/panel", lambda: os_.daily_first_values(days.drop("ticks"), ob.risk_values(daily)))
    if stop_after == "panel":
        return False
    target = _stage(spark, f"{state}/target", lambda: pl.clipped_target(os_.forward_returns(day), cfg))
    if stop_after == "target":
        return False

    weights = of.sample_weights(day)
    rolling = _stage(spark, f"{state}/rolling", lambda: pl.feature_rows(days, weights, target, cfg))
    if stop_after == "rolling":
        return False

    def table():
        flat = pl.flat_features(pl.assemble_table(rolling, pl.market_regime(target, weights, models), cfg), cfg)
        return flat.withColumn("regime", F.col("regime").cast("double")).hint("rebalance", F.col("trade_date"))

    staged = f"{state}/table"
    _stage(spark, staged, table, partition_by="trade_date")
    if stop_after == "table":
        return False

    sinks.publish_version(spark, staged, output, cfg)
    if stop_after == "publish":
        return False
    _touch(spark, f"{state}/_COMPLETE")
    return True
