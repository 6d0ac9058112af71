"""Writers for the feature table and the predictions, and key-based upserts.

The feature table is stored as Parquet partitioned by ``trade_date``, one
folder per date, holding the 77 flat columns. Writes use Spark's dynamic
partition overwrite, so a write replaces exactly the dates present in its
rows and leaves every other date alone; a date's folder is replaced as a
whole at commit. Upserts never overwrite a path they are reading: the merged
dates are first written to a staging folder below the shared checkpoint
folder, then published from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tickpanel.config import DEFAULT, PanelConfig, flat_table_cols, lag_cols
from tickpanel.operators.joins import broadcast_if_small
from tickpanel.sources.tables import to_arrays, to_flat
from tickpanel.sources.workspace import run_dir

KEY = ["id", "trade_date"]

# CSV options that keep leading and trailing white space of ids.
_KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

PREDICTION_SCHEMA = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("bar_time", StringType()),
        StructField("id", StringType()),
        StructField("pred", DoubleType()),
    ]
)


def feature_table_schema(cfg: PanelConfig = DEFAULT) -> StructType:
    """Schema of the stored table as read back: flat columns, then the date partition."""
    fields = [StructField("id", StringType())]
    fields += [StructField(c, DoubleType()) for c in lag_cols(cfg.daily_lags, cfg.intraday_lags)]
    fields += [StructField("regime", DoubleType()), StructField("sample_weight", DoubleType()),
               StructField("target", DoubleType()), StructField("trade_date", DateType())]
    return StructType(fields)


def _dynamic(df_writer):
    return df_writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the table at ``path``: its latest committed version, or ``path`` itself if it has none."""
    versions = f"{path.rstrip('/')}/_versions"
    return max((f"{versions}/{n}" for n in committed(spark, versions)), default=path)


def committed(spark: SparkSession, folder: str) -> list[str]:
    """The names of the folders below ``folder`` whose tables Spark has committed; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath) or []
    return [f.getPath().getParent().getName() for f in found]


def publish_version(spark: SparkSession, staged: str, path: str, cfg: PanelConfig = DEFAULT) -> None:
    """Make the dates stored at ``staged`` part of the table at ``path``, all in one step.

    They are written as a new version of the table, together with the dates that only the current version has. It counts once Spark has
    committed it; until then readers see the current version, whose files stay.
    """
    schema, now = feature_table_schema(cfg), current_version(spark, path)
    rows = spark.read.schema(schema).parquet(staged)
    if now != path or any_date(spark, path):
        old = spark.read.schema(schema).parquet(now)
        rows = rows.unionByName(old.join(broadcast_if_small(rows.select("trade_date").distinct()), "trade_date", "left_anti"))
    number = int(now.rsplit("/", 1)[1]) + 1 if now != path else 1
    rows.hint("rebalance", F.col("trade_date")).write.mode("overwrite").partitionBy("trade_date").parquet(f"{path.rstrip('/')}/_versions/{number:08d}")


def any_date(spark: SparkSession, path: str) -> bool:
    """Whether date folders lie directly below ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/trade_date=*")
    return len(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath) or []) > 0


def write_feature_days(rows: DataFrame, path: str, cfg: PanelConfig = DEFAULT) -> None:
    """Write feature rows (array form) to the table at ``path``, replacing the dates they hold.

    Rows are spread into the flat stored columns in order. Each date's rows
    are gathered by the date partitioning, so a date gets one file, or several if it is large.
    """
    flat = to_flat(rows, cfg.daily_lags, cfg.intraday_lags).select(*flat_table_cols(cfg.daily_lags, cfg.intraday_lags))
    flat = flat.withColumn("regime", F.col("regime").cast("double"))
    folder = current_version(flat.sparkSession, path)
    _dynamic(flat.hint("rebalance", F.col("trade_date")).write.partitionBy("trade_date")).parquet(folder)


def read_feature_days(spark: SparkSession, path: str, start=None, end=None, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Read a stored feature table in array form (regime as an integer); dates prune folders."""
    df = spark.read.schema(feature_table_schema(cfg)).parquet(current_version(spark, path))
    if start is not None:
        df = df.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("trade_date") <= F.lit(end))
    return to_arrays(df, cfg.daily_lags, cfg.intraday_lags)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def upsert_feature_rows(spark: SparkSession, batch: DataFrame, path: str, cfg: PanelConfig = DEFAULT) -> None:
    """Merge ``batch`` (array form) into the table at ``path`` by (id, trade_date).

    Every batch row is kept; a stored row stays unless the batch holds its
    key. Only the batch's dates are rewritten: their merged rows go to a
    staging table first, and are then published with a dynamic overwrite.
    Merging the same batch again gives the same table.
    """
    if not table_exists(spark, path):
        write_feature_days(batch, path, cfg)
        return
    stored = read_feature_days(spark, path, cfg=cfg)
    dates = batch.select("trade_date").distinct()
    on_dates = stored.join(broadcast_if_small(dates), "trade_date", "left_semi")
    kept = on_dates.join(batch.select(*KEY), KEY, "left_anti")
    merged = batch.select(*kept.columns).unionByName(kept)
    staging = run_dir(spark, "feature-upsert")
    write_feature_days(merged, staging, cfg)
    write_feature_days(read_feature_days(spark, staging, cfg=cfg), path, cfg)


def write_predictions(predictions: DataFrame, path: str, single_file: bool = False) -> None:
    """Write predictions as CSV with a header, rows ordered by id, then trade_date.

    The sort is a range-partitioned global sort, so part files follow one
    another in order; ``single_file`` merges them into one file, which puts
    all rows through one task and is meant for small outputs.
    """
    out = predictions.select("trade_date", "bar_time", "id", "pred").orderBy("id", "trade_date")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(header="true", dateFormat="yyyy-MM-dd", **_KEEP_SPACE).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions table written by ``write_predictions``."""
    return spark.read.schema(PREDICTION_SCHEMA).options(header="true", dateFormat="yyyy-MM-dd", **_KEEP_SPACE).csv(path)


# ---------------------------------------------------------------- daily risk table

DAILY_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("est_vol", DoubleType()),
        StructField("mdv_63", DoubleType()),
        StructField("sector", StringType()),
        StructField("file_name", StringType()),
        StructField("trade_date", DateType()),
    ]
)
DAILY_COLS = ["trade_date", "id", "est_vol", "mdv_63", "sector", "file_name"]


def _applied_log(path: str) -> str:
    # Folders starting with "_" are skipped when Spark reads the table.
    return f"{path.rstrip('/')}/_applied_files"


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean daily risk table, one row per (trade_date, id)."""
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(*DAILY_COLS)


def applied_files(spark: SparkSession, path: str) -> DataFrame:
    """Names of the delivery files already applied to the daily risk table at ``path``."""
    log = _applied_log(path)
    if not table_exists(spark, log):
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(log)


def merge_daily_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Merge daily risk rows into the table at ``path``: per key, the row of the latest file wins.

    Only the trade dates present in ``rows`` are rewritten. The merge is a
    maximum over (file date, file name), so merging the same rows again, or
    merging files together instead of one by one, gives the same table.
    """
    from tickpanel.operators.bars import latest_daily_risk

    rows = rows.select(*DAILY_COLS)
    if table_exists(spark, path):
        dates = rows.select("trade_date").distinct()
        stored = read_daily_table(spark, path).join(broadcast_if_small(dates), "trade_date", "left_semi")
        rows = rows.unionByName(stored)
    merged = latest_daily_risk(rows)
    staging = run_dir(spark, "daily-upsert")
    _dynamic(merged.hint("rebalance", F.col("trade_date")).write.partitionBy("trade_date")).parquet(staging)
    published = spark.read.schema(DAILY_SCHEMA).parquet(staging)
    _dynamic(published.hint("rebalance", F.col("trade_date")).write.partitionBy("trade_date")).parquet(path)


def apply_daily_files(spark: SparkSession, daily: DataFrame, path: str, files_per_step: int | None = None) -> int:
    """Apply the delivery files of ``daily`` not yet applied to the table at ``path``, oldest first.

    Files go in order of the date in their name, ``files_per_step`` at a time
    (all pending files at once by default). After each step its file names
    are added to the table's log of applied files, so a stopped run resumes
    with the next file; a step repeated after a stop merges to the same rows.
    Returns the number of files applied.
    """
    from tickpanel.functions import daily_file_date

    files = daily.select("file_name").distinct().join(applied_files(spark, path), "file_name", "left_anti")
    pending = [r["file_name"] for r in files.select(
        "file_name", daily_file_date("file_name").alias("d")).orderBy("d", "file_name").collect()]
    step = files_per_step or max(len(pending), 1)
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        names = spark.createDataFrame([(f,) for f in chunk], "file_name string")
        merge_daily_rows(spark, daily.join(F.broadcast(names), "file_name", "left_semi"), path)
        names.coalesce(1).write.mode("append").parquet(_applied_log(path))
    return len(pending)
