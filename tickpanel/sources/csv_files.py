"""Folders of dated CSV files: raw deliveries and stored features in, features and predictions out.

A folder holds one file per day, with the day in the file's name. Columns are found by their
names in each file's header, so their order may differ between files and further columns are
ignored. Ids are text exactly as written. An empty field is a missing value.
"""

from __future__ import annotations

import csv
import datetime as dt
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tickpanel.config import DEFAULT, PanelConfig, flat_table_cols
from tickpanel.sources.tables import parse_day, to_arrays, to_flat

BAR_NAMES = {
    "Date": "trade_date", "Time": "bar_time", "Id": "id", "CumReturnResid": "cum_return_resid", "CumVolume": "cum_volume"
}
DAILY_NAMES = {"Date": "trade_date", "ID": "id", "EST_VOL": "est_vol", "MDV_63": "mdv_63"}

_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd"}
_TYPES = {"trade_date": DateType(), "bar_time": StringType(), "id": StringType()}


def feature_header(cfg: PanelConfig = DEFAULT) -> list[str]:
    """Names in the header of a feature file; those of the id and the date are empty."""
    days, ticks = range(cfg.daily_lags, 0, -1), range(cfg.intraday_lags, 0, -1)
    lags = [f"ResidReturnD-{k}" for k in days] + [f"ResidReturnT-{k}" for k in ticks] + [f"Volume-{k}" for k in ticks]
    return ["", "", *lags, "Market Regime", "Sample Weights", "Target"]


# ---------------------------------------------------------------- reading


def read_bars(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Bar rows of the files ``YYYY-MM-DD.csv`` dated in [start, end]; fails when there are none."""
    return _read(spark, folder, BAR_NAMES, lambda stem: _day(stem, "%Y-%m-%d"), start, end)


def read_daily(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Daily risk rows of the files dated in [start, end], named by four characters and ``YYYYMMDD``."""
    rows = _read(spark, folder, DAILY_NAMES, lambda stem: _day(stem[4:], "%Y%m%d"), start, end, required=False)
    return rows.withColumn("sector", F.lit(None).cast("string"))


def read_features(spark: SparkSession, folder: str, start=None, end=None, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Stored features, in array form, of the files ``YYYY-MM-DD.csv`` dated in [start, end]; fails when there are none."""
    names = dict(zip(feature_header(cfg)[2:], flat_table_cols(cfg.daily_lags, cfg.intraday_lags)[2:]))
    # The first two columns have no names of their own.
    names = {"column 0": "id", "column 1": "trade_date"} | names
    flat = _read(spark, folder, names, lambda stem: _day(stem, "%Y-%m-%d"), start, end)
    return to_arrays(flat, cfg.daily_lags, cfg.intraday_lags)


def _day(text: str, form: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(text, form).date()
    except ValueError:
        return None


def _read(
    spark: SparkSession, folder: str, names: dict[str, str], day_of: Callable[[str], dt.date | None], start, end, required: bool = True
) -> DataFrame:
    first, last = parse_day(start, "start") or dt.date.min, parse_day(end, "end") or dt.date.max
    jvm, fs, root = _file_system(spark, folder)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for status in fs.listStatus(root):
        path = status.getPath()
        day = day_of(path.getName().removesuffix(".csv")) if path.getName().endswith(".csv") else None
        if day is None or not first <= day <= last:
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        line = reader.readLine()
        reader.close()
        if line is not None:
            header = next(csv.reader([line.removeprefix("\ufeff")]), [])
            by_header.setdefault(tuple(name or f"column {i}" for i, name in enumerate(header)), []).append(path.toString())
    if required and not by_header:
        raise ValueError(f"no CSV file of {folder} lies in the requested range")

    rows = spark.createDataFrame([], StructType([_field(c) for c in names.values()] + [StructField("file_name", StringType())]))
    for header, paths in by_header.items():
        missing = [name for name in names if name not in header]
        if missing:
            raise ValueError(f"{paths[0]} has no column {missing[0]!r}")
        schema = StructType([_field(names[h]) if h in names else StructField(f"ignored {i}", StringType()) for i, h in enumerate(header)])
        part = spark.read.schema(schema).options(header="true", positiveInf="inf", negativeInf="-inf", **_FORMAT).csv(paths)
        rows = rows.unionByName(part.select(*names.values(), F.col("_metadata.file_name").alias("file_name")))
    return rows


def _field(column: str) -> StructField:
    return StructField(column, _TYPES.get(column, DoubleType()))


def _file_system(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, fs.makeQualified(root)


# ---------------------------------------------------------------- writing


def write_features(rows: DataFrame, folder: str, cfg: PanelConfig = DEFAULT) -> None:
    """Write feature rows (array form) as one file ``YYYY-MM-DD.csv`` per date; files of other dates stay."""
    flat = to_flat(rows, cfg.daily_lags, cfg.intraday_lags).withColumn("regime", F.col("regime").cast("double"))
    named = flat.withColumn("file", F.concat(F.col("trade_date").cast("string"), F.lit(".csv")))
    write_files(named, folder, feature_header(cfg), order="id")


def write_predictions(predictions: DataFrame, folder: str) -> None:
    """Write predictions as CSV with the header Date, Time, Id, Pred, ordered by id, then date."""
    out = predictions.orderBy("id", "trade_date").toDF("Date", "Time", "Id", "Pred")
    out.write.mode("overwrite").options(header="true", **_FORMAT).csv(folder)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    schema = "trade_date date, bar_time string, id string, pred double"
    return spark.read.schema(schema).options(header="true", **_FORMAT).csv(folder)


def write_files(rows: DataFrame, folder: str, header: list[str], order: str) -> None:
    """Write ``rows`` as one CSV file for each value of their column ``file``, which names it.

    The format asks for one file per name, so one task writes each file; its rows are sorted by ``order``
    and may spill. A file appears under its name once it is complete, in place of an earlier one.
    """
    values = [F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in rows.dtypes if c != "file"]
    place = F.row_number().over(Window.partitionBy("file").orderBy(order))
    lines = rows.select("file", place.alias("place"), F.to_csv(F.struct(*values), _FORMAT).alias("line"))
    line = F.when(F.col("place") == 1, F.concat(F.lit(",".join(header) + "\n"), "line")).otherwise(F.col("line"))
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    lines = lines.sortWithinPartitions("file", "place").select("file", line.alias("value"))
    lines.write.option("maxRecordsPerFile", 0).partitionBy("file").text(staging)
    _publish(rows.sparkSession, staging, folder)


def _publish(spark: SparkSession, staging: str, folder: str) -> None:
    """Move each staged file to its name in ``folder`` and remove the staging folder."""
    jvm, fs, source = _file_system(spark, staging)
    _, _, target = _file_system(spark, folder)
    files = jvm.org.apache.hadoop.fs
    context = files.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(files, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    for status in fs.listStatus(source):
        name = status.getPath().getName()
        if name.startswith("file="):
            (part,) = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
            context.rename(part, files.Path(target, unquote(name.removeprefix("file="))), replace)
    fs.delete(source, True)
