"""Keyed tables updated batch by batch, restartable without a transactional format.

Each run writes its output under ``<table>/batch=<k>`` and, last, a one-row
commit record under ``_commits/batch=<k>``, all inside ``<root>/layout-<n>``.
Readers only see batches up to the last commit, so a run that stops midway
leaves nothing visible, and its rerun overwrites exactly the same folders.  A batch replaces, per key, whatever
earlier batches held for that key: the current state of a key is its rows in
the latest committed batch that touched it.  Nothing is ever rewritten in
place, so a batch writes what it changes; to find the current state of its keys it
reads the stored table.

Every few batches the current state of every key is written as a snapshot
under ``_snapshots/<table>/batch=<k>`` and the commit record of batch
``k`` names it as the base.  Readers open the base snapshot and the batch
folders after it by path, so only the small commit records grow in number with
the batches that have run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

BATCH = "batch"
# Version of the folder layout below; state written under another layout is
# never read, so a library upgrade cannot misread older commit records.
LAYOUT = 4

# The batch number is the folder name, so it is not stored in the files.
# ``high_water`` is in microseconds since 1970 in UTC; ``base`` is the batch whose snapshot readers start from (0: no snapshot yet).
COMMIT_SCHEMA = StructType(
    [StructField("high_water", LongType(), True), StructField("base", LongType(), True)]
)


def _missing(err: AnalysisException) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return bool(cond) and ("PATH_NOT_FOUND" in cond or "UNABLE_TO_INFER_SCHEMA" in cond)


def _read(spark: SparkSession, base_path: str, paths: list[str] | None = None) -> DataFrame | None:
    """Parquet under ``base_path`` (or only ``paths`` inside it), with partition
    columns taken from the folder names; None when there is nothing to read."""
    try:
        if paths is None:
            return spark.read.parquet(base_path)
        return spark.read.option("basePath", base_path).parquet(*paths)
    except AnalysisException as err:
        if _missing(err):
            return None
        raise


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


@dataclass(frozen=True)
class BatchLog:
    """The batch-partitioned tables of one job under ``root``."""

    spark: SparkSession
    root: str

    @property
    def home(self) -> str:
        return f"{self.root}/layout-{LAYOUT}"

    def _last(self) -> tuple[int, object, int]:
        try:
            commits = self.spark.read.schema(StructType([*COMMIT_SCHEMA, StructField(BATCH, IntegerType())])).parquet(f"{self.home}/_commits")
        except AnalysisException as err:
            if _missing(err):
                return 0, None, 0
            raise
        row = commits.orderBy(F.col(BATCH).desc()).select(BATCH, "high_water", "base").limit(1).collect()
        if not row:
            return 0, None, 0
        return int(row[0][0]), row[0][1], int(row[0][2] or 0)

    def last_commit(self) -> tuple[int, object]:
        """(last committed batch number, its high-water mark); (0, None) when new."""
        batch, high_water, _ = self._last()
        return batch, high_water

    def base(self) -> int:
        """Batch of the snapshot readers start from; 0 when there is none."""
        return self._last()[2]

    def write(self, table: str, df: DataFrame, batch: int) -> DataFrame:
        """Write one batch of a table (replacing a failed attempt) and read it back,
        which cuts the lineage of what was computed to produce it."""
        path = f"{self.home}/{table}/{BATCH}={batch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, batch: int, high_water, base: int | None = None) -> None:
        """Make ``batch`` visible; ``base`` names the snapshot readers start from
        (by default the current one)."""
        keep = base if base is not None else self.base()
        row = self.spark.createDataFrame([(high_water, keep)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.home}/_commits/{BATCH}={batch}")

    def snapshot(self, tables: dict[str, DataFrame], batch: int, high_water) -> None:
        """Store the current state of every key as of committed ``batch`` and make
        it the base.  Until the commit record is rewritten the old base stays in
        force, so a snapshot that stops midway is simply ignored."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.home}/_snapshots/{name}/{BATCH}={batch}")
        self.commit(batch, high_water, base=batch)

    def batches(self, table: str, upto: int) -> DataFrame | None:
        """The base snapshot of a table and its committed batches after it, with
        their batch number."""
        if upto <= 0:
            return None
        base = self.base()
        parts = []
        if base > 0:
            folder = f"{self.home}/_snapshots/{table}"
            snap = _read(self.spark, folder, [f"{folder}/{BATCH}={base}"])
            if snap is not None:
                parts.append(snap)
        paths = [f"{self.home}/{table}/{BATCH}={k}" for k in range(base + 1, upto + 1)]
        if paths:
            later = _read(self.spark, f"{self.home}/{table}", paths)
            if later is not None:
                parts.append(later)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _in_one_folder(self, upto: int) -> bool:
        """Whether a snapshot or the first batch holds the whole state, so that no row of it was replaced."""
        return upto == max(self.base(), 1)

    def current(self, table: str, touched: str, keys: list[str], upto: int) -> DataFrame | None:
        """Rows of ``table`` from the latest committed batch that touched each key.

        ``touched`` lists, per batch, the keys it replaced (also those left with
        no rows), so a key whose rows all disappeared shows as empty.
        """
        rows = self.batches(table, upto)
        if rows is not None and self._in_one_folder(upto):
            return rows.drop(BATCH)
        marks = self.batches(touched, upto)
        if rows is None or marks is None:
            return None
        latest = marks.groupBy(*keys).agg(F.max(BATCH).alias("_latest"))
        cond = _null_safe_keys(rows, latest, keys) & (rows[BATCH] == latest["_latest"])
        return rows.join(latest, cond, "left_semi").drop(BATCH)

    def latest_row(self, table: str, keys: list[str], upto: int) -> DataFrame | None:
        """For tables whose batches hold exactly one row per key they replace: the
        row of the latest batch per key."""
        rows = self.batches(table, upto)
        if rows is None:
            return None
        if self._in_one_folder(upto):
            return rows.drop(BATCH)
        w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
        return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", BATCH)


def due_for_snapshot(log: BatchLog, every: int | None) -> bool:
    """True when ``every`` batches have been committed since the base snapshot."""
    if not every:
        return False
    last, _, base = log._last()
    return last - base >= every


def semi_join_null_safe(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys appear in ``keys_df``, NULL matching NULL."""
    k = keys_df.select(*[F.col(c).alias(f"_k_{c}") for c in keys]).distinct()
    cond = None
    for c in keys:
        e = df[c].eqNullSafe(k[f"_k_{c}"])
        cond = e if cond is None else cond & e
    return df.join(k, cond, "left_semi")
