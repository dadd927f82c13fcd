"""Versioned tables on plain Parquet, and arrival of new files in a watched folder.

A table is a folder of versions, ``<root>/<name>/v=<version>``. A new version is written to a
new folder and becomes current once complete (Spark's committer writes ``_SUCCESS`` last), so
readers never see a half-written table and a failed run leaves the previous version current.
Versions sort by name, so callers use zero-padded numbers or timestamps.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kpiworks.sources.lake import list_names, path_exists

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def version_name(version: int | str) -> str:
    return f"v={version:012d}" if isinstance(version, int) else f"v={version}"


def current_version(spark: SparkSession, root: str, name: str,
                    before: int | str | None = None) -> str | None:
    """Folder of the newest complete version of a table (older than ``before`` if given), or
    None. ``before`` lets a rerun of a failed run read the versions preceding its own."""
    base = os.path.join(root, name)
    limit = version_name(before) if before is not None else None
    done = [v for v in sorted(list_names(spark, base), reverse=True)
            if v.startswith("v=") and (limit is None or v < limit)
            and path_exists(spark, os.path.join(base, v, "_SUCCESS"))]
    return os.path.join(base, done[0]) if done else None


def read_current(spark: SparkSession, root: str, name: str, schema: str,
                 before: int | str | None = None) -> DataFrame:
    """The current version of a table (older than ``before`` if given); an empty table of
    ``schema`` before the first one."""
    path = current_version(spark, root, name, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish(df: DataFrame, root: str, name: str, version: int | str) -> str:
    """Write ``df`` as a new version of the table (rewriting that version if it exists)."""
    path = os.path.join(root, name, version_name(version))
    df.write.mode("overwrite").parquet(path)
    return path


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the next version of a table and point the catalog's table ``name`` to it.

    Readers see the rows of one version only, whole. The table outlives the session: others of the
    application read it by name, and with a lasting metastore so do later applications. Returns the
    version's folder."""
    spark = df.sparkSession
    last = current_version(spark, root, name)
    path = publish(df, root, name, 0 if last is None else int(last.rsplit("=", 1)[1]) + 1)
    if spark.catalog.tableExists(name) and spark.table(name).schema != spark.read.parquet(path).schema:
        spark.sql(f"DROP TABLE `{name}`")  # the files of a table with a given location stay
    if spark.catalog.tableExists(name):
        location = path.replace("'", "\\'")
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return path


ARRIVAL_SCHEMA = "path string, modificationTime timestamp, length bigint"


def watch_new_files(spark: SparkSession, watched_dir: str, checkpoint_dir: str,
                    handle: Callable[[list[str], int], None], glob: str = "*",
                    recursive: bool = False) -> int | None:
    """Call ``handle(paths, batch_id)`` for the files that arrived since the last run.

    ``checkpoint_dir`` keeps which files each batch had. A file is known by its name, time and length, so
    a new file under a name used before is an arrival, however old it is, and a file that stays where it is
    comes once. The files of a batch are written down before ``handle`` sees them; if it fails, or the run
    is stopped, the next run hands over the same batch with the same id first, so ``handle`` must write
    only outputs named by that id. All new files come in one batch, so that files which belong together
    are judged together. Only their paths reach the driver. A run without new files calls nothing.
    ``recursive`` also watches subfolders. Returns the id of the last batch handled, if any.
    """
    arrivals, finished = (os.path.join(checkpoint_dir, n) for n in ("arrivals", "finished"))
    number = lambda folder: max((int(n.split("=")[1]) for n in list_names(spark, folder) if n.startswith("batch=")
                                 and path_exists(spark, os.path.join(folder, n, "_SUCCESS"))), default=-1)

    def finish(batch_id: int) -> int:
        files = spark.read.parquet(os.path.join(arrivals, f"batch={batch_id}"))
        handle(sorted(r.path for r in files.select("path").collect()), batch_id)
        files.limit(0).write.mode("overwrite").parquet(os.path.join(finished, f"batch={batch_id}"))
        return batch_id

    last, handled = number(arrivals), None
    if last > number(finished):
        handled = finish(last)
    if not path_exists(spark, watched_dir):
        return handled
    found = (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
             .option("recursiveFileLookup", str(recursive).lower()).load(watched_dir).drop("content"))
    if last >= 0:
        known = spark.read.schema(ARRIVAL_SCHEMA).parquet(arrivals).drop("batch")
        found = found.join(known, ["path", "modificationTime", "length"], "left_anti")
    if found.isEmpty():
        return handled
    found.write.mode("overwrite").parquet(os.path.join(arrivals, f"batch={last + 1}"))
    return finish(last + 1)


def move_files(spark: SparkSession, paths: list[str], target_dir: str,
               source_dir: str | None = None) -> int:
    """Move files (that still exist) into ``target_dir``; returns how many moved.

    Files below ``source_dir`` keep their subfolders. A file never replaces one already there: it
    gets a number before its suffix. A move that fails raises, so callers can try it again.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    base = None
    if source_dir is not None:
        base = hadoop_path(source_dir)
        base = base.getFileSystem(conf).makeQualified(base).toString().rstrip("/") + "/"
    moved = 0
    for p in paths:
        src = hadoop_path(p)
        fs = src.getFileSystem(conf)
        if not fs.exists(src):
            continue
        full = fs.makeQualified(src).toString()
        name = full[len(base):] if base and full.startswith(base) else src.getName()
        stem, suffix = os.path.splitext(name)
        target, number = hadoop_path(f"{target_dir}/{name}"), 1
        while fs.exists(target):
            number += 1
            target = hadoop_path(f"{target_dir}/{stem}-{number}{suffix}")
        fs.mkdirs(target.getParent())
        if not fs.rename(src, target):
            raise OSError(f"could not move {full} to {target.toString()}")
        moved += 1
    return moved


def record_processed(spark: SparkSession, root: str, batch_id: int, paths: list[str]) -> None:
    """Remember the files a batch processed (rewritten if the batch is retried)."""
    (spark.createDataFrame([(p,) for p in paths], "path string").write.mode("overwrite")
     .parquet(os.path.join(root, "_processed_files", f"batch={batch_id}")))


def archive_recorded(spark: SparkSession, root: str, watched_dir: str, archive_dir: str) -> int:
    """Move the recorded files of batches not yet archived out of ``watched_dir``, then mark those
    batches archived. If a move fails, none of them is marked and the next run moves the rest.

    Batches that a crashed run processed but did not archive are picked up by the next run;
    archived batches are skipped without touching the file system.
    """
    recorded_path = os.path.join(root, "_processed_files")
    if not path_exists(spark, recorded_path):
        return 0
    recorded = spark.read.schema("path string, batch int").parquet(recorded_path)
    done_path = os.path.join(root, "_archived_batches")
    if path_exists(spark, done_path):
        recorded = recorded.join(spark.read.schema("batch int").parquet(done_path), "batch",
                                 "left_anti")
    pending = recorded.collect()
    moved = move_files(spark, [r.path for r in pending], archive_dir, watched_dir)
    batches = sorted({r.batch for r in pending})
    if batches:
        (spark.createDataFrame([(b,) for b in batches], "batch int").write.mode("append")
         .parquet(done_path))
    return moved
