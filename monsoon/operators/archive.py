"""Archive landed files: copy to a run-stamped key, verify, then remove the original.

The file list is a DataFrame (a manifest), so the copies run on executors in
parallel through ``mapInPandas``; each task opens its files with
``pyarrow.fs``, which reaches local folders, HDFS and object stores alike.
A copy is written under a temporary name and moved to its key, so a key only
ever holds a complete copy. An original is removed only after its copy reads
back with the same size and digest, and only by the ``remove_original``
function the caller passes: the owner of the landing folder decides what may
be deleted there. A failed copy leaves the original in place and is reported
as ``failed`` without stopping the other files.

Every step is safe to repeat, so a task lost mid-way can simply rerun: a key
already holding the same bytes is not written again, a key holding other
bytes is never replaced (the file is reported ``failed``), and an original
already removed by an earlier attempt is reported as archived when its copy
exists.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.functions.portable import ship_with_tasks
from monsoon.functions.timeops import run_stamp

ARCHIVE_PREFIX = "sensor_backup/"
CSV_SUFFIX = ".csv"
_CHUNK = 8 * 1024 * 1024
COPY_TASKS = 32
OUTCOME_SCHEMA = "file_name string, archive_key string, status string"


def archive_key(file_name: Column | str, run_time: datetime, prefix: str = ARCHIVE_PREFIX) -> Column:
    """``<prefix><yyyyMMdd_HHmmss>_<file name>`` for '.csv' names, else NULL."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = run_stamp(run_time)
    return F.when(c.endswith(CSV_SUFFIX), F.concat(F.lit(f"{prefix}{stamp}_"), c))


def _filesystem(uri: str):
    from pyarrow import fs

    # Hadoop names the S3 scheme s3a; pyarrow knows it as s3.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _digest(filesystem, path: str) -> tuple[int, str]:
    h = hashlib.sha256()
    size = 0
    with filesystem.open_input_stream(path) as f:
        while True:
            block = f.read(_CHUNK)
            if not block:
                break
            size += len(block)
            h.update(block)
    return size, h.hexdigest()


def _copy(src_fs, dst_fs, src: str, dst: str) -> None:
    dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    partial = f"{dst}.{uuid.uuid4().hex}.part"
    with src_fs.open_input_stream(src) as fin, dst_fs.open_output_stream(partial) as fout:
        while True:
            block = fin.read(_CHUNK)
            if not block:
                break
            fout.write(block)
    dst_fs.move(partial, dst)


def _exists(filesystem, path: str) -> bool:
    from pyarrow import fs

    return filesystem.get_file_info(path).type == fs.FileType.File


def _archive_one(
    landing_uri: str,
    archive_uri: str,
    name: str,
    key: str,
    remove_original: Callable[[str], None] | None,
    loaded_bytes: int | None,
) -> str:
    src_fs, src_root = _filesystem(landing_uri)
    dst_fs, dst_root = _filesystem(archive_uri)
    src = f"{src_root.rstrip('/')}/{name}"
    dst = f"{dst_root.rstrip('/')}/{key}"
    try:
        if not _exists(src_fs, src):
            return "archived" if _exists(dst_fs, dst) else "failed"
        if loaded_bytes not in (None, src_fs.get_file_info(src).size):
            return "failed"
        new = not _exists(dst_fs, dst)
        if new:
            _copy(src_fs, dst_fs, src, dst)
        copy = _digest(dst_fs, dst)
        if loaded_bytes not in (None, copy[0]):
            if new:
                dst_fs.delete_file(dst)
            return "failed"
        if copy != _digest(src_fs, src):
            return "failed"
        if remove_original is None:
            return "copied"
        remove_original(f"{landing_uri.rstrip('/')}/{name}")
        return "archived"
    except OSError:
        return "failed"


def archive_files(
    files: DataFrame,
    landing_uri: str,
    archive_uri: str,
    run_time: datetime,
    prefix: str = ARCHIVE_PREFIX,
    remove_original: Callable[[str], None] | None = None,
    tasks: int = COPY_TASKS,
) -> DataFrame:
    """Archive the '.csv' files named in ``files.file_name``; one outcome row per file.

    Status is ``archived`` (copied, verified and the original removed),
    ``copied`` (verified, no ``remove_original`` given) or ``failed``.
    ``remove_original`` receives each verified original's URI and runs on
    executors, so it must be a plain module-level function. Names not ending
    in '.csv' (case-sensitive) are neither copied nor removed. If ``files`` has
    ``loaded_bytes``, a file of another size holds lines that were not loaded: it
    stays where it is and is reported ``failed``. The result is
    lazy and performs the copies when evaluated: callers store it once (the
    load job writes it beside its snapshot) rather than evaluating it twice.
    The files are dealt to ``tasks`` tasks, however short their list is.
    """
    loaded_bytes = F.max("loaded_bytes") if "loaded_bytes" in files.columns else F.max(F.lit(None))
    todo = (
        files.where(F.col("file_name").endswith(CSV_SUFFIX))
        .groupBy("file_name")
        .agg(loaded_bytes.cast("string").alias("loaded_bytes"))
        .withColumn("archive_key", archive_key("file_name", run_time, prefix))
    )

    ship_with_tasks(__name__)
    if remove_original is not None:
        ship_with_tasks(remove_original.__module__)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status = [
                _archive_one(landing_uri, archive_uri, n, k, remove_original, b and int(b))
                for n, k, b in zip(pdf["file_name"], pdf["archive_key"], pdf["loaded_bytes"], strict=True)
            ]
            yield pdf.assign(status=status)[["file_name", "archive_key", "status"]]

    return todo.repartition(tasks, "file_name").mapInPandas(run, OUTCOME_SCHEMA)


def retry_archive(
    earlier: DataFrame,
    still_landed: DataFrame,
    landing_uri: str,
    archive_uri: str,
    run_time: datetime,
    prefix: str = ARCHIVE_PREFIX,
    remove_original: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rerun an archive for the files still in the landing folder.

    ``earlier`` is a previous run's outcome; ``still_landed`` lists the files
    present now. Files the earlier run archived (and deleted) are not in the
    folder any more, so they are never copied twice and keep their earlier
    key; the rest are archived under this run's stamp. One row per file.
    """
    retried = archive_files(
        still_landed, landing_uri, archive_uri, run_time, prefix, remove_original
    )
    kept = earlier.where(F.col("status") == "archived").join(
        retried.select("file_name"), "file_name", "left_anti"
    )
    return kept.select("file_name", "archive_key", "status").unionByName(retried)
