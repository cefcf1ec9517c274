"""Small file-system helpers for jobs: completion markers and atomic switches.

Markers record that one step of a run finished (a staged snapshot, one
destination written, the watermark stored), so a retried run skips what is
done. A versioned folder lets a job publish a rewritten table so readers see
either the old or the new version, never a mix: data goes to a fresh version
folder first, then a small marker naming the version appears in one rename.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def object_store_uri(uri: str) -> str:
    """``uri`` with Hadoop's names of the S3 scheme (``s3a``, ``s3n``) as pyarrow's ``s3``."""
    scheme, mark, rest = uri.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri


def filesystem(uri: str):
    """``(pyarrow FileSystem, path)`` for a local path or a URI with a scheme."""
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(object_store_uri(uri))


def exists(uri: str) -> bool:
    from pyarrow import fs

    f, p = filesystem(uri)
    return f.get_file_info(p).type != fs.FileType.NotFound


def write_text_atomically(uri: str, text: str) -> None:
    """Write a small file so readers see the old content or the new, never a part."""
    f, p = filesystem(uri)
    f.create_dir(p.rsplit("/", 1)[0], recursive=True)
    tmp = f"{p}.{uuid.uuid4().hex}.tmp"
    with f.open_output_stream(tmp) as out:
        out.write(text.encode("utf-8"))
    f.move(tmp, p)


def read_text(uri: str) -> str | None:
    f, p = filesystem(uri)
    if not exists(uri):
        return None
    with f.open_input_stream(p) as inp:
        return inp.read().decode("utf-8")


def mark_done(run_dir: str, step: str, **payload) -> None:
    """Record that ``step`` of a run completed, with a small JSON payload."""
    write_text_atomically(f"{run_dir}/_done/{step}.json", json.dumps(payload))


def completed(run_dir: str, prefix: str) -> list[dict]:
    """Payloads of every completed step whose name starts with ``prefix``."""
    from pyarrow import fs

    f, root = filesystem(f"{run_dir}/_done")
    if f.get_file_info(root).type == fs.FileType.NotFound:
        return []
    out = []
    for info in f.get_file_info(fs.FileSelector(root)):
        if info.base_name.startswith(prefix) and info.base_name.endswith(".json"):
            with f.open_input_stream(info.path) as inp:
                out.append(json.loads(inp.read().decode("utf-8")))
    return out


def done(run_dir: str, step: str) -> dict | None:
    """The payload of a completed step, or ``None`` when it has not completed."""
    text = read_text(f"{run_dir}/_done/{step}.json")
    return None if text is None else json.loads(text)


VERSIONS = "_versions"


def publish_version(df: DataFrame, base: str, fmt: str = "parquet", **write_options) -> str:
    """Write ``df`` as a new version of the table at ``base`` and switch readers to it.

    The data goes to a fresh folder first; the version becomes current when
    its marker appears in ``_versions``, in one atomic step. Nothing is
    replaced or deleted: older versions stay readable until someone removes
    them.
    """
    version = f"v{time.time_ns():020d}"
    df.write.format(fmt).options(**write_options).mode("errorifexists").save(
        f"{base}/{version}"
    )
    write_text_atomically(f"{base}/{VERSIONS}/{version}", version)
    return version


def current_version(base: str) -> str | None:
    """The newest published version of the table at ``base``."""
    from pyarrow import fs

    f, root = filesystem(f"{base}/{VERSIONS}")
    if f.get_file_info(root).type == fs.FileType.NotFound:
        return None
    names = [
        i.base_name
        for i in f.get_file_info(fs.FileSelector(root))
        if i.base_name.startswith("v") and not i.base_name.endswith(".tmp")
    ]
    return max(names) if names else None


def read_current(spark: SparkSession, base: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The table at ``base`` as of its current version."""
    version = current_version(base)
    if version is None:
        raise FileNotFoundError(f"no published version under {base}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{base}/{version}")


@dataclass(frozen=True)
class CommittedTable:
    """A table filled in named parts, each committed exactly once.

    A part is written to a fresh folder and then committed by a marker that
    names the folder. Appending a part that is already committed does
    nothing; an attempt that died before its marker leaves a folder no reader
    looks at, and the retry writes a new one. Readers take only committed
    folders, so every part counts once, a crash inside an append never shows
    partial rows, and no file is ever replaced or deleted.
    """

    path: str

    def append_part(self, df: DataFrame, part: str) -> bool:
        """Write and commit ``part``; ``False`` when it was already committed."""
        if done(self.path, part) is not None:
            return False
        folder = f"{self.path}/{part}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        mark_done(self.path, part, folder=folder)
        return True

    def read(self, spark: SparkSession, schema=None, prefix: str = "") -> DataFrame:
        """The committed parts (those whose name starts with ``prefix``)."""
        folders = sorted(m["folder"] for m in completed(self.path, prefix))
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no committed part under {self.path}")
            return spark.createDataFrame([], schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(*folders)
