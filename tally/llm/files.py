"""Files of formats that Spark doesn't write, in the shared work folder.

Tasks write each file under a name of their own and report it in their rows, so
only files of tasks that succeeded are ever read. Folders are URIs that pyarrow's
filesystems open, such as ``file:``, ``hdfs:``, ``s3:`` and ``gs:``.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tally.sources.workdir import new_work_dir


def _opened(uri: str) -> tuple[FileSystem, str]:
    # Spark also accepts file:/folder, with one slash.
    return FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def create_file(folder: str, ending: str) -> tuple[str, pa.NativeFile]:
    """Opens a new file for writing: its URI and stream. No two calls share a name."""
    files, path = _opened(folder)
    files.create_dir(path, recursive=True)
    context = TaskContext.get()
    name = f"{context.partitionId() if context else 0:06d}-{uuid.uuid4().hex}{ending}"
    return f"{folder.rstrip('/')}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Opens a file for reading any of its ranges."""
    files, path = _opened(uri)
    return files.open_input_file(path)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """Runs a plan whose tasks write files, and returns its stored rows.

    Reading them again never runs the tasks again.
    """
    folder = new_work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
