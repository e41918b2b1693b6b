"""Write files with custom names and content directly from Spark tasks.

Spark's built-in writers control file naming and framing, which rules out formats such as IDX.
Here, a file's name and content depend only on its rows, and it is committed by a rename. Task
retries and job reruns are therefore idempotent, and readers never see a partially written file.
"""

import os
import posixpath
import re
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.sources.workspace import Workspace

# Name of the table that lists a set of output files and is stored alongside them.
MANIFEST = "manifest"


def put_file(uri: str, content: bytes, mtime: float | None = None) -> None:
    """Create or overwrite the file at a fully qualified URI, creating parent folders as needed.

    ``mtime`` sets the modification time on mounted file systems; object stores set their own.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    filesystem.create_dir(folder, recursive=True)
    # Spark's readers skip names that start with a dot.
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if mtime and isinstance(filesystem, fs.LocalFileSystem):
        os.utime(temp_path, (mtime, mtime))
    filesystem.move(temp_path, path)


def list_files(folder: Workspace, pattern: str = "*") -> DataFrame:
    """List files recursively, returning Spark's ``binaryFile`` columns and a ``relative`` path."""
    reader = folder.spark.read.format("binaryFile")
    files = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        folder.root
    )
    return files.withColumn("relative", F.expr(f"substr(path, {len(folder.root) + 2})"))


@dataclass(frozen=True)
class PlannedFiles:
    """Files that are written lazily, when ``listing`` is evaluated.

    ``names`` holds their paths relative to ``folder``. ``naming`` is a regular expression that
    matches every path this type of job could write.
    """

    folder: Workspace
    naming: str
    names: DataFrame
    listing: DataFrame

    def write(self, out: Workspace) -> DataFrame:
        """Write or overwrite the files, then save and return the listing as the ``out`` manifest.

        Jobs never delete files, so readers could mistake stale files from an earlier run for
        current output. If any would remain, raise ``FileExistsError`` before writing anything.
        """
        if self.folder.exists("."):
            existing = list_files(self.folder).filter(
                F.col("relative").rlike(f"^{self.naming}$")
            )
            if (
                stale_file := existing.select("relative")
                .subtract(self.names.distinct())
                .first()
            ):
                raise FileExistsError(
                    f"{self.folder.root} holds files of an earlier run that this one would not "
                    f"replace, such as {stale_file[0]}; remove them or choose another output folder"
                )
        return out.write(MANIFEST, self.listing)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
