"""Directories on shared storage where jobs store their tables."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One row can hold a whole file, sheet or tree ensemble. These options stop Parquet from buffering
# hundreds of such rows on write, and Spark from decoding that many at once on read.
WIDE_ROW_OPTIONS = {"parquet.page.size.row.check.min": 1, "parquet.block.size": 8 << 20}


class Workspace:
    """A directory of named Parquet tables on any file system that Spark can access.

    Jobs write only to tables inside the directory; the directory itself is never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(root))
        self._files = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._files.makeQualified(root_path).toString()

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> "Workspace":
        """Return a workspace at ``output_dir``, or else a new one under ``spark.checkpoint.dir``."""
        return cls(spark, output_dir) if output_dir else cls.fresh(spark, job_name)

    @classmethod
    def fresh(
        cls, spark: SparkSession, job_name: str, parent_dir: str | None = None
    ) -> "Workspace":
        """Return a new workspace under ``parent_dir``, or else under ``spark.checkpoint.dir``."""
        parent_dir = parent_dir or f"{get_shared_dir(spark)}/inkmill"
        return cls(spark, f"{parent_dir}/{job_name}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        """Return the fully qualified path of a table or file."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Workspace":
        """Return a workspace rooted at a subdirectory."""
        return Workspace(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._hadoop_path(self.path(name)))

    def is_complete(self, name: str) -> bool:
        """Return whether the table has the ``_SUCCESS`` marker of a completed ``write``."""
        return self.exists(f"{name}/_SUCCESS")

    def mark_complete(self, name: str) -> None:
        """Add a ``_SUCCESS`` marker to a partition that was written as part of its table."""
        self.write_text(f"{name}/_SUCCESS", "")

    def partitions(self, name: str, column: str) -> list[int]:
        """List the integer values of a table's first partition column in ascending order."""
        if not self.exists(name):
            return []
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._hadoop_path(self.path(name)))
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch the listing in one JVM call; a call per partition takes seconds on a long history.
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            int(value) for value in re.findall(rf"/{column}=(-?\d+)[,}}]", listing)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._hadoop_path(self.path(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, content: str) -> None:
        """Write or overwrite a small text file without running a Spark job."""
        with closing(self._files.create(self._hadoop_path(self.path(name)))) as stream:
            stream.write(content.encode())

    def save(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write or overwrite a table."""
        self._overwrite(name, df, partition_by, "static")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write or overwrite a table and read it back, which truncates the lineage."""
        self.save(name, df, partition_by)
        return self.read(name, df.schema)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(name, df, partition_by, "dynamic")

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table yields an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return self._read_folders(name, [name], schema)

    def read_partitions(
        self, name: str, column: str, values: Iterable[int], schema: str | StructType
    ) -> DataFrame:
        """Read the given partitions of a table without listing files in the others."""
        return self._read_folders(
            name, [f"{name}/{column}={value}" for value in values], schema
        )

    def _overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .options(**WIDE_ROW_OPTIONS)
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def _read_folders(
        self, name: str, folders: list[str], schema: str | StructType
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [self.path(folder) for folder in folders if self.exists(folder)]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*paths).select(*map(quoted, schema.names))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors share for intermediate results.

    This is ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="inkmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes it once unreferenced.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows is empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
