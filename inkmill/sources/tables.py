"""Input table schemas and readers. Each table is a file or folder ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from inkmill.sources.workspace import Workspace

# Session settings that limit how much backlog a trigger reads. The file limit takes precedence.
FILES_PER_TRIGGER_SETTING = "spark.inkmill.filesPerTrigger"
BYTES_PER_TRIGGER_SETTING = "spark.inkmill.bytesPerTrigger"
DEFAULT_TRIGGER_BYTES_PER_CORE = 128 << 20

SCHEMAS = {
    # Labelled dataset of flattened images with raw pixel values.
    "digit_samples": "sample_id BIGINT, split STRING, pixels ARRAY<INT>, label INT",
    # Images as matrices of arbitrary numbers, before the cast to bytes.
    "image_grids": "grid_id BIGINT, grid ARRAY<ARRAY<DOUBLE>>, label INT",
    # Normalised images with their batch number.
    "training_rows": "row_id BIGINT, batch_no INT, split STRING, image ARRAY<DOUBLE>, label INT",
    # Binary files delivered to data folders. Rows with the same file_id are duplicates.
    "idx_files": (
        "file_id BIGINT, folder_id BIGINT, file_name STRING, modified_at TIMESTAMP, "
        "file_bytes BINARY"
    ),
    # Raw lines received by the trainer. Rows with the same message_id are duplicates.
    "stream_messages": (
        "message_id BIGINT, sender_id BIGINT, split STRING, received_at TIMESTAMP, payload STRING"
    ),
    # Predictions logged by earlier runs. Rows with the same entry_id are duplicates.
    "prediction_log": (
        "entry_id BIGINT, run_id BIGINT, batch_id BIGINT, sample_id BIGINT, label INT, "
        "prediction INT, cluster_no INT, logged_at TIMESTAMP"
    ),
    # Configuration of those runs.
    "trainer_runs": (
        "run_id BIGINT, model_kind STRING, split STRING, batch_size INT, "
        "model_params STRUCT<loss: STRING, penalty: STRING, n_estimators: INT, max_depth: INT, "
        "n_clusters: INT>, started_at TIMESTAMP"
    ),
    # Stored linear classifiers, one row per model and class.
    "linear_models": "model_name STRING, class_no INT, weights ARRAY<DOUBLE>, intercept DOUBLE",
    # Stored k-means states, one row per model and center.
    "cluster_centers": "model_name STRING, cluster_no INT, center ARRAY<DOUBLE>, n_seen BIGINT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, including files added later."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that accepts new files of any age and applies the session's rate limit."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_trigger := spark.conf.get(FILES_PER_TRIGGER_SETTING, None):
        return reader.option("maxFilesPerTrigger", files_per_trigger)
    default_bytes = (
        DEFAULT_TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    bytes_per_trigger = spark.conf.get(BYTES_PER_TRIGGER_SETTING, str(default_bytes))
    return reader.option("maxBytesPerTrigger", bytes_per_trigger)


def read_model(
    spark: SparkSession, data_dir: str, table: str, name_or_path: str
) -> DataFrame:
    """Read a saved model from its path, or else look it up by ``model_name`` in ``table``."""
    if "/" in name_or_path and Workspace(spark, name_or_path).is_complete("."):
        return spark.read.parquet(name_or_path)
    model_df = read_table(spark, data_dir, table).filter(
        F.col("model_name") == name_or_path
    )
    if model_df.isEmpty():
        raise ValueError(
            f"{name_or_path!r} is neither a saved model nor a name in {table}"
        )
    return model_df.drop("model_name")
