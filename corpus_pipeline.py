"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's ``docs``. All stages but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.llm import recipe
from inkmill.llm.near_dedup import MinHashDeduplicator
from inkmill.llm.packing import pack
from inkmill.llm.secret_scan import SecretScanner
from inkmill.sources.workspace import Workspace


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on ``labels`` and drop documents it classifies as junk or toxic."""
    model = recipe.train_quality_model(
        docs, recipe.read_corpus(spark, sf_dir, "labels")
    )
    return model.select(docs, recipe.CLEAN)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingle similarity >= 80%)."""
    return MinHashDeduplicator().drop(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder, without dropping any documents."""
    return _with_char_count(SecretScanner().redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, returning one row per sampled copy."""
    return _with_char_count(recipe.plan_source_mix(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    return pack(recipe.tokenize_documents(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_clean),
    ("near_dedup", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to a new directory named after it."""
    workspace = Workspace.for_job(spark, "corpus-pipeline", output_dir)
    docs = recipe.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = workspace.read(name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))
