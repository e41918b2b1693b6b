"""Corpus tables and settings shared by the built-in jobs and the pipeline."""

from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.llm.mixing import MixPlan, mix_sources
from inkmill.llm.quality import QualityModel
from inkmill.llm.tokens import tokenize_pieces

SEQUENCE_TOKENS = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Document grades, from worst to best. Every insult lowers a text's score further, so toxic must be
# the lowest grade, whose score range has no lower bound.
TOXIC, JUNK, CLEAN = range(3)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model with three grades: toxic, non-toxic junk, and clean.

    A null ``toxic`` is treated as non-toxic. If ``quality`` is also null, the label is ignored.
    """
    quality = F.col("quality")
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when(quality == 1, CLEAN)
    )
    return QualityModel.fit(
        docs, labels.select("doc_id", grade.alias("grade")), n_grades=CLEAN + 1
    )


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the corpus's word count, source weights cycling 1, 2, 3, and up to 3 epochs."""
    return mix_sources(
        docs, lambda sources: list(islice(cycle((1, 2, 3)), len(sources)))
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks of token ids that each fit in one sequence."""
    return tokenize_pieces(
        docs,
        VOCABULARY_FILE,
        EOS_TOKEN_ID,
        SEQUENCE_TOKENS,
        by_word=True,
        tokenizer_dir=tokenizer_dir,
    )
