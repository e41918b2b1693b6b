"""Prebuilt jobs that run each operator on a full table and report the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmill.llm import recipe
from inkmill.llm.embedding_dedup import EmbeddingDeduplicator
from inkmill.llm.language import LanguageModel
from inkmill.llm.near_dedup import MinHashDeduplicator
from inkmill.llm.packing import pack
from inkmill.llm.pivot_search import quantize, top_k
from inkmill.llm.recipe import read_corpus
from inkmill.llm.secret_scan import RANDOM, SecretScanner
from inkmill.llm.sharding import assign_shards
from inkmill.llm.substring_dedup import remove_duplicate_substrings
from inkmill.llm.text import sanitize_text
from inkmill.sources.workspace import Workspace


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and run it on all of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_corpus(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and report the audited recall."""
    result = EmbeddingDeduplicator(min_cosine).find(
        read_corpus(spark, data_dir, "embeddings")
    )
    return result.vectors.withColumn(
        "audited_recall", F.lit(result.least_recall).cast("double")
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources according to their weights and report the words used from each document."""
    return recipe.plan_source_mix(read_corpus(spark, data_dir)).usage()


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages that appear in earlier documents and summarize each remaining text."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir), window).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents whose word-shingle similarity is at least 80%."""
    return MinHashDeduplicator(shingle_words).components(read_corpus(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into sequences and report each chunk's position and checksum."""
    chunks = recipe.tokenize_documents(read_corpus(spark, data_dir), tokenizer_dir)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        recipe.SEQUENCE_TOKENS,
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top ``k`` matches for each embedding whose id is divisible by ``query_every``.

    Vector components are first quantized to steps of 1/256.
    """
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's secret spans, counts by kind, and a digest of known-pattern spans."""

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span.kind == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    pattern_spans = F.filter("secrets", lambda span: span.kind != RANDOM)
    return (
        SecretScanner(tokenizer_dir=tokenizer_dir)
        .scan(read_corpus(spark, data_dir))
        .select(
            "doc_id",
            count_secrets("assign"),
            count_secrets("access"),
            count_secrets("hex"),
            F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
            serialize_spans(F.col("secrets")).alias("spans"),
            count_secrets(RANDOM),
        )
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on ``labels``, grade all documents, and flag the likely clean ones."""
    docs = read_corpus(spark, data_dir)
    model = recipe.train_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    return model.grade(docs, recipe.CLEAN).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    workspace = Workspace.fresh(spark, "balanced-shards")
    texts = read_corpus(spark, data_dir).select(
        "doc_id", sanitize_text().cast("binary").alias("text")
    )
    doc_stats = workspace.write(
        "measured",
        texts.selectExpr(
            "doc_id",
            "octet_length(text) + 1L AS size",
            "crc32(text) AS text_crc32",
            "unhex(sha2(text, 256)) AS digest",
        ),
    )
    return assign_shards(
        doc_stats, "digest", "size", n_shards, workspace.root
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
