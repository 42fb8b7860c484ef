"""Predefined corpus queries with the signature ``(spark, tables_dir) -> DataFrame``, and their configuration.

The queries read the tables ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings``, each
stored as ``<name>.parquet``, and report digests where an operator returns full texts.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.llm.chat import audit_formatting
from boardpress.llm.exact_dedup import DigestIndex
from boardpress.llm.html.extraction import extract_main_text, stock_content_model
from boardpress.llm.language_model import fit_language_model, score_texts
from boardpress.llm.mixing import MixtureConfig, build_mixture_schedule
from boardpress.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from boardpress.llm.neighbours import VectorIndex
from boardpress.llm.repeated_spans import remove_repeated_spans
from boardpress.llm.sentence_pieces import encode_pieces
from boardpress.llm.token_counts import count_tokens
from boardpress.llm.toxicity import fit_toxicity, score_toxicity
from boardpress.llm.vocabularies import vocabulary_path
from boardpress.llm.whitening import whiten
from boardpress.sources.scratch import temporary_folder
from boardpress.sources.warehouse import Warehouse

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048

# Source numbers for each domain.
_DOMAIN_SOURCES = {
    "web": range(0, 10),
    "books": range(10, 15),
    "news": range(15, 18),
    "science": range(18, 20),
}
STANDARD_MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for source_id in source_ids
    },
    domain_weights={"web": 45, "books": 25, "news": 15, "science": 15, "other": 5},
    language_weights={"en": 50, "de": 18, "fr": 18, "es": 14},
    share=0.8,
    max_epochs=3,
)

EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       digest AS text_sha256
FROM digests
WINDOW copies AS (PARTITION BY digest)
"""


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return Warehouse(spark, tables_dir).dealt_out("documents", "doc_id")


def is_held_out(n_folds: int = 5, fold: int = 0) -> Column:
    """Return a predicate that is true if ``doc_id`` is in the evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training labels, excluding the held-out fold."""
    return Warehouse(spark, tables_dir).as_stored("labels").filter(~is_held_out())


def temporary_digest_index(spark: SparkSession) -> AbstractContextManager[DigestIndex]:
    """Return a context manager for an empty index. Its directory is removed when the Spark application ends."""
    return closing(DigestIndex(spark, temporary_folder(spark, "digests")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    with temporary_digest_index(spark) as index:
        return index.add(read_documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(
        Warehouse(spark, tables_dir).dealt_out("pages", "page_id"),
        stock_content_model(),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and return per-document removal statistics."""
    return remove_repeated_spans(
        read_documents(spark, tables_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of each document with a model trained without the held-out labels."""
    docs = read_documents(spark, tables_dir)
    scores = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, tables_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the standard mixture schedule, with one row per use of a document."""
    return build_mixture_schedule(
        read_documents(spark, tables_dir), STANDARD_MIXTURE_CONFIG
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, tables_dir), vocabulary_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    return compute_piece_digests(read_documents(spark, tables_dir)).drop("ids")


def compute_piece_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``, returning ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids``."""
    return encode_pieces(docs, vocabulary_path(PIECE_MODEL), round_trip=True).select(
        "doc_id",
        F.expr("length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def formatted_conversations(
    spark: SparkSession, tables_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Return round-trip digests of each formatted conversation. ``extra_turns`` is unioned with the table first."""
    turns = (
        Warehouse(spark, tables_dir)
        .as_stored("conversations")
        .select("conv_id", "turn", "role", "text")
    )
    return audit_formatting(
        turns if extra_turns is None else turns.unionByName(extra_turns)
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share 85% of their three-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, tables_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50. Ids must be unique."""
    embeddings = Warehouse(spark, tables_dir).as_stored("embeddings")
    index = VectorIndex(embeddings, unique_ids=True)
    return index.search(
        embeddings.filter(F.col("vec_id") % 50 == 0), k=5, visits=index.calibrate(k=5)
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a seventh of the corpus held out."""
    docs = read_documents(spark, tables_dir)
    held_out = is_held_out(n_folds=7, fold=2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's first four whitened coordinates, one per row. Duplicates count once in the fit."""
    vectors = whiten(
        Warehouse(spark, tables_dir).as_stored("embeddings"), n_components=4, scale=256
    )
    return vectors.select(
        "*", F.posexplode("whitened").alias("at", "coordinate")
    ).selectExpr(
        "vec_id",
        "at + 1 AS component",
        "n",
        "deviation",
        "coordinate AS whitened",
        "explained[at] AS explained",
        "identity_error",
    )
