"""Turn raw documents into token IDs: filter toxic text, drop exact and near duplicates, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables, and processes
the full output of the previous stage. Every stage but the last preserves its input columns, regardless
of their names. Null text is treated as empty, and every stage accepts an empty table. Very long
documents are processed in full and never truncated.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from boardpress.llm import plans
from boardpress.llm.mixing import mix_sources
from boardpress.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from boardpress.llm.toxicity import drop_toxic, fit_toxicity
from boardpress.sources.scratch import materialize

# Use a single epoch so mixing does not reintroduce duplicates after deduplication.
RECIPE = replace(plans.STANDARD_MIXTURE_CONFIG, max_epochs=1)

ARROW_BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, since workers are reused across stages.

    Stage results are evaluated lazily by the caller, so the setting is session-wide and is not restored.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the ``labels`` table.

    Duplicate rows are kept or dropped together. One toxic passage is enough to drop a document of any length.
    """
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, plans.training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping a single row with the largest ID."""
    with plans.temporary_digest_index(spark) as index:
        return index.deduplicate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, using 80% similarity on five-word shingles.

    Duplicate rows are kept once. Documents with no words never match and are all kept.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the mixture weights in ``RECIPE``, excluding documents with no words.

    Duplicate rows each count towards the budget and are kept or dropped together.
    """
    return mix_sources(docs, RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs, with digests of the IDs and the decoded text.

    Duplicate rows are encoded separately. Empty text produces only the BOS and EOS IDs.
    """
    _limit_arrow_batch_size(spark)
    return plans.compute_piece_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = plans.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
