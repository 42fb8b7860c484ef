"""Token counting without materializing token sequences.

A tokenizer first splits a text into *pre-tokens*, roughly words, and then tokenizes each one
independently. The expensive subword tokenization therefore runs once per distinct pre-token in the
corpus, and a document's token count is the sum of those counts weighted by term frequency.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, filterfalse, repeat
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boardpress.llm.sentence_pieces import PieceModel
from boardpress.llm.tables import select_keyed_texts, collect_most_frequent, stage
from boardpress.llm.tasks import map_rows, cache_per_worker, slice_batches
from boardpress.llm.vocabularies import read_vocabulary
from boardpress.llm.words import cut_at_spaces

# A task flushes its pre-token counter once it reaches this many entries.
_MAX_COUNTER_ENTRIES = 600_000

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 0x100 + rank for rank, byte in enumerate(_UNPRINTABLE_BYTES)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Pipeline steps of the common tokenizers that lowercase text and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Equivalent to those steps for ASCII and precomposed Latin letters, where all Unicode versions agree.
_LATIN_PRE_TOKEN_PATTERN = re.compile(
    r"[a-zß-öø-ž]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\t\n\r a-zß-öø-ž0-9]+"
)
_NON_LATIN_PATTERN = re.compile(r"[^\t\n\r -~À-ÖØ-öø-įı-ž]")


class JsonTokenizer:
    """Exposes the pre-tokenization and subword tokenization stages of a ``tokenizers`` file separately."""

    def __init__(self, tokenizer_bytes: bytes):
        self._library = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenize = self._library.model.tokenize
        spec = json.loads(tokenizer_bytes)
        normalizer = spec["normalizer"] or {}
        pre_tokenizer = spec["pre_tokenizer"] or {}
        for token in spec["added_tokens"]:
            if (
                token["single_word"]
                or token["lstrip"]
                or token["rstrip"]
                or (token["normalized"] and normalizer)
            ):
                raise ValueError(
                    f"The added token {token['content']!r} depends on its context."
                )
        self._added = {token["content"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._find_added = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self._is_byte_level = '"ByteLevel"' in json.dumps(pre_tokenizer)
        self._drops_spaces = (
            normalizer.get("normalizers") == _WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
        )

    def segments(self, text: str) -> Iterator[str]:
        """Return a text's pre-tokens in no particular order. Each special token is a single pre-token."""
        return chain.from_iterable(self._lists_of_segments(text))

    def count_pieces(self, segment: str) -> int:
        """Return the number of tokens in one pre-token."""
        if segment in self._added:
            return 1
        if self._is_byte_level:
            segment = segment.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        return len(self._tokenize(segment))

    def _lists_of_segments(self, text: str) -> Iterator[list[str]]:
        parts = self._find_added.split(text)
        yield parts[1::2]
        if not self._drops_spaces:
            yield from map(self._cut_by_library, filter(None, parts[::2]))
            return
        for chunk in chain.from_iterable(map(cut_at_spaces, parts[::2])):
            if _NON_LATIN_PATTERN.search(chunk):
                words = chunk.split(" ")
                yield self._cut_by_library(
                    " ".join(filter(_NON_LATIN_PATTERN.search, words))
                )
                chunk = " ".join(filterfalse(_NON_LATIN_PATTERN.search, words))
            yield _LATIN_PRE_TOKEN_PATTERN.findall(chunk.lower())

    def _cut_by_library(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        if self._library.pre_tokenizer is None:
            return [text]
        segments = [
            segment for segment, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]
        if self._is_byte_level:
            return [
                segment.translate(_UNICODE_TO_BYTE).encode("latin-1").decode()
                for segment in segments
            ]
        return segments


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_frequent: int = 500_000
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` per row, using a ``.json`` or SentencePiece ``.model`` tokenizer.

    No BOS, EOS or other special tokens are added, and long texts are not truncated. Null and empty
    texts count as 0. Null ids and duplicate rows are preserved. The most frequent pre-tokens are hot
    join keys, so up to ``max_frequent`` of them are broadcast and joined map-side. The rest go through
    a shuffle join. The choice of ``max_frequent`` does not affect the counts.
    """
    spark = docs.sparkSession
    tokenizer_bytes = read_vocabulary(spark, tokenizer_path)
    tokenizer_cls = PieceModel if tokenizer_path.endswith(".model") else JsonTokenizer
    get_tokenizer = cache_per_worker(spark, lambda: tokenizer_cls(tokenizer_bytes))
    texts = select_keyed_texts(docs).select(
        "key.*", F.octet_length("text").cast("long").alias("n_bytes"), "text"
    )

    vocabulary = stage(_build_vocabulary(texts, get_tokenizer))
    term_counts = _count_pre_tokens_per_doc(
        texts,
        get_tokenizer,
        collect_most_frequent(vocabulary, "segment", max_frequent).drop_columns("uses"),
    )
    joined = term_counts.join(
        vocabulary.select("segment", "n_pieces"), "segment", "left"
    )
    doc_totals = joined.groupBy("doc_id", "text_hash").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.count("n_bytes").alias("n_rows"),
        F.sum(F.coalesce("subtotal", F.col("uses") * F.col("n_pieces"))).alias("total"),
    )
    with_duplicates = doc_totals.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return with_duplicates.selectExpr(
        "doc_id", "n_bytes", "total DIV n_rows AS n_tokens"
    )


def _build_vocabulary(texts: DataFrame, get_tokenizer: Callable) -> DataFrame:
    """Return ``segment, uses, n_pieces`` for each distinct pre-token in the corpus."""

    def count_pre_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slice_batches(batches, "text"):
            counts.update(
                chain.from_iterable(
                    map(get_tokenizer().segments, batch["text"].to_pylist())
                )
            )
            if len(counts) >= _MAX_COUNTER_ENTRIES:
                yield pa.record_batch(
                    {"segment": list(counts), "uses": list(counts.values())}
                )
                counts.clear()
        if counts:
            yield pa.record_batch(
                {"segment": list(counts), "uses": list(counts.values())}
            )

    def add_piece_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = map(
                get_tokenizer().count_pieces,
                batch["segment"].to_numpy(zero_copy_only=False),
            )
            yield batch.append_column("n_pieces", pa.array(counts, pa.int64()))

    partial_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "segment string, uses long"
    )
    total_counts = partial_counts.groupBy("segment").agg(F.sum("uses").alias("uses"))
    return total_counts.mapInArrow(
        add_piece_counts, "segment string, uses long, n_pieces long"
    )


def _count_pre_tokens_per_doc(
    texts: DataFrame, get_tokenizer: Callable, frequent: pa.Table
) -> DataFrame:
    """For each document, emit a ``uses`` row per rare pre-token and one token ``subtotal`` row for the rest."""
    get_piece_counts = cache_per_worker(
        texts.sparkSession,
        lambda: dict(
            zip(
                frequent["segment"].to_numpy(), frequent["n_pieces"].to_numpy().tolist()
            )
        ),
    )

    def compute_term_frequencies(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *doc_fields, text in rows:
            counts, piece_counts = (
                Counter(get_tokenizer().segments(text)),
                get_piece_counts(),
            )
            subtotal = sum(
                map(mul, map(piece_counts.get, counts, repeat(0)), counts.values())
            )
            rare_segments = list(filterfalse(piece_counts.__contains__, counts))
            yield *doc_fields, subtotal, rare_segments, [
                counts[segment] for segment in rare_segments
            ]

    schema = "doc_id long, text_hash long, n_bytes long, subtotal long, rare array<string>, uses array<long>"
    # Subtotal rows need no join match. The salted placeholder key only spreads them out to avoid skew.
    salted_key = F.concat_ws(
        "", F.lit("#"), F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1 << 20))
    )
    exploded = map_rows(texts, compute_term_frequencies, schema).select(
        "*", F.posexplode(F.array_prepend("rare", salted_key)).alias("at", "segment")
    )
    is_subtotal_row = F.col("at") == 0
    return exploded.select(
        "doc_id",
        "text_hash",
        "segment",
        F.get("uses", F.col("at") - 1).alias("uses"),
        F.when(is_subtotal_row, F.col("n_bytes")).alias("n_bytes"),
        F.when(is_subtotal_row, F.col("subtotal")).alias("subtotal"),
    )
