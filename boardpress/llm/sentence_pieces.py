"""SentencePiece encoding and decoding for BPE models, using a backtracking search.

A sequence of pieces is a valid encoding if and only if re-running BPE on each adjacent pair yields
that same pair, so the encoder does not need to replay the merges over the whole text. It takes the
longest matching piece, tries shorter ones until one is compatible with the previous piece, and
backtracks if none is. Each prefix has only one encoding, so dead-end positions are recorded in a
bitset and never revisited, which keeps the search linear.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.llm.tables import sanitize_text
from boardpress.llm.tasks import map_rows, cache_per_worker
from boardpress.llm.vocabularies import read_vocabulary
from boardpress.llm.words import cut_at_spaces

_SPACE_MARKER = "▁"
# Pieces never span segment boundaries, so each segment can be encoded independently.
_SEGMENT_PATTERN = re.compile(r" *[^ \n]+| +|\n")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_MEMO_ENTRIES = 340_000
_MAX_CACHE_KEY_CHARS = 40


class _BoundedCache(dict):
    """A bounded cache for short keys. When full, it evicts the newer half, since frequent keys appear early."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_CHARS:
            if len(self) >= _MEMO_ENTRIES:
                for _ in range(_MEMO_ENTRIES // 2):
                    self.popitem()
            self[key] = value
        return value


class PieceModel:
    """Encoder and decoder for one model file. Token IDs are packed as little-endian unsigned 32-bit integers.

    The ``sentencepiece`` library is only used to load and validate the model. It must be a BPE model
    with byte fallback and no normalisation other than a leading space; any other model is rejected.
    """

    def __init__(self, model_file: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        for token_id in range(len(processor)):
            piece, packed_id = processor.id_to_piece(token_id).replace(
                _SPACE_MARKER, " "
            ), struct.pack("<I", token_id)
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = packed_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._scores[piece], self._ids[piece] = (
                    processor.get_score(token_id),
                    packed_id,
                )
        self._surfaces = np.array(surfaces, object)
        self._is_control = np.array([not surface for surface in surfaces])
        self._opens_word = {
            packed_id for piece, packed_id in self._ids.items() if piece[0] == " "
        }
        self._begin, self._end = (
            struct.pack("<I", n) if n >= 0 else b""
            for n in (processor.bos_id(), processor.eos_id())
        )

        # Match against reversed text, so matches ending at a position are the pieces that start there.
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in self._ids:
            self._matcher.add_word(piece[::-1], piece)
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._next_shorter[piece] = next(
                (p for p in prefixes if p in self._ids or len(p) == 1), None
            )
        self._matcher.make_automaton()
        self._joined = {
            piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)
        }
        self._fits, self._encoded = _BoundedCache(
            self._survives_merging
        ), _BoundedCache(self._encode_segment)
        self._refuse_other_kinds(processor)

    def segments(self, text: str) -> Iterator[str]:
        """Prepend a space and split the text into segments that can be encoded independently."""
        prefixed_text = " " + text.replace(_SPACE_MARKER, " ") if text else ""
        return chain.from_iterable(
            map(_SEGMENT_PATTERN.findall, cut_at_spaces(prefixed_text))
        )

    def count_pieces(self, segment: str) -> int:
        """Return the number of tokens in a segment."""
        return len(self._encode_segment(segment)) // 4

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs, wrapped in the BOS and EOS IDs."""
        return (
            self._begin
            + b"".join(map(self._encoded.__getitem__, self.segments(text)))
            + self._end
        )

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed token IDs. Each fallback byte outside a valid UTF-8 sequence becomes U+FFFD."""
        ids = np.frombuffer(packed_ids, "<u4")
        boundaries = [-1, *np.flatnonzero(self._is_control[ids]).tolist(), len(ids)]
        runs = [
            ids[start + 1 : stop]
            for start, stop in pairwise(boundaries)
            if stop > start + 1
        ]
        text = "".join(map(self._decode_run, runs))
        return text[1:] if runs and runs[0][:1].tobytes() in self._opens_word else text

    def _decode_run(self, ids: np.ndarray) -> str:
        data = b"".join(
            b"".join(self._surfaces[ids[i : i + 4096]].tolist())
            for i in range(0, len(ids), 4096)
        )
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub(
                "\ufffd", data.decode(errors="surrogateescape")
            )

    def _encode_segment(self, segment: str) -> bytes:
        # If the last character (e.g. a comma) cannot merge with the previous one, reuse the cached prefix.
        if (
            1 < len(segment) <= _MAX_CACHE_KEY_CHARS
            and segment[-2:] not in self._joined
        ):
            return self._encoded[segment[:-1]] + self._encoded[segment[-1]]
        ids = self._ids
        return b"".join(
            [
                ids.get(piece) or self._spelled_out(piece)
                for piece in self._search(segment)
            ]
        )

    def _spelled_out(self, character: str) -> bytes:
        return b"".join([self._byte_ids[byte] for byte in character.encode()])

    def _search(self, segment: str) -> list[str]:
        """Split a segment into pieces. Each out-of-vocabulary character becomes its own piece."""
        is_valid_pair = self._fits
        next_shorter = self._next_shorter.get
        # Positions are offsets from the end. Matches at each position are returned longest first.
        longest_matches = dict(reversed(list(self._matcher.iter(segment[::-1]))))
        dead_ends = bytearray(len(segment) // 8 + 1)
        pieces, pos = [""], len(segment)
        while pos:
            piece = longest_matches.get(pos - 1) or segment[-pos]
            while (
                dead_ends[(next_pos := pos - len(piece)) >> 3] >> (next_pos & 7) & 1
                or not is_valid_pair[pieces[-1], piece]
            ):
                while not (piece := next_shorter(piece)):
                    dead_ends[pos >> 3] |= 1 << (pos & 7)
                    piece = pieces.pop()
                    pos += len(piece)
            pieces.append(piece)
            pos = next_pos
        return pieces[1:]

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE (highest score first, leftmost on ties) reproduces the pair from its characters."""
        symbols = list(pair[0] + pair[1])
        get_score = self._scores.get
        no_merge = float("-inf")
        merge_scores = [
            get_score(a + b, no_merge) for a, b in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], no_merge)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
        return symbols == [piece for piece in pair if piece]

    def _refuse_other_kinds(
        self, processor: sentencepiece.SentencePieceProcessor
    ) -> None:
        sample = "  Unbelievably ﬁne  tokenisation,\té Ａ 1234\n"
        if (
            len(self._byte_ids) < 256
            or not all(map(_SEGMENT_PATTERN.fullmatch, self._ids))
            or self.encode(sample)
            != self._begin
            + np.array(processor.encode(sample), "<u4").tobytes()
            + self._end
        ):
            raise ValueError(
                "Only merge-type models with byte fallback and no normalisation are supported."
            )


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenise each row into ``doc_id, ids`` without a shuffle. See ``PieceModel`` for the packed ID format.

    Null or empty text yields only the BOS and EOS IDs, and long text is never truncated.
    Null document IDs and duplicate rows are preserved. With ``round_trip``, the token IDs are also
    decoded in the same pass into a ``decoded`` column.
    """
    get_model = _make_model_getter(docs.sparkSession, model_path)

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = get_model().encode(text)
            yield (
                (doc_id, ids, get_model().decode(ids)) if round_trip else (doc_id, ids)
            )

    schema = "doc_id long, ids binary" + (", decoded string" if round_trip else "")
    return map_rows(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
        encode_partition,
        schema,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` to ``doc_id, text``. Null ``ids`` yield empty text; out-of-range IDs raise an error."""
    get_model = _make_model_getter(encoded.sparkSession, model_path)

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, get_model().decode(ids or b"")) for doc_id, ids in rows)

    return map_rows(
        encoded.select(F.col("doc_id").cast("long"), "ids"),
        decode_partition,
        "doc_id long, text string",
    )


def _make_model_getter(
    spark: SparkSession, model_path: str
) -> Callable[[], PieceModel]:
    model_file = read_vocabulary(spark, model_path)
    return cache_per_worker(spark, lambda: PieceModel(model_file))
