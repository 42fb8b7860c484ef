"""Format conversations as training text that is verified to parse back into the original turns.

A template defines a small grammar. Rendered text is parsed and compared with its source, and a
turn that fails this round trip is escaped more aggressively until it passes. Text without
conflicts is therefore unchanged, and no content can inject an end-of-turn marker or spoof another role.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.llm.tables import stage_lookup, sanitize_text
from boardpress.llm.tasks import map_rows

# Conversations are partitioned across tasks in blocks of this many turn numbers.
TURNS_PER_BLOCK = 256
# A block is split into parts at turn boundaries once its text reaches this many characters.
PART_CHARS = 1 << 20

# The opening and closing turn markers for each role.
DEFAULT_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

_FORMATTED_SCHEMA = "conv_id long, block long, part int, text string, loss_spans array<struct<start: long, end: long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ChatTemplate:
    """A chat template with the grammar ``[begin] turn*``, where each turn's text is wrapped in its role's markers.

    Roles without their own markers use the fallback format ``other[0] role other[1] text other[2]``.
    Characters are escaped as decimal character references, such as ``&#91;`` for ``[``.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = DEFAULT_MARKERS,
        begin: str = "<s>",
        other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]"),
        trained_role: str = "assistant",
    ):
        self.markers = dict(markers)
        self.begin = begin
        self.other = other
        self.trained_role = trained_role
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        control_tokens = {begin, *other, *itertools.chain(*markers.values())}
        if not all(control_tokens):
            raise ValueError("A control string cannot be empty.")
        control_pattern = "|".join(
            map(
                re.escape,
                sorted(control_tokens, key=lambda token: (-len(token), token)),
            )
        )
        escapable_chars = sorted({"&", *(token[0] for token in control_tokens)})
        reference_pattern = (
            "&#(" + "|".join(str(ord(char)) for char in escapable_chars) + ");"
        )
        self._controls = re.compile(f"({control_pattern})")
        self._references = re.compile(reference_pattern)
        # Escape levels, tried in order: nothing; the first character of each control token; also the first
        # character of text that looks like a character reference; every character that could start either.
        self._conflicts = [
            None,
            re.compile(f"(?={control_pattern}).", re.DOTALL),
            re.compile(f"(?={control_pattern}|{reference_pattern}).", re.DOTALL),
            re.compile("|".join(map(re.escape, escapable_chars))),
        ]

    def render(self, turn: Turn) -> tuple[str, str, str]:
        """Return a turn's opening marker, body and closing marker, using the lowest escape level that round-trips."""
        for pattern in self._conflicts:
            role, body = (
                pattern.sub(lambda m: f"&#{ord(m[0])};", part) if pattern else part
                for part in turn
            )
            opening, closing = self.markers.get(turn.role) or (
                self.other[0] + role + self.other[1],
                self.other[2],
            )
            if self.parse(opening + body + closing) == [turn]:
                return opening, body, closing
        raise ValueError(
            "The template is ambiguous: a turn does not parse back however it is escaped."
        )

    def parse(self, text: str) -> list[Turn] | None:
        """Parse formatted text into turns, or return None if it does not match the grammar."""
        leading_text, *rest = self._controls.split(text.removeprefix(self.begin))
        tokens, turns = zip(rest[::2], rest[1::2]), []
        for control_token, content in tokens:
            if control_token in self._roles:
                role = self._roles[control_token]
                closing = self.markers[role][1]
            else:
                role = self.unescape(content)
                closing = self.other[2]
                separator, content = next(tokens, (None, ""))
                if (control_token, separator) != self.other[:2]:
                    return None
            if next(tokens, None) != (closing, ""):
                return None
            turns.append(Turn(role, self.unescape(content)))
        return None if leading_text else turns

    def unescape(self, body: str) -> str:
        """Decode the escaped characters in a turn's body."""
        return self._references.sub(lambda match: chr(int(match[1])), body)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` as ``conv_id, block, part, text, loss_spans``.

    A typical conversation produces one row. A very long one is split across tasks and rows; concatenate
    their texts in ``block, part`` order to reassemble it. ``loss_spans`` are the end-exclusive code point
    ranges that contain the trained role's text. A null role or text is treated as empty, null turn
    numbers sort last, and rows with a null ``conv_id`` form one conversation. Rows that share a turn
    number are all kept, ordered by role and text.
    """

    def format_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block, is_first_block), block_rows in itertools.groupby(
            rows, itemgetter(0, 1, 2)
        ):
            parts = _parts(
                (Turn(*row[3:]) for row in block_rows),
                template,
                template.begin if is_first_block else "",
            )
            yield from (
                (conv_id, block, part_index, *part)
                for part_index, part in enumerate(parts)
            )

    keyed = turns.select(
        _conversation_join_key(),
        _block_index(),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    first_blocks = (
        keyed.groupBy("conversation")
        .agg(F.min("block").alias("first_block"))
        .filter("first_block != 0")
    )
    flagged = keyed.join(
        stage_lookup(first_blocks), "conversation", "left"
    ).withColumns(
        {
            "conv_id": F.col("conversation.conv_id"),
            "opens": F.col("block") == F.zeroifnull("first_block"),
        }
    )
    ordered = flagged.repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", "block", "turn", "role", "text"
    )
    return map_rows(
        ordered.select("conv_id", "block", "opens", "role", "text"),
        format_blocks,
        _FORMATTED_SCHEMA,
    )


def audit_formatting(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations and compute checksums by parsing only the formatted output.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. ``turns_sha256``
    covers each parsed turn's role and text, each followed by a line feed. ``loss_sha256`` covers the
    unescaped text in the loss spans. Hashing is sequential, so the blocks of a multi-block conversation
    are shuffled to one partition and streamed. Other conversations are not shuffled again.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in itertools.groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, text, spans in parts:
                parsed = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    keyed = turns.select(_conversation_join_key(), "conv_id", "turn", "role", "text")
    multi_block_keys = stage_lookup(
        keyed.filter(_block_index() != 0).select("conversation").distinct()
    )
    single_block = format_conversations(
        keyed.join(multi_block_keys, "conversation", "left_anti"), template
    )
    digests = map_rows(single_block, compute_digests, _DIGESTS_SCHEMA)
    if multi_block_keys.isEmpty():
        return digests
    multi_block = format_conversations(
        keyed.join(multi_block_keys, "conversation", "left_semi"), template
    )
    ordered = multi_block.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return digests.union(map_rows(ordered, compute_digests, _DIGESTS_SCHEMA))


def _conversation_join_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )


def _block_index() -> Column:
    return F.coalesce(
        F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(2**63 - 1)
    ).alias("block")


def _parts(
    turns: Iterable[Turn], template: ChatTemplate, begin: str
) -> Iterator[tuple[str, list]]:
    """Yield the text and loss spans of each part of a block, verifying that the whole part round-trips."""
    turns = iter(turns)
    for first_turn in turns:
        source_turns = []
        fragments = [begin]
        spans = []
        length = len(begin)
        for turn in itertools.chain([first_turn], turns):
            opening, body, closing = template.render(turn)
            if turn.role == template.trained_role:
                spans.append((length + len(opening), length + len(opening) + len(body)))
            source_turns.append(turn)
            fragments.append(opening + body + closing)
            length += len(fragments[-1])
            if length >= PART_CHARS:
                break
        text, begin = "".join(fragments), ""
        if template.parse(text) != source_turns:
            raise ValueError(
                "The template is ambiguous: its control strings run into each other between turns."
            )
        yield text, spans
