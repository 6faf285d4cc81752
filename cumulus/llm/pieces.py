"""Counts the tokens that a unigram tokenizer makes of a text, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a chunk of text. Going through the ends in
order, the best score and the number of pieces on the best path are carried along; no path is kept.
Ties follow the tokenizer: of equally good pieces that end at the same place, the longest stays.

Pieces don't run past the start of a word, so a text is cut before its words, and the count of each
chunk is remembered, which serves the next text as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.arrow import texts, with_columns

SPACE = "▁"
LETTER = r"[^\W\d_²³¹]"
UNKNOWN_PENALTY = 10.0
MOST_REMEMBERED = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores (log probabilities); ``SPACE`` stands for a space."""

    pieces: tuple[tuple[str, float], ...]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """The ordinary pieces of a sentencepiece model, without control symbols and single bytes."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ordinary = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        return cls(tuple((model.id_to_piece(i), model.get_score(i)) for i in ordinary))


def _bytes(char: str) -> int:
    return len(char.encode("utf-8", "surrogatepass"))


class TokenCounter(dict):
    """Tokens per chunk of text, computed when first asked for.

    A character that is no piece counts as one token per UTF-8 byte, as with byte fallback, and its
    score is ``UNKNOWN_PENALTY`` below the lowest.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.unknown = min((score for _, score in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        pieces = {char: (1, self.unknown, _bytes(char)) for piece, _ in vocabulary.pieces for char in piece}
        pieces |= {piece: (len(piece), score, 1) for piece, score in vocabulary.pieces}
        for piece, value in (pieces or {SPACE: (1, self.unknown, _bytes(SPACE))}).items():
            self.automaton.add_word(piece, value)
        self.automaton.make_automaton()
        # Cut where no piece reaches across: before spaces and, if the vocabulary allows, around punctuation.
        chunk = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            chunk = ".+"
        elif not any(re.search(rf"{LETTER}(?!{LETTER}|$)|[^{SPACE}](?<!{LETTER}){LETTER}", piece) for piece in pieces):
            chunk = rf"{SPACE}*{LETTER}+|{SPACE}*(?:[^\w{SPACE}]|[\d_²³¹])+|{SPACE}+"
        self.chunk = re.compile(chunk, re.DOTALL)

    def __missing__(self, chunk: str) -> int:
        best, tokens = [0.0], [0]  # of the text before each character

        def skip_to(end: int) -> None:
            while len(best) <= end:  # no piece holds these characters
                tokens.append(tokens[-1] + _bytes(chunk[len(best) - 1]))
                best.append(best[-1] + self.unknown)

        for end, (length, score, count) in self.automaton.iter(chunk):  # by end, then longest first
            skip_to(end)
            start = end + 1 - length
            total = best[start] + score
            if len(best) == end + 1:
                best.append(total)
                tokens.append(tokens[start] + count)
            elif total > best[-1]:
                best[-1], tokens[-1] = total, tokens[start] + count
        skip_to(len(chunk))
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        if len(chunk) < 64:
            self[chunk] = tokens[-1]
        return tokens[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text. A space is put before it, as the tokenizer does; an empty text has none."""
        return sum(map(self.__getitem__, self.chunk.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``n_tokens`` under a unigram ``vocabulary``.

    Null and empty texts have no tokens. Repeated rows and null ids are counted like any other row.
    Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> Iterator[tuple]:
        key = hash(held.value)
        if key not in _counters:  # one per worker process and vocabulary, kept for later tasks
            _counters.clear()
            _counters[key] = TokenCounter(held.value)
        return ((_counters[key].count((data or b"").decode("utf-8", "replace")),) for data in texts(batch, "text"))

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(with_columns(["id"], [("n_tokens", pa.int64())], count), f"id {kind}, n_tokens bigint").withColumnRenamed("id", id)
