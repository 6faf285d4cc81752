"""Finds benchmark passages in documents, also where a few characters were changed.

A passage of ``m`` characters that occurs with at most ``e`` edits shares at least
``m - q + 1 - q * e`` of its q-grams with the document, all of them on ``e + 1`` neighbouring
diagonals (document position minus passage position). Shared q-grams are counted per passage in
overlapping bands of diagonals; only regions that reach the bound are aligned, within the band.
Passages too short for this bound use shorter q-grams, and those that allow no edit and are shorter
than a q-gram are searched as they are.

The benchmark is a query set that is held against all documents. It is collected in blocks of
``BLOCK_CHARS`` characters, and each block makes one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.arrow import BATCH_ROWS

GRAM = 8
SHORT_GRAM = 4
EDITS_PERCENT = 10
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 20


def normal(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def _gram_codes(text: str, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a text and a hash of every run of ``gram`` characters, a power of two."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes, size = chars, 1
    while size < gram:
        codes = codes[:-size] * np.uint32(pow(0x9E3779B1, size, 1 << 32)) + codes[size:]
        size *= 2
    return chars, codes ^ (codes >> np.uint32(15))


def allowed_edits(passage: str) -> int:
    return len(passage) * EDITS_PERCENT // 100


@dataclass
class Passages:
    """Passages to look for, with their q-grams sorted for lookup."""

    gram: int
    ids: list
    texts: list[str]
    edits: np.ndarray
    needed: np.ndarray
    codes: np.ndarray
    passage: np.ndarray
    position: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[object, str]], gram: int = GRAM) -> Passages:
        """Prepare ``items`` of (id, normal text), each long enough for ``gram``."""
        edits = np.array([allowed_edits(t) for _, t in items])
        grams = np.array([len(t) for _, t in items]) - gram + 1
        codes = np.concatenate([_gram_codes(t, gram)[1] for _, t in items])
        order = np.argsort(codes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[codes >> np.uint32(32 - _FILTER_BITS)] = True
        at = np.concatenate([np.arange(n) for n in grams])
        return cls(gram, [i for i, _ in items], [t for _, t in items], edits, grams - gram * edits, codes[order], np.repeat(np.arange(len(items)), grams)[order], at[order], present)

    def regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """(passage, first diagonal) of every band in which a document shares enough q-grams."""
        at = np.flatnonzero(self.present[codes >> np.uint32(32 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.codes, codes[at], side) for side in ("left", "right"))
        count = high - low
        total = int(count.sum())
        if total < self.needed.min():
            return []
        hits = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(total)
        passage = self.passage[hits]
        often = (np.bincount(passage, minlength=len(self.ids)) >= self.needed)[passage]
        passage, position = passage[often], self.position[hits[often]]
        diagonal = np.repeat(at, count)[often] - position
        if not len(passage):
            return []
        # Half bands of e + 1 diagonals; each band is a half and the next one, so bands overlap.
        half = diagonal // (self.edits[passage] + 1)
        lowest = int(half.min())
        bands = passage * (1 << 40) + (half - lowest)
        keys, shared = np.unique(bands, return_counts=True)
        following = np.searchsorted(keys, keys + 1)
        joined = (following < len(keys)) & (keys[np.minimum(following, len(keys) - 1)] == keys + 1)
        both = shared + np.where(joined, shared[np.minimum(following, len(keys) - 1)], 0)
        found = keys[both >= self.needed[keys >> 40]]
        if not len(found):
            return []
        # A text may repeat a q-gram, but every q-gram of the passage counts once.
        longest, distinct = int(position.max()) + 1, []
        for band in (bands, bands - 1):
            place = np.minimum(np.searchsorted(found, band), len(found) - 1)
            inside = found[place] == band
            distinct.append(place[inside] * longest + position[inside])
        once = np.bincount(np.unique(np.concatenate(distinct)) // longest, minlength=len(found))
        found = found[once >= self.needed[found >> 40]].tolist()
        return [(k >> 40, ((k & ((1 << 40) - 1)) + lowest) * (int(self.edits[k >> 40]) + 1)) for k in found]

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        return _find(text, self)


class ShortPassages:
    """Passages shorter than any q-gram, which are found only as they are."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        self.words = ahocorasick.Automaton()
        for which, (_, text) in enumerate(items):
            self.words.add_word(text, (which, len(text)))
        self.words.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        for last, (which, length) in self.words.iter(text):
            yield which, last + 1 - length, last + 1, 0


def prepared(items: list[tuple[object, str]]) -> list[Passages | ShortPassages]:
    """``items`` of (id, normal text) ready for search, each with the longest q-grams that lose no match."""
    groups: dict[int, list] = {GRAM: [], SHORT_GRAM: [], 0: []}
    for item in items:
        length, edits = len(item[1]), allowed_edits(item[1])
        groups[next((q for q in (GRAM, SHORT_GRAM) if length - q + 1 - q * edits > 0), 0)].append(item)
    return [Passages.of(group, gram) if gram else ShortPassages(group) for gram, group in groups.items() if group]


def align(passage: np.ndarray, text: np.ndarray, start: int, band: int) -> tuple[int, int]:
    """(edits, end): the cheapest alignment of a whole passage to some part of ``text``.

    Passage character ``j`` may meet text characters ``start + j`` to ``start + j + band`` only.
    These may lie before or after the text, where nothing matches.
    """
    width = band + 1
    padded = np.full(len(passage) + width, -1, np.int64)
    first = max(0, start)
    region = text[first : start + len(padded)]
    padded[first - start : first - start + len(region)] = region
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)  # of the passage so far, ending before text character start + row + column
    for row, char in enumerate(passage.tolist()):
        change = cost + (padded[row : row + width] != char)
        change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(change - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), start + len(passage) + best


def _find(text: str, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(passage, start, end, edits) of every passage in a normal text, one per place."""
    if len(text) < passages.gram:
        return
    chars, codes = _gram_codes(text, passages.gram)
    ends: dict[int, int] = {}
    for which, diagonal in passages.regions(codes):
        wanted, allowed = passages.texts[which], int(passages.edits[which])
        start, band = diagonal - allowed, 2 * (allowed + 1) + allowed
        if start + band < -allowed:
            continue  # too much of the passage would lie before the text
        exact = text.find(wanted, max(0, start), start + band + len(wanted))
        if exact >= 0:
            edits, end = 0, exact + len(wanted)
        else:
            target = np.frombuffer(wanted.encode("utf-32-le", "surrogatepass"), np.uint32)
            edits, end = align(target, chars, start, band)
            end = min(end, len(text))
        if edits <= allowed and end - len(wanted) // 2 > ends.get(which, -1):
            ends[which] = end
            yield which, max(0, end - len(wanted)), end, edits


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every place where a document holds a benchmark text with up to ``EDITS_PERCENT`` percent of edits.

    Returns ``id``, ``item_id``, ``start_char`` and ``end_char`` (approximate where there are edits)
    in the lower-cased text with single spaces, and ``edits``. Both sides are compared in that form.

    Benchmark texts that are null or blank are not looked for. All others are, also inside of words, so
    leave out of ``benchmark`` what is too short to tell anything. Texts that are equal in the compared
    form are reported under the smallest id. Null and empty documents hold nothing; repeated document
    rows each report their own places. An empty benchmark gives an empty table. Other columns of either
    table are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    compared = F.udf(normal, "string", useArrow=True)(F.col(item_text))
    wanted = benchmark.select(F.col(item).alias("item"), compared.alias("text")).filter("text != ''").groupBy("text").agg(F.min("item").alias("item"))
    kinds = [f.dataType.simpleString() for f in (rows.schema["id"], wanted.schema["item"])]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, start_char int, end_char int, edits int"
    blocks = 1 + int(wanted.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARS
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        items = [(row["item"], row["text"]) for row in wanted.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator()]
        if items:
            held = spark.sparkContext.broadcast(prepared(items))
            found = found.union(rows.mapInArrow(_search(held, wanted.schema["item"].dataType), schema))
    return found.withColumnRenamed("id", id)


def _search(held, item_type):
    """The function that looks for one block of passages in batches of documents."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(item_type)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for top in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(top, BATCH_ROWS)
                texts = [normal(value.as_py()) for value in batch.column("text")]
                hits = [(at, group.ids[which], *place) for at, text in enumerate(texts) for group in held.value for which, *place in group.find(text)]
                if hits:
                    at, items, start, end, edits = zip(*hits, strict=True)
                    places = [pa.array(x, pa.int32()) for x in (start, end, edits)]
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), pa.array(items, kind), *places], ["id", "item_id", "start_char", "end_char", "edits"])

    return search
