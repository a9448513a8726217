"""Documents that hold passages of a benchmark, small edits included.

For every item, each window of as many words in every document is a candidate.
Two counts discard most of them, and nothing that an exact comparison would
accept: a word that no item has costs an edit, and an edited item keeps all
but the edited ones of its rare words.  The rest are embedded by CGK random walks
(Chakraborty, Goldenberg, Koucky 2016): a walk reads a window's words and
moves on or stays by a random bit that depends on the step and the word, so
two windows a few edits apart soon walk in step again, and their edit distance
shows as a small Hamming distance.  Bit-sampling LSH finds small Hamming
distances: a window and an item that agree at a few sampled steps become a
pair.  The number of walks follows from the wanted recall: copies of the items
are edited, and walks are added until enough copies meet their item.  An exact
edit distance decides each pair.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, filter_texts

#: Edited words allowed, as a share of the item's words.
MAX_EDITS = 0.2
#: So many walks are taken that this share of copies with ``MAX_EDITS`` edits of one kind becomes a pair.
RECALL = 0.97
#: Random walks at most, samples taken of each, and steps in a sample.
MOST_WALKS, SAMPLES, SAMPLED_STEPS = 40, 8, 3
#: Copies of items that are edited to find the number of walks.
TRIALS = 400
#: The walks' random bits depend on the word's number modulo this.
WORD_CLASSES = 4096
#: A word is rare if at most so many items have it.
RARE = 2
#: Every task holds all items; a larger set must be run in parts.
MAX_ITEM_BYTES = 32_000_000

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def plain_words(text: str | None) -> list[bytes]:
    """Words without ASCII signs, A-Z read as a-z; words of signs only disappear."""
    return text.encode().translate(LOWER, string.punctuation.encode()).split() if text else []


def sampled_walks(windows: np.ndarray, sizes: np.ndarray, walks: int) -> np.ndarray:
    """For each row of word numbers (zeros after its size) one key for each sample of each walk."""
    longest, rows = windows.shape[1], np.arange(len(windows))
    padded = np.hstack([windows, np.zeros((len(windows), 1), windows.dtype)])
    keys = []
    for seed in range(walks):
        rng = np.random.default_rng(seed)
        at, steps = np.zeros(len(windows), np.int64), []
        samples = rng.random((SAMPLES, SAMPLED_STEPS))
        for _ in range(2 * longest):  # a walk moves at every other step on average
            word = padded[rows, at]
            steps.append(word)
            at = np.minimum(at + rng.integers(0, 2, WORD_CLASSES)[word % WORD_CLASSES], longest)
        walked = np.array(steps)
        for sample in samples:
            key = sizes.astype(np.uint64)
            for part in sample:
                key = key * np.uint64(0x9E3779B97F4A7C15) + walked[(part * 2 * sizes).astype(np.int64), rows].astype(np.uint64)
            keys.append(key)
    return np.array(keys)


def edited(words: np.ndarray, kind: int, rng: np.random.Generator) -> np.ndarray:
    """An item with as many words replaced (0), inserted (1) or deleted (2) as are allowed, as a window of its size."""
    places = np.sort(rng.choice(len(words), int(MAX_EDITS * len(words)), replace=False))
    if kind == 0:
        found = words.copy()
        found[places] = 0
    else:
        found = np.insert(words, places, 0) if kind == 1 else np.delete(words, places)
    return np.pad(found, (0, max(0, len(words) - len(found))))[: len(words)]


def walks_for(windows: np.ndarray, sizes: np.ndarray, recall: float) -> int:
    """The fewest walks by which this share of edited copies meets its item, for each kind of edit."""
    rng = np.random.default_rng(0)
    chosen = rng.choice(len(windows), TRIALS)
    own = sampled_walks(windows, sizes, MOST_WALKS)[:, chosen]
    needed = 1
    for kind in range(3):
        copies = np.zeros((TRIALS, windows.shape[1]), windows.dtype)
        for row, k in enumerate(chosen):
            copies[row, : sizes[k]] = edited(windows[k, : sizes[k]], kind, rng)
        met = (sampled_walks(copies, sizes[chosen], MOST_WALKS) == own).reshape(MOST_WALKS, SAMPLES, TRIALS).any(axis=1)
        caught = np.maximum.accumulate(met, axis=0).mean(axis=1)
        needed = max(needed, 1 + int(np.searchsorted(caught, recall)))
    return min(needed, MOST_WALKS)


def least_edits(item: np.ndarray, words: np.ndarray) -> int:
    """The least edit distance, in words, of the item to any part of ``words``."""
    row = np.zeros(len(words) + 1, np.int64)
    places = np.arange(len(words) + 1)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (words != word))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - places) + places
    return int(row.min())


class Matcher:
    """The items' words and keys, and what a window must have to be compared with them."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        texts = [(item, words) for item, text in items if (words := plain_words(text))]
        held = Counter(w for _, words in texts for w in set(words))
        # Rare words have the highest numbers.
        numbers = {w: i for i, w in enumerate(sorted(held, key=lambda w: (held[w] <= RARE, w)), 1)}
        self.numbers = numbers
        self.first_rare = 1 + sum(n > RARE for n in held.values())
        self.items = [(item, np.array([numbers[w] for w in words], np.int32)) for item, words in texts]
        self.sizes = np.array([len(words) for _, words in self.items], np.int64)
        self.longest = int(max(self.sizes, default=0))
        rare = [np.unique(words[words >= self.first_rare]) for _, words in self.items]
        self.least_rare = np.array([len(r) for r in rare]) - (MAX_EDITS * self.sizes).astype(np.int64)
        self.owners = np.full((RARE, len(numbers) + 1), -1)  # the items that have a rare word
        for k, words in enumerate(rare):
            self.owners[(self.owners[0, words] >= 0).astype(int), words] = k
        self.by_key: list[dict[int, list[int]]] = []
        if self.items:
            windows = np.array([np.pad(words, (0, self.longest - len(words))) for _, words in self.items])
            self.walks = walks_for(windows, self.sizes, RECALL)
            for keys in sampled_walks(windows, self.sizes, self.walks):
                own = defaultdict(list)
                for k, key in enumerate(keys.tolist()):
                    own[key].append(k)
                self.by_key.append(dict(own))

    def find(self, texts: list[str | None]) -> list[list[int]]:
        """For each text the ids of the items that it holds, in order."""
        found: list[set[int]] = [set() for _ in texts]
        if not self.items or not texts:
            return [[] for _ in texts]
        get, gap = self.numbers.get, [0] * self.longest  # the gap keeps windows within one text
        parts = [np.array([get(w, 0) for w in plain_words(text)] + gap, np.int32) for text in texts]
        stream, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        known = np.concatenate([[0], np.cumsum(stream > 0, dtype=np.int32)])
        starts, sizes = self.windows(stream)
        near = known[starts + sizes] - known[starts] >= sizes - (MAX_EDITS * sizes).astype(np.int64)
        starts, sizes = starts[near], sizes[near]
        for at in range(0, len(starts), 50_000):
            self.compare(stream, starts[at : at + 50_000], sizes[at : at + 50_000], ends, found)
        return [sorted(x) for x in found]

    def windows(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each window that has enough rare words of one item."""
        places = np.flatnonzero(stream >= self.first_rare)
        items = self.owners[:, stream[places]].ravel()
        places = np.tile(places, RARE)[items >= 0]
        items = items[items >= 0]
        order = np.lexsort((places, items))
        places, items = places[order], items[order]
        # From each rare word on: where does the last one needed stand, and is it of the same item and near enough?
        last = np.arange(len(items)) + self.least_rare[items] - 1
        fits = (self.least_rare[items] > 0) & (last < len(items))
        first, last = np.flatnonzero(fits), last[fits]
        fits = (items[last] == items[first]) & (places[last] - places[first] < self.sizes[items[first]])
        first, last = first[fits], last[fits]
        sizes = self.sizes[items[first]]
        begin = np.maximum(places[last] - sizes + 1, 0)
        counts = places[first] - begin + 1
        starts = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found = [starts * (self.longest + 1) + np.repeat(sizes, counts)]
        for size in np.unique(self.sizes[self.least_rare <= 0]):  # items with few rare words: all windows
            found.append(np.arange(len(stream) - size) * (self.longest + 1) + size)
        return np.divmod(np.unique(np.concatenate(found)), self.longest + 1)

    def compare(self, stream: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray, found: list[set[int]]) -> None:
        """Adds the items that the windows hold."""
        places, tried = np.arange(self.longest), set()
        inside = places < sizes[:, None]
        windows = np.where(inside, stream[np.where(inside, starts[:, None] + places, 0)], 0)
        for own, keys in zip(self.by_key, sampled_walks(windows, sizes, self.walks), strict=True):
            for row in np.flatnonzero(np.isin(keys, np.fromiter(own, np.uint64, len(own)))).tolist():
                at = int(starts[row])
                doc = int(np.searchsorted(ends, at + sizes[row] // 2, "right"))  # its edges may lie in the gaps
                for k in own[int(keys[row])]:
                    item, words = self.items[k]
                    if item not in found[doc] and (at, k) not in tried:
                        tried.add((at, k))
                        edits = int(MAX_EDITS * len(words))
                        if least_edits(words, stream[max(at - edits, 0) : at + len(words) + edits]) <= edits:
                            found[doc].add(item)


@lru_cache(1)
def matcher(items: tuple[tuple[int, str], ...]) -> Matcher:
    """One matcher for each Python worker."""
    return Matcher(items)


def items_of(benchmark: DataFrame) -> tuple[tuple[int, str], ...]:
    """The benchmark's items, after a check that they fit into every task."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into parts of {MAX_ITEM_BYTES} at most")
    return tuple(sorted(map(tuple, rows.collect())))


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, contaminated, item_ids`` for every row of ``docs``.

    A document is contaminated if it holds an item with at most ``MAX_EDITS``
    of the item's words inserted, deleted or replaced; case and ASCII signs
    don't count.  Missing and empty texts hold nothing, and missing or
    wordless items are held by nothing.
    """
    items = items_of(benchmark)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = matcher(items).find(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([bool(x) for x in held], pa.bool_()), pa.array(held, pa.list_(pa.int64()))],
                ["doc_id", "contaminated", "item_ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, "doc_id long, contaminated boolean, item_ids array<long>"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item of the benchmark."""
    items = items_of(benchmark)
    return filter_texts(docs, lambda texts: [not x for x in matcher(items).find(texts)])


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the benchmark items that it holds."""
    return find_items(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
