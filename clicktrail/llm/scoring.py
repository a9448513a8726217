"""Log-probabilities of documents under a small neural language model.

A log-bilinear model (Mnih and Hinton 2007) predicts each token from the vectors
of the two before it.  Every word that is frequent enough to learn from has its
own vectors, and the larger the corpus, the more words are.  The rarer ones with
the same ending share vectors, and each has its share of their training counts.

To normalise over many words, the model first predicts a word's class, then the
word among those of its class (Goodman 2001).  The most frequent words are
classes of their own.  The others are sorted by their last letters and cut into
classes of equal size, as many as make both steps equally long; the endings that
rare words share are a class too.  Both steps are matrix products over many
contexts at once, and each different context is normalised once.

All texts take part in the training, by noise-contrastive estimation.  It goes in
rounds: in each, some tasks learn from texts that no other round has, and then
their vectors are averaged.  So a lost executor costs one task of one round.
Word counts cover all texts too.  Counts of frequent words go to every task; all
others stay a table and are joined.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

#: Classes of one word (the text's end among them) at most, and endings for words without vectors.
OWN_CLASSES, ENDINGS = 64, 128
#: A word has its own vectors if it was seen ``LEAST_SEEN`` times and ``sqrt(tokens) / SPREAD`` times.
#: So their number grows with the corpus, but is at most ``SPREAD * sqrt(tokens)``, and ``MOST_VECTORS``,
#: which bounds what each task and the driver hold at about 200 MB.
LEAST_SEEN, SPREAD, MOST_VECTORS = 5, 64, 250_000
#: Counts of so many words at least go to every task; no longer words than this, so that their size is bounded.
FREQUENT_WORDS, FREQUENT_BYTES = 50_000, 200
SIZE, NOISE, STEP, RATE = 15, 32, 512, 0.2
#: Squares that each row starts with, so that the first batches don't throw it far.
FIRST_SQUARES = 10.0
#: Tokens of a training task: at least (averages of vectors that moved a few steps learn little) and at most.
TASK_TOKENS = (250_000, 2_000_000)
#: Small collections are gone through again until so many tokens were learned from, but not more often than this.
LEARNED_TOKENS, MOST_PASSES = 10_000_000, 5
#: Tokens that are scored at once, and rows of vectors that are averaged at once.
BLOCK, AVERAGED_ROWS = 1 << 18, 4096
#: Contexts that are normalised at once.
ROWS = 512
#: Words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
END = b"\n"  # can't be a word


class Frequent(dict):
    """Word to its number in the arrays of ``Model``; -1 for all others."""

    def __missing__(self, word: bytes) -> int:
        return -1


class Model(NamedTuple):
    """A symbol is a word with its own vectors, or all other words with an ending."""

    numbers: Frequent
    symbols: np.ndarray  # of each frequent word
    logs: np.ndarray  # log10(count + 1) of each frequent word
    totals: np.ndarray  # of each symbol: its training counts, one more for each word and for unknown words
    tokens: int
    distinct: int
    classes: np.ndarray  # of each symbol
    own: int  # so many symbols, the first, are classes of their own
    vectors: np.ndarray  # symbols one token back, symbols two back, symbols to predict, classes to predict; the last column is the bias


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z read as a-z (``bytes.lower`` changes no other letter), then the end."""
    return [*(text.encode().lower().split() if text else []), END]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, ending, n``; a word comes once for each ``COUNTED_WORDS`` different ones at most."""
    counts: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        own = [ending(w) for w in counts]
        columns = [pa.array(counts.keys(), pa.binary()), pa.array(own, pa.int32()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens_of(text.as_py()))
            if len(counts) >= COUNTED_WORDS:
                yield flushed()
                counts.clear()
    yield flushed()


def symbol_sequence(own: list[bytes], numbers: np.ndarray, symbols: np.ndarray, others: int) -> np.ndarray:
    """The symbol of each token, after two ends that stand for what precedes a text.

    ``others`` is the first symbol that stands for an ending.
    """
    found = np.zeros(len(own) + 2, np.int32)
    found[2:] = symbols[numbers]
    for at in np.flatnonzero(numbers < 0).tolist():
        found[at + 2] = others + ending(own[at])
    return found


def contexts(vectors: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """What the rows of the two symbols before a token predict."""
    found = vectors.take(one, axis=0)
    found += vectors.take(two, axis=0)
    found[:, -1] = 1  # meets the bias
    return found


class Trainer:
    """Moves a copy of the vectors by noise-contrastive estimation with Adagrad, one step size for each row."""

    def __init__(self, model: Model, squares: np.ndarray, seed: int) -> None:
        self.vectors, self.squares, self.steps = model.vectors.copy(), squares.copy(), np.zeros(len(squares), np.float32)
        self.flat_pulls, self.columns = np.zeros(self.vectors.size, np.float32), np.arange(self.vectors.shape[1])
        self.pulls = self.flat_pulls.reshape(self.vectors.shape)
        self.classes, self.own, self.count = model.classes, model.own, len(model.classes)
        self.rng = np.random.default_rng(seed)
        among = np.where(np.arange(self.count) < self.own, 0, model.totals)
        by_class = np.bincount(self.classes, model.totals)
        shares = [(3 * self.count, by_class / by_class.sum()), (2 * self.count, among / max(among.sum(), 1))]
        with np.errstate(divide="ignore"):
            self.levels = [(first, np.cumsum(p), np.log(NOISE * p).astype(np.float32)) for first, p in shares]

    def move(self, rows: np.ndarray, pulls: np.ndarray) -> None:
        """Adds up the pulls at each row, then moves it once; a row that comes again is set to the same values again."""
        np.add.at(self.flat_pulls, (rows[:, None] * len(self.columns) + self.columns).ravel(), pulls.ravel())
        total = self.pulls.take(rows, axis=0)
        squares = self.squares[rows] + np.einsum("ij,ij->i", total, total) / len(self.columns)
        self.squares[rows], self.steps[rows], self.pulls[rows] = squares, self.steps[rows] + 1, 0
        total *= (RATE / np.sqrt(squares))[:, None]
        self.vectors[rows] = self.vectors.take(rows, axis=0) + total

    def learn(self, flat: np.ndarray, at: np.ndarray) -> None:
        """Learns to predict the symbols at the places ``at`` from the two before them."""
        at = self.rng.permutation(at)
        for begin in range(0, len(at), STEP):
            here = at[begin : begin + STEP]
            one, two, word = flat[here - 1], self.count + flat[here - 2], flat[here]
            context = contexts(self.vectors, one, two)
            pull, rows, pulls = np.zeros_like(context), [one, two], []
            shared = np.flatnonzero(word >= self.own)
            for (first, ends, offset), which, wanted in zip(self.levels, (None, shared), (self.classes[word], word[shared]), strict=True):
                if not len(wanted):
                    continue
                noise = np.searchsorted(ends, self.rng.random(NOISE) * ends[-1], side="right")
                own = context if which is None else context.take(which, axis=0)
                true, false = self.vectors.take(first + wanted, axis=0), self.vectors.take(first + noise, axis=0)
                up = 1 / (1 + np.exp(np.einsum("ij,ij->i", own, true) - offset[wanted]))
                down = own @ false.T
                np.subtract(offset[noise], down, out=down)
                np.exp(down, out=down)
                down += 1
                np.reciprocal(down, out=down)
                true *= up[:, None]
                true -= down @ false
                if which is None:
                    pull += true
                else:
                    pull[which] += true
                rows += [first + wanted, first + noise]
                pulls += [up[:, None] * own, -(own.T @ down).T]
            pull[:, -1] = 0
            self.move(np.concatenate(rows), np.concatenate([pull, pull, *pulls]))


def rounds_of(tokens: int, cores: int) -> tuple[int, int]:
    """How many tasks learn at once, and how many such rounds one pass over all texts takes."""
    least, most = TASK_TOKENS
    tasks = max(1, min(cores, tokens // least))
    return tasks, math.ceil(tokens / (tasks * most))


def train(sequences: DataFrame, model: Model, tasks: int, rounds: int) -> Model:
    """``model`` after going through all ``sequences`` (columns ``symbols, round``)."""
    context = sequences.sparkSession.sparkContext
    squares = np.full(len(model.vectors), FIRST_SQUARES, np.float32)
    passes = min(MOST_PASSES, math.ceil(LEARNED_TOKENS / model.tokens))
    for number in range(passes * rounds):
        shared = context.broadcast((model._replace(numbers=Frequent()), squares))
        texts = sequences.where(F.col("round") == number % rounds).select("symbols").coalesce(tasks)

        def trained(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(*shared.value, number)
            for batch in batches:
                lists = batch.column(0)
                flat, starts = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_numpy()])[:-1]
                predicted = np.ones(len(flat), bool)
                predicted[starts] = predicted[starts + 1] = False
                trainer.learn(flat, np.flatnonzero(predicted))
            rows = np.column_stack([trainer.vectors, trainer.squares])
            weights = trainer.steps + np.float32(1e-6)  # rows that no task moved stay as they are
            for part, at in enumerate(range(0, len(rows), AVERAGED_ROWS)):
                own = weights[at : at + AVERAGED_ROWS, None]
                found = np.column_stack([rows[at : at + AVERAGED_ROWS] * own, own]).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "sums": pa.array([found.tobytes()], pa.binary())})

        def averaged(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in table["sums"]).reshape(-1, SIZE + 3)
            mean = (total[:, :-1] / total[:, -1:]).astype(np.float32)
            return pa.table({"part": table["part"][:1], "sums": pa.array([mean.tobytes()], pa.binary())})

        schema = "part int, sums binary"
        parts = texts.mapInArrow(trained, schema).groupBy("part").applyInArrow(averaged, schema).collect()
        rows = np.frombuffer(b"".join(r.sums for r in sorted(parts)), np.float32).reshape(-1, SIZE + 2)
        model, squares = model._replace(vectors=rows[:, :-1].copy()), rows[:, -1].copy()
        shared.destroy()  # or the driver would keep the vectors of every round
    return model


def log_sums(context: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each context the logarithm of the sum of its targets' exponentiated scores; a few rows at a time, to stay in the cache."""
    found, targets = np.empty(len(context), np.float32), np.ascontiguousarray(targets.T)
    for at in range(0, len(context), ROWS):
        scores = context[at : at + ROWS] @ targets
        most = scores.max(axis=1)
        scores -= most[:, None]
        found[at : at + ROWS] = most + np.log(np.exp(scores, out=scores).sum(axis=1))
    return found


def log_probabilities(model: Model, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> np.ndarray:
    """log10 P(word | two back, one back) for arrays of symbols; each different context is normalised once."""
    count, vectors = len(model.classes), model.vectors
    pairs, which = np.unique(one.astype(np.int64) * count + two, return_inverse=True)
    different = contexts(vectors, pairs // count, count + pairs % count)
    context, classes = different.take(which, axis=0), model.classes[word]
    found = np.einsum("ij,ij->i", context, vectors.take(3 * count + classes, axis=0)) - log_sums(different, vectors[3 * count :])[which]
    members, order = np.argsort(model.classes, kind="stable"), np.argsort(classes, kind="stable")
    edges = np.arange(model.own, len(vectors) - 3 * count + 1)
    first, begin = np.searchsorted(model.classes[members], edges), np.searchsorted(classes[order], edges)
    for i in range(len(edges) - 1):
        rows, own = order[begin[i] : begin[i + 1]], members[first[i] : first[i + 1]]
        if len(rows) and len(own) > 1:
            here = context.take(rows, axis=0)
            found[rows] += np.einsum("ij,ij->i", here, vectors.take(2 * count + word[rows], axis=0)) - log_sums(here, vectors[2 * count + own])
    return found / math.log(10)


def learn(texts: DataFrame) -> tuple[Model, DataFrame]:
    """A model of the column ``text`` (missing: empty), and the table ``word, ending, n`` of all counts."""
    texts = texts.select("text")
    counted = texts.mapInArrow(count_words, "word binary, ending int, n long")
    counts = stored(counted.groupBy("word", "ending").agg(F.sum("n").alias("n")))
    by_ending = {r.ending: r for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    tokens, distinct = sum(r.n for r in by_ending.values()), sum(r.v for r in by_ending.values())
    top = counts.where((F.length("word") <= FREQUENT_BYTES) & (F.col("word") != F.lit(END)))
    with_vectors = top.where(F.col("n") >= max(LEAST_SEEN, math.sqrt(tokens) / SPREAD)).count()
    with_vectors = min(max(OWN_CLASSES - 1, with_vectors), MOST_VECTORS)
    top = [(r.word, r.ending, r.n) for r in top.orderBy(F.desc("n"), "word").limit(max(FREQUENT_WORDS, with_vectors)).collect()]
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    top = [(END, ending(END), ends), *top]

    others = min(len(top), with_vectors + 1)  # the first symbol without a word of its own
    own = min(others, OWN_CLASSES)
    totals = np.ones(others + ENDINGS)
    for k, r in by_ending.items():
        totals[others + k] += r.n + r.v
    for i, (_, k, n) in enumerate(top[:others]):
        totals[i] = n + 1
        totals[others + k] -= n + 1 if n else 0
    symbols = np.array([i if i < others else others + k for i, (_, k, _) in enumerate(top)] + [-1], np.int32)  # the last is for all others
    in_classes = sorted(range(own, others), key=lambda i: top[i][0][::-1])
    count = math.ceil(math.sqrt(len(in_classes)))
    classes = np.full(len(totals), own + count)  # the last is that of the endings
    classes[:own], classes[in_classes] = np.arange(own), own + np.arange(len(in_classes)) * count // max(len(in_classes), 1)
    numbers = Frequent((word, i) for i, (word, _, _) in enumerate(top))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for text in batch.column(0):
                words = tokens_of(text.as_py())
                found = symbol_sequence(words, np.fromiter(map(known.__getitem__, words), np.int64, len(words)), symbols, others)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found))], ["symbols"])

    vectors = np.random.default_rng(0).normal(0, 0.1, (3 * len(totals) + own + count + 1, SIZE + 1)).astype(np.float32)
    vectors[: 2 * len(totals), -1] = 0
    vectors[2 * len(totals) :, -1] = np.log(np.concatenate([totals / totals[own:].sum(), np.bincount(classes, totals) / totals.sum()]))
    logs = np.log10([n + 1 for _, _, n in top] + [1])
    model = Model(numbers, symbols, logs, totals, tokens, distinct, classes, own, vectors)
    if not tokens:
        return model, counts
    shared = texts.sparkSession.sparkContext.broadcast(numbers)
    tasks, rounds = rounds_of(tokens, texts.sparkSession.sparkContext.defaultParallelism)
    place = F.monotonically_increasing_id()
    dealt = texts.mapInArrow(numbered, "symbols array<int>").select("symbols", (place % rounds).alias("round"), (place % (rounds * tasks)).alias("part"))
    sequences = stored(dealt.repartition("round", "part").drop("part"), "round")
    shared.destroy()
    return train(sequences, model, tasks, rounds)._replace(numbers=numbers), counts


def text_sums(model: Model, totals: np.ndarray, read: list[np.ndarray]) -> np.ndarray:
    """For each sequence the sum of its symbols' log-probabilities, less the logarithms of their ``totals``."""
    flat, starts = np.concatenate(read), np.cumsum([0, *map(len, read)])[:-1]
    found = np.zeros(len(flat))
    for at in range(2, len(flat), BLOCK):
        end = min(at + BLOCK, len(flat))
        word = flat[at:end]
        found[at:end] = log_probabilities(model, flat[at - 2 : end - 2], flat[at - 1 : end - 1], word) - totals[word]
    found[starts] = found[starts + 1] = 0  # the ends before each text
    return np.add.reduceat(found, starts)


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``score`` is the text's log10 probability under the model, ``base_score``
    that of its words by their counts alone.  Missing and empty texts have one
    token, the end.  Rows that repeat are all scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        others, totals = len(own.classes) - ENDINGS, np.log10(own.totals)
        for batch in batches:
            rows, rare, read = [], [], []
            for text in batch.column(1):
                tokens = tokens_of(text.as_py())
                numbers = np.fromiter(map(own.numbers.__getitem__, tokens), np.int64, len(tokens))
                read.append(symbol_sequence(tokens, numbers, own.symbols, others))
                rare.append(Counter(tokens[i] for i in np.flatnonzero(numbers < 0).tolist()))
                rows.append((len(tokens), int((own.logs[numbers] > 0).sum()), float(own.logs[numbers].sum())))
            offsets = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            columns = [*zip(*rows, strict=True), text_sums(own, totals, read)] if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            names, times = pa.array(chain.from_iterable(rare), pa.binary()), pa.array(chain.from_iterable(x.values() for x in rare), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)),
                    pa.ListArray.from_arrays(offsets, names), pa.ListArray.from_arrays(offsets, times),
                ],
                ["doc_id", "n_tokens", "n_frequent", "logs", "context", "words", "times"],
            )

    schema = "doc_id long, n_tokens long, n_frequent long, logs double, context double, words array<binary>, times array<long>"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, schema)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("times"))))
    met = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return rows.drop("words", "times").join(met, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1)).alias("base_score"),
        (logs + F.col("context")).alias("score"),
    )


def held_out() -> Column:
    """A seventh of the documents, chosen by id, that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of every document, learned from those that are not held out."""
    docs = documents(spark, base_dir)
    found = score(docs, *learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), *found.columns[1:])
