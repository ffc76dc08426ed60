"""Toxicity of whole texts by a small convolutional classifier.

Words are hashed to embeddings; filters one, two and three words wide slide over the text
and each keeps its largest response; a logistic layer turns those into a score.  The model
learns from all labelled texts: Spark counts the texts of each word, tasks fit the filters on
parts of the texts, and their weights are averaged.  How often texts are toxic and how
strongly the filters respond differs between languages, so the decision threshold is
calibrated for each, and the score is shifted to make 0.5 that threshold.  The language is
told from function words in the text alone.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from .language_filter import letters
from .storage import freed_shuffles, may_contain, membership_bits, release, stored
from .text_arrays import slices, words

#: Frequent function words that tell the languages apart; texts with none form a group too.
FUNCTION_WORDS = {
    "en": "the of and to is that with",
    "de": "der die und das den ist nicht",
    "fr": "le les des et une est dans",
    "es": "el los que las por una del",
}
_BUCKETS = 1 << 20
_WIDTHS = (1, 2, 3)
_STEPS = 100  # of a threshold, for each unit of the logit
_UNIT = float(1 << 32)  # fixed point of weights on their way to a mean


def _hashed(texts: list[str]) -> np.ndarray:
    column = pa.array([" ".join(texts)])
    _, _, data, offsets = next(slices(column))
    return words(data, offsets)[0]


_MARKERS = [_hashed(x.split()) for x in FUNCTION_WORDS.values()]


def _languages(word: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Index of the language whose function words each text uses most; the last one if none."""
    uses = np.array([np.bincount(text[np.isin(word, marks)], minlength=n) for marks in _MARKERS])
    return np.where(uses.max(0) > 0, uses.argmax(0), len(_MARKERS))


class TextConvolution:
    """Hashed embeddings, one filter bank per width, max pooling and a logistic layer."""

    def __init__(self, size: int = 8, filters: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.size, self.filters, self.seed = size, filters, seed
        self.row_of = np.zeros(_BUCKETS, np.int32)  # row 0: words not learned
        self.embeddings = np.zeros((1, size))
        # Filters for a window's first word in all widths, then those for its second word in widths from two, and so on.
        wide = [np.arange(j * filters, len(_WIDTHS) * filters) for j in range(max(_WIDTHS))]
        self.filter_of, self.word_of = np.concatenate(wide), np.repeat(np.arange(len(wide)), [len(x) for x in wide])
        ends = np.cumsum([len(x) for x in wide])
        self.later = [(j, slice(ends[j - 1], ends[j])) for j in range(1, len(wide))]
        self.taps = draw.normal(0, 0.3, (size, len(self.filter_of)))
        self.taps[0, 0] = 1.0  # starts out reading the words' log odds
        self.out, self.bias = draw.normal(0, 0.1, len(_WIDTHS) * filters), np.zeros(1)
        self.out[0] = 1.0
        self.thresholds = np.zeros(len(_MARKERS) + 1)
        self.learned = False

    def start(self, word: np.ndarray, seen: np.ndarray, bad: np.ndarray, share: float) -> None:
        """Small random vectors, with smoothed log odds of a word's texts as the first entry.

        ``seen`` and ``bad`` count all and toxic texts with each word, ``share`` is the share of toxic texts.
        """
        self.learned, share = True, min(max(share, 0.01), 0.99)
        self.row_of[word] = np.arange(1, len(word) + 1)
        self.embeddings = np.random.default_rng(self.seed).normal(0, 0.05, (len(word) + 1, self.size))
        self.embeddings[1:, 0] = np.log((bad + 4 * share) / (seen - bad + 4 * (1 - share)) * (1 - share) / share)
        self.embeddings[0] = 0

    def shared_weights(self) -> list[np.ndarray]:
        """Views of all weights but the words' own."""
        return [self.taps, self.out, self.bias]

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, share: float, passes: int = 5, rate: float = 0.05) -> None:
        """Descend on ``texts``, arrays of word buckets; ``share`` of all texts are toxic."""
        rows, draw = [self.row_of[t] for t in texts], np.random.default_rng(self.seed)
        of_words, of_taps, of_out = (np.full(x.shape, 1e-3) for x in (self.embeddings, self.taps, self.out))
        balance = np.where(toxic == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
        padding, each = np.zeros(max(_WIDTHS), np.int32), np.arange(len(self.out))
        for _ in range(passes):
            for i in draw.permutation(len(rows)):
                ids, n = np.concatenate((rows[i], padding)), max(1, len(rows[i]))
                one = self.embeddings[ids] @ self.taps
                z = one[:n, :len(each)]
                for j, columns in self.later:
                    z[:, j * self.filters:] += one[j:j + n, columns]
                place = z.argmax(0)
                pooled = z[place, each]
                active = np.maximum(pooled, 0)
                error = balance[i] * (1 / (1 + np.exp(-min(max(active @ self.out + self.bias[0], -30), 30))) - toxic[i])
                back = (error * self.out * (pooled > 0))[self.filter_of]
                hit = ids[place[self.filter_of] + self.word_of]
                into_out = error * active + 1e-4 * self.out
                into_taps = self.embeddings[hit].T * back
                into_words = (self.taps * back).T * (hit > 0)[:, None]
                self.bias -= 0.01 * error
                for weights, squares, slope in ((self.out, of_out, into_out), (self.taps, of_taps, into_taps)):
                    squares += slope ** 2
                    weights -= rate * slope / np.sqrt(squares)
                np.add.at(of_words, hit, into_words ** 2)
                np.add.at(self.embeddings, hit, -rate * into_words / np.sqrt(of_words[hit]))

    def logits(self, bucket: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        logit = np.full(n, self.bias[0])
        if not len(bucket):
            return logit
        used, rows = np.unique(self.row_of[bucket], return_inverse=True)  # each word meets the filters once
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        parts = (self.embeddings[used] @ self.taps).astype(np.float32)
        z = parts[:, :len(self.out)][rows]
        for j, columns in self.later:
            z[:-j, j * self.filters:] += parts[:, columns][rows[j:]] * (text[j:] == text[:-j])[:, None]
        logit[text[starts]] += np.maximum(np.maximum.reduceat(z, starts), 0) @ self.out
        return logit

    def scores(self, word: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        if not self.learned:
            return np.zeros(n)
        shifted = self.logits(_buckets(word), text, n) - self.thresholds[_languages(word, text, n)]
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _buckets(word: np.ndarray) -> np.ndarray:
    return (word & np.uint64(_BUCKETS - 1)).astype(np.int32)


def _held() -> Column:
    """Whether a labelled text sets the thresholds; the others fit the filters."""
    return F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(5)) == 4


def _labelled_parts(docs: DataFrame, labels: DataFrame, parts: int) -> DataFrame:
    """The labelled texts in ``parts`` parts, with one row for the ``held`` ones of each and one for the others.

    A row has arrays over its texts, doc_id, size, language and toxic, and their words one after
    the other.  Words meet their labels where their part is gathered, so they are shuffled once.
    """
    bits = docs.sparkSession.sparkContext.broadcast(membership_bits(labels.select(F.xxhash64("doc_id").alias("h")), "h", 23))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few texts without a label pass, too.
            batch = batch.filter(pa.array(may_contain(bits.value, batch.column(0).to_numpy().view(np.uint64))))
            for lo, hi, data, offsets in slices(batch.column(2)):
                word, text = words(data, offsets)
                ends = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=hi - lo))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(lo, hi - lo), pa.ListArray.from_arrays(ends, pa.array(_buckets(word))),
                     pa.array(_languages(word, text, hi - lo).astype(np.int32))], ["doc_id", "words", "language"])

    def gather(key: tuple[pa.Scalar, ...], texts: pa.Table, known: pa.Table) -> pa.Table:
        rows = pa.table({"doc_id": texts["doc_id"], "row": np.arange(len(texts))})
        found = rows.join(known.select(["doc_id", "toxic"]), "doc_id", join_type="inner")
        own = texts["words"].combine_chunks().take(found["row"].combine_chunks())
        arrays = {"doc_id": found["doc_id"].combine_chunks(), "size": own.value_lengths(), "toxic": found["toxic"].combine_chunks(),
                  "language": texts["language"].combine_chunks().take(found["row"].combine_chunks()), "words": own.flatten()}
        one = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in arrays.items()}
        return pa.table({"held": pa.array([key[1].as_py()]), **one}).slice(0, min(1, len(found)))

    def dealt(df: DataFrame) -> GroupedData:
        # A number of partitions of its own, and so of files, lets many tasks fit parts later.
        part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
        return df.withColumns({"part": part, "held": _held()}).repartition(2 * parts, "part", "held").groupBy("part", "held")

    texts = (docs.where("doc_id is not null").select(F.xxhash64("doc_id").alias("h"), "doc_id", letters(F.col("text")).alias("text"))
             .mapInArrow(run, "doc_id long, words array<int>, language int"))
    return dealt(texts).cogroup(dealt(labels)).applyInArrow(
        gather, "held boolean, doc_id array<long>, size array<int>, toxic array<int>, language array<int>, words array<int>")


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The arrays of each part, by name, and ``text``, the index of each word's text."""
    for batch in batches:
        for i in range(len(batch)):
            part = {name: batch[name][i].values.to_numpy(zero_copy_only=False) for name in ("doc_id", "size", "toxic", "language", "words")}
            yield part | {"text": np.repeat(np.arange(len(part["size"])), part["size"])}


def _count_words(parts: DataFrame) -> DataFrame:
    """(word, seen, bad): how many texts, and how many toxic ones, have each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _arrays(batches):
            each = np.unique(part["text"] * _BUCKETS + part["words"])  # once for each text
            word, at, seen = np.unique(each % _BUCKETS, return_inverse=True, return_counts=True)
            bad = np.bincount(at, part["toxic"][each // _BUCKETS], len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(seen), pa.array(bad)], ["word", "seen", "bad"])

    return parts.mapInArrow(run, "word long, seen long, bad long").groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))


def _fit_parts(model: TextConvolution, parts: DataFrame, share: float) -> None:
    """Fit a copy of ``model`` on each of ``parts`` and take the mean of what they learned.

    A word's vector is the mean over the parts that have the word.
    """
    shared, size = parts.sparkSession.sparkContext.broadcast(model), model.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _arrays(batches):
            own = pickle.loads(pickle.dumps(shared.value))  # the worker may fit other parts later
            found = np.split(part["words"], np.cumsum(part["size"])[:-1])
            # Whatever order the texts arrive in.
            order = np.lexsort(([int(t[:50].sum()) for t in found], part["doc_id"]))
            own.fit([found[i] for i in order], part["toxic"][order], share)
            used = np.setdiff1d(own.row_of[part["words"]], [0])
            rest = np.concatenate([w.ravel() for w in own.shared_weights()])
            rest = np.append(rest, np.zeros(-len(rest) % size)).reshape(-1, size)
            place = np.append(used, -1 - np.arange(len(rest)))
            # Whole numbers, so that sums do not depend on their order.
            value = np.round(np.concatenate([own.embeddings[used], rest]) * _UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place.astype(np.int64), *value.T)], ["place", *names])

    names = [f"w{i}" for i in range(size)]
    learned = (parts.mapInArrow(run, ", ".join(f"{c} long" for c in ["place", *names]))
               .groupBy("place").agg(*[(F.sum(c) / F.count(F.lit(1)) / _UNIT).alias(c) for c in names]).toArrow())
    place, value = learned["place"].to_numpy(), np.stack([learned[c].to_numpy() for c in names], 1)
    model.embeddings[place[place > 0]] = value[place > 0]
    rest, at = value[place < 0][np.argsort(-place[place < 0])].ravel(), 0
    for weights in model.shared_weights():
        weights[...] = rest[at:at + weights.size].reshape(weights.shape)
        at += weights.size


def _calibrate(model: TextConvolution, parts: DataFrame) -> None:
    """The threshold of least error for each language, leaning on all of them, from counts of all texts in ``parts``."""
    shared = parts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _arrays(batches):
            logit = shared.value.logits(part["words"], part["text"], len(part["size"]))
            step = np.floor(np.clip(logit, -30, 30) * _STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(part["language"]), pa.array(part["toxic"])], ["step", "language", "toxic"])

    counts = (parts.mapInArrow(run, "step int, language int, toxic int")
              .groupBy("step", "language", "toxic").agg(F.count(F.lit(1)).alias("n")).toArrow())
    if not counts.num_rows:
        return
    step, language, toxic, n = (counts[c].to_numpy() for c in counts.column_names)
    low, width = step.min(), step.max() - step.min() + 2
    found = np.zeros((len(model.thresholds), 2, width))
    np.add.at(found, (language, toxic, step - low), n)
    # At a threshold, toxic texts below it and others from it on are wrong.
    below = np.concatenate([np.zeros((*found.shape[:2], 1)), np.cumsum(found, 2)[:, :, :-1]], 2)
    wrong = below[:, 1] + found[:, 0].sum(1)[:, None] - below[:, 0]
    everywhere = wrong.sum(0) / n.sum()
    for i, own in enumerate(wrong + 20 * everywhere):
        least = np.flatnonzero(own <= own.min() + 1e-9)
        model.thresholds[i] = (low + least[len(least) // 2]) / _STEPS


def train(docs: DataFrame, labels: DataFrame, texts_per_part: int = 4000, least_texts: int = 3) -> TextConvolution:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    All labelled texts are used: four fifths to count words and fit the filters, in parts of about
    ``texts_per_part`` texts, the others to set the thresholds.  Without a toxic text there is
    nothing to learn, and all scores stay 0.
    """
    model = TextConvolution()
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int")).distinct()
    with freed_shuffles(docs.sparkSession):
        n, toxic = docs.select("doc_id").join(labels, "doc_id").where(~_held()).agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not toxic:
            return model
        parts = stored(_labelled_parts(docs, labels, -(-n // texts_per_part)), "labelled-texts")
        fitted = parts.where("not held")
        counts = _count_words(fitted).where(F.col("seen") >= least_texts).toArrow().sort_by("word")  # at most one row per bucket
        model.start(*(counts[c].to_numpy() for c in counts.column_names), toxic / n)
        _fit_parts(model, fitted, toxic / n)
        _calibrate(model, parts.where("held"))
    release(parts)
    return model


def score(docs: DataFrame, model: TextConvolution) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text, ...).

    NULL and empty texts get the score of a text without known words.  All scores are 0 if the
    model saw no toxic text.  Repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(1)):
                word, text = words(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(shared.value.scores(word, text, hi - lo))], ["doc_id", "score"])

    return docs.select("doc_id", letters(F.col("text")).alias("text")).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
