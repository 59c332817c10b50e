"""A convolutional text classifier for toxic documents, trained on all labelled ones.

Words and their first letters are hashed into a table of learned vectors, so
that forms of a word that training has not seen still count.  Filters of several widths
slide over the whole text, each filter's strongest response is kept, and a
logistic unit turns these into a score.  Each language gets its own offset,
chosen on documents that training left out, so that one cut-off on the final
score suits all of them; the language is told from the text's function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.words import NOT_ALPHANUMERIC, slices, word_hashes
from trailmark.runtime import saved

WIDTHS = (1, 2, 3)
FILTERS, DIMS, TABLE_BITS, STEM_BYTES = 8, 8, 16, 4
CUT_OFF = 0.7
# Passes over all parts of the examples, after the first part has given the model its shape.
ROUNDS = 3
# Words of a long text that training looks at together.
PIECE_WORDS = 1 << 17
# Pieces in which a model's changes are averaged, and steps to a unit of the response when offsets are chosen.
SLICES, LOGIT_STEPS = 16, 256
# Function words that tell a text's language.
LANGUAGES = {
    "en": "the and of to is that with for was are this be by from",
    "de": "der die und das den von zu mit sich auf ist nicht ein für",
    "fr": "le les des et du une que dans qui pour est pas au sur",
    "es": "el los las que del y en por con una para se su al",
}


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two table rows for each word of a binary array, for the word and its stem, and where each text's words begin and end."""
    hashes, offsets = word_hashes(texts, NOT_ALPHANUMERIC, STEM_BYTES)
    return (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.uint16), offsets


def _language_table() -> np.ndarray:
    table = np.zeros((1 << TABLE_BITS, len(LANGUAGES)), dtype=np.float32)
    for k, words in enumerate(LANGUAGES.values()):
        table[hashed_words(pa.array([words.encode()], pa.binary()))[0][:, 0], k] = 1
    return table


@dataclass
class Classifier:
    """``table``: word vectors; ``filters``: one matrix per width and place in the window; ``output``: the last unit."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    constant: float
    offsets: np.ndarray

    def responses(self, words: np.ndarray) -> list[np.ndarray]:
        """For each width, the filters' responses at every place of one or more joined texts."""
        vectors = self.table[words[:, 0]] + self.table[words[:, 1]]
        out = []
        for k, width in enumerate(WIDTHS):
            reply = vectors @ self.filters[width][0]
            for j in range(1, width):
                reply[:-j] += vectors[j:] @ self.filters[width][j]
            out.append(reply + self.bias[k])
        return out

    def strongest(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's strongest response to each filter, 0 at least."""
        pooled = np.zeros((len(offsets) - 1, len(WIDTHS) * FILTERS), dtype=np.float32)
        if len(words) == 0:
            return pooled
        for k, (width, reply) in enumerate(zip(WIDTHS, self.responses(words))):
            for j in range(1, width):  # windows that would reach into the next text
                ends = offsets[1:] - j
                reply[ends[ends >= offsets[:-1]]] = 0
            full = np.flatnonzero(np.diff(offsets))
            pooled[full, k * FILTERS:(k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(reply, offsets[full], axis=0), 0)
        return pooled

    def logits(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.strongest(words, offsets) @ self.output + self.constant

    def scores(self, words: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> np.ndarray:
        shifted = self.logits(words, offsets) - self.offsets[language_of(words, offsets, languages)]
        return 1 / (1 + np.exp(-np.clip(shifted.astype(np.float64) + np.log(CUT_OFF / (1 - CUT_OFF)), -30, 30)))


def language_of(words: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The number of the language with most function words; the first where there are none."""
    sums = np.concatenate((np.zeros((1, table.shape[1])), np.cumsum(table[words[:, 0]], axis=0, dtype=np.float64)))
    return np.argmax(sums[offsets[1:]] - sums[offsets[:-1]], axis=1)


class _Adam:
    def __init__(self, shape: tuple, rate: float):
        self.mean, self.square, self.rate, self.steps = np.zeros(shape, np.float32), np.zeros(shape, np.float32), rate, 0

    def step(self, value: np.ndarray, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        value -= self.rate * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-6)


def _untrained(seed: int = 3) -> Classifier:
    rng = np.random.default_rng(seed)
    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    return Classifier(small(1 << TABLE_BITS, DIMS) / np.float32(10), {w: small(w, DIMS, FILTERS) / np.float32(w) for w in WIDTHS},
                      np.zeros((len(WIDTHS), FILTERS), np.float32), np.abs(small(len(WIDTHS) * FILTERS)), -1.0,
                      np.zeros(len(LANGUAGES)))


def _peaks(model: Classifier, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each width and filter, its strongest response in a text, 0 at least, and where that is; long texts go piece by piece."""
    top, places = np.zeros((len(WIDTHS), FILTERS), np.float32), np.zeros((len(WIDTHS), FILTERS), int)
    for low in range(0, len(text), PIECE_WORDS):
        piece = text[low:low + PIECE_WORDS + max(WIDTHS) - 1]
        for k, reply in enumerate(model.responses(piece)):
            own = reply[:max(len(piece) - WIDTHS[k] + 1, 0)]
            if len(own):
                at = own.argmax(axis=0)
                value = own[at, np.arange(FILTERS)]
                places[k] = np.where(value > top[k], low + at, places[k])
                top[k] = np.maximum(top[k], value)
    return top, places


def train(model: Classifier, texts: list[np.ndarray], toxic: np.ndarray, updates: int = 0, batch: int = 64, seed: int = 3,
          rate: float = 0.02) -> Classifier:
    """Improve the classifier on texts given as table rows, in whole passes: one, or as many as it takes for ``updates`` steps."""
    rng = np.random.default_rng(seed)
    toxic, used = np.asarray(toxic, dtype=np.float32), np.arange(len(texts))
    steps = {"table": _Adam(model.table.shape, rate), "bias": _Adam(model.bias.shape, rate / 2), "output": _Adam(model.output.shape, rate / 2),
             "constant": _Adam((1,), rate / 2), **{w: _Adam(model.filters[w].shape, rate / 2) for w in WIDTHS}}
    constant = np.array([model.constant], np.float32)
    for _ in range(max(1, -(-updates * batch // max(len(used), 1)))):
        rng.shuffle(used)
        for low in range(0, len(used), batch):
            chosen = used[low:low + batch]
            peaks = [_peaks(model, texts[i]) for i in chosen]
            pooled = np.stack([top.ravel() for top, _ in peaks])
            error = (1 / (1 + np.exp(-(pooled @ model.output + constant[0]))) - toxic[chosen]) / len(chosen)
            back = np.outer(error, model.output) * (pooled > 0)
            gradients = {w: np.zeros_like(model.filters[w]) for w in WIDTHS}
            bias, rows, values = np.zeros_like(model.bias), [], []
            for i, own_back, (_, places) in zip(chosen, back.reshape(len(chosen), len(WIDTHS), FILTERS), peaks):
                for k, width in enumerate(WIDTHS):
                    if len(texts[i]) < width:
                        continue
                    own = own_back[k]
                    bias[k] += own
                    for j in range(width):
                        words = texts[i][places[k] + j]
                        gradients[width][j] += model.table[words].sum(axis=1).T * own
                        change = (model.filters[width][j] * own).T
                        rows += [words[:, 0], words[:, 1]]
                        values += [change, change]
            if rows:
                rows, slot = np.unique(np.concatenate(rows), return_inverse=True)
                summed = np.zeros((len(rows), DIMS), np.float32)
                np.add.at(summed, slot, np.concatenate(values))
                # Only the words seen in this batch move, each with its own running averages.
                table = steps["table"]
                table.mean[rows] += 0.1 * (summed - table.mean[rows])
                table.square[rows] += 0.01 * (summed**2 - table.square[rows])
                model.table[rows] -= table.rate * table.mean[rows] / (np.sqrt(table.square[rows]) + 1e-4)
            steps["output"].step(model.output, pooled.T @ error)
            steps["constant"].step(constant, np.array([error.sum()], np.float32))
            steps["bias"].step(model.bias, bias)
            for w in WIDTHS:
                steps[w].step(model.filters[w], gradients[w])
    model.constant = float(constant[0])
    return model


def _flat(model: Classifier) -> np.ndarray:
    return np.concatenate([model.table.ravel(), *[model.filters[w].ravel() for w in WIDTHS], model.bias.ravel(), model.output,
                           [model.constant]]).astype(np.float32)


def _from_flat(values: np.ndarray) -> Classifier:
    model = _untrained()
    shapes = [model.table.shape, *[model.filters[w].shape for w in WIDTHS], model.bias.shape, model.output.shape]
    parts = np.split(values, np.cumsum([np.prod(shape) for shape in shapes]))
    table, *filters, bias, output = [part.reshape(shape).copy() for part, shape in zip(parts, shapes)]
    return Classifier(table, dict(zip(WIDTHS, filters)), bias, output, float(parts[-1][0]), model.offsets)


def _examples(row: dict, held: bool) -> tuple[list[np.ndarray], np.ndarray]:
    """A part's texts and labels: the fifth that is held back for the languages' offsets, or the others."""
    order = np.random.default_rng(row["part"]).permutation(len(row["words"]))
    fifth = len(order) // 5
    chosen = order[:fifth] if held else order[fifth:]
    return [np.frombuffer(row["words"][i], dtype=np.uint16).reshape(-1, 2) for i in chosen], np.array(row["toxic"])[chosen]


def _part(documents: pa.Table, labels: pa.Table) -> pa.Table:
    """One row with all labelled documents of a part, as table rows, in an order that doesn't depend on how they came."""
    place = pc.index_in(documents["id"], labels["id"])
    known = pc.is_valid(place)
    texts, toxic = documents["text"].filter(known), labels["toxic"].take(place.filter(known)).to_pylist()
    words = []
    for batch in slices(iter(pa.table({"text": texts}).to_batches()), "text"):
        hashed, offsets = hashed_words(batch.column("text"))
        words += [hashed[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
    pairs = sorted(zip(words, toxic))
    part = (documents if len(documents) else labels)["part"][:1]
    return pa.table({"part": part, "words": pa.array([[w for w, _ in pairs]], pa.list_(pa.binary())),
                     "toxic": pa.array([[t for _, t in pairs]], pa.list_(pa.int32()))})


def _changes(start: Broadcast, **how):
    """Train on each part from the same start and give what changes, in slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                change = _flat(train(_from_flat(start.value), *_examples(row, held=False), **how)) - start.value
                cut = np.array_split(change, SLICES)
                yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([row["part"]] * SLICES, pa.int32()),
                                                  pa.array([c.tobytes() for c in cut], pa.binary())], ["slice", "part", "change"])
    return run


def _mean_change(changes: pa.Table) -> pa.Table:
    """Each value's mean change over the parts that changed it: a rare word's vector follows the parts that have the word."""
    total = count = 0
    for change in changes.sort_by("part")["change"]:
        values = np.frombuffer(change.as_buffer(), dtype=np.float32)
        total, count = total + values.astype(np.float64), count + (values != 0)
    return pa.table({"slice": changes["slice"][:1], "change": pa.array([(total / np.maximum(count, 1)).astype(np.float32).tobytes()], pa.binary())})


def _improved(parts: DataFrame, values: np.ndarray, **how) -> np.ndarray:
    start = parts.sparkSession.sparkContext.broadcast(values)
    changes = parts.mapInArrow(_changes(start, **how), "slice int, part int, change binary")
    mean = changes.groupBy("slice").applyInArrow(_mean_change, "slice int, change binary").toArrow().sort_by("slice")
    return values + np.concatenate([np.frombuffer(c.as_buffer(), dtype=np.float32) for c in mean["change"]])


def _responses_held_back(model: Broadcast, at_once: int = 64):
    """Count the held-back texts by language and rounded response: those that are toxic and all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, languages = model.value
        for batch in batches:
            for row in batch.to_pylist():
                texts, toxic = _examples(row, held=True)
                for low in range(0, len(texts), at_once):
                    some = texts[low:low + at_once]
                    words, offsets = np.concatenate(some), np.concatenate(([0], np.cumsum([len(t) for t in some]))).astype(np.int64)
                    steps = np.rint(np.clip(fitted.logits(words, offsets), -100, 100) * LOGIT_STEPS).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(language_of(words, offsets, languages), pa.int32()), pa.array(steps),
                                                      pa.array(toxic[low:low + at_once], pa.int32())], ["language", "step", "toxic"])
    return run


def _calibrate(parts: DataFrame, model: Classifier, least: int = 20) -> None:
    """Choose each language's offset so that most held-back texts fall on the right side of the cut-off.

    Languages with fewer than ``least`` toxic texts take the offset of all.
    """
    shared = parts.sparkSession.sparkContext.broadcast((model, _language_table()))
    counts = (parts.mapInArrow(_responses_held_back(shared), "language int, step int, toxic int")
              .groupBy("language", "step").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toArrow())
    language, step, toxic, texts = (counts[c].to_numpy() for c in ("language", "step", "toxic", "texts"))

    def best(of: np.ndarray) -> float:
        steps, slot = np.unique(-step[of], return_inverse=True)
        right = np.concatenate(([0], np.cumsum(np.bincount(slot, (2 * toxic - texts)[of]))))
        most = np.flatnonzero(right == right.max())  # the middle of the widest agreement is the safest place
        cuts = np.concatenate(([-steps[0] + LOGIT_STEPS], -steps, [-steps[-1] - LOGIT_STEPS])) / LOGIT_STEPS
        k = most[len(most) // 2]
        return float((cuts[k] + cuts[k + 1]) / 2)

    everything = best(np.arange(len(step))) if len(step) else 0.0
    for k in range(len(LANGUAGES)):
        of = np.flatnonzero(language == k)
        model.offsets[k] = best(of) if toxic[of].sum() >= least else everything


def fit(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic",
        part_bytes: int = 32 << 20) -> Classifier:
    """Train on all labelled documents, whole texts, of which a fifth serves to choose the languages' offsets.

    Documents are dealt by a hash of their ids into parts with about
    ``part_bytes`` of text, so that a task never holds more.  The first part
    gives the model its shape; then all parts improve it side by side, each
    from the same start, and their changes are averaged.  Rows with a null id,
    text or label are no examples.  With fewer than ten examples, or examples
    of one kind only, every document gets the same score.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text")).filter("id is not null and text is not null")
    chosen = labels.select(F.col(id).cast(texts.schema["id"].dataType).alias("id"), F.col(toxic).cast("int").alias("toxic")).filter("id is not null and toxic in (0, 1)")
    n = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // part_bytes)
    part = F.pmod(F.xxhash64(F.lit("part"), F.col("id").cast("string")), F.lit(n)).cast("int").alias("part")
    parts = saved(texts.select("id", "text", part).groupBy("part").cogroup(chosen.select("id", "toxic", part).dropDuplicates(["id"]).groupBy("part"))
                  .applyInArrow(_part, "part int, words array<binary>, toxic array<int>").filter(F.size("toxic") > 0), "toxicity-examples")
    count, found = parts.agg(F.sum(F.size("toxic")), F.sum(F.aggregate("toxic", F.lit(0), lambda a, b: a + b))).first()
    model = _untrained()
    if (count or 0) < 10 or found in (0, count):
        # Nothing to tell apart: every text gets the same low or high score.
        model.output[:] = 0
        model.constant = 3.0 if count and found == count else -3.0
        return model
    first = parts.agg(F.min("part")).first()[0]
    values = _improved(parts.filter(F.col("part") == first), _flat(model), updates=600)
    for _ in range(ROUNDS if n > 1 else 0):
        values = _improved(parts, values)
    model = _from_flat(values)
    _calibrate(parts, model)
    return model


def score_documents(documents: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is more likely toxic), from the whole text alone.

    Null and empty texts get the score of a text without words.  An input
    column named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model, _language_table()))

    @F.pandas_udf("double")
    def score(texts):
        fitted, languages = shared.value
        whole = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
        parts = [fitted.scores(*hashed_words(part.column("text")), languages) for part in slices(iter([whole]), "text")]
        return texts.__class__(np.concatenate(parts) if parts else [], dtype="float64")

    return documents.withColumn("score", score(F.col(text).cast("binary")))


def held_out(id: Column) -> Column:
    """Whether a document's labels are kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(id.cast("string")) % 3 == 1, F.lit(False))
