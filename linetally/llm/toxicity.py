"""Toxic documents by a support vector machine on a string kernel that tolerates gaps.

The kernel of two words counts the four-letter subsequences they share, with up
to two other characters in between, each taking a fifth off the count. ``idiot``,
``idxiot`` and ``idiots`` are therefore close. Word ends count as letters. Words
are lower-cased and freed of punctuation, so ``i.d.i.o.t`` is ``idiot``.

Labels belong to documents, but an insult is one word. Training therefore guesses
the telling words of toxic documents, learns to tell these from the words of
clean documents, guesses again with what it has learned, and ends with a curve
that turns a document's highest word into a probability. Nyström landmarks stand
for the kernel: a word is described by its similarity to each of them. As each
similarity is a sum over subsequences, so is the learned score, and scoring a
text looks up one weight for each of its subsequences.

Other toxic documents hold no word of their own, but use some words far more
than clean ones do. A second machine therefore compares whole documents: two are
close if their words share subsequences on average, with labelled documents as
landmarks. A document's score is the higher of both probabilities.

A null or empty text scores like one without any telling word. Without labels of
both kinds every document scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.wordarrays import plain, slices, words_of

#: Documents of each label that training reads at most, those with the smallest hash, and their longest text.
SAMPLE = {1: 1500, 0: 3000}
LONGEST_SAMPLE = 20_000
LANDMARKS = 256
WORDS_IN_TRAINING = 20_000
ROUNDS = 3
#: Share of the clean documents whose highest word a telling word must pass.
USUAL = 0.98
THRESHOLD = 0.7

#: Labelled documents of each kind that stand for the kernel of documents, and the weight of an error against a plain model.
DOCUMENT_LANDMARKS = 400
DOCUMENT_COST = 100.0
#: Share of the clean documents that this second machine must leave below the threshold.
CLEAN_BELOW_THRESHOLD = 0.999

_BITS = 20
#: Binary logarithm of the places in a document's profile, which subsequences share, and the profiles held at once.
_PLACES_BITS = 13
_TEXTS_AT_ONCE = 128
#: Places of the four letters of a subsequence, and its weight by the span it covers.
_PATTERNS = [(0, a, b, span) for span in (3, 4, 5) for a, b in combinations(range(1, span), 2)]
_WEIGHT = {3: 1.0, 4: 0.8, 5: 0.64}
#: A fixed random number for each byte at each of the four places; their sum names a subsequence.
_CODES = np.random.default_rng(7).integers(0, 1 << 32, (4, 256), dtype=np.uint32)


@dataclass
class Letters:
    """Words as one stream with single blanks: word ``i`` spans ``begin[i]`` up to the next, its first blank included."""

    stream: np.ndarray
    begin: np.ndarray
    norm: np.ndarray
    first: np.ndarray

    def sums(self, weights: np.ndarray, found: list[tuple[int, np.ndarray]] | None = None) -> np.ndarray:
        """For every word, the weighted sum of ``weights`` over its subsequences, for a word of length one."""
        total = np.zeros(len(self.stream) - 1, np.float32)
        for span, places in found or self.subsequences():
            total[: len(places)] += weights[places] * np.float32(_WEIGHT[span])
        return np.add.reduceat(total, self.begin) / self.norm if len(self.begin) else total[:0]

    def subsequences(self) -> Iterator[tuple[int, np.ndarray]]:
        """Span and numbers of the subsequences from each place; those that leave the word have the number 0."""
        codes = [c[self.stream] for c in _CODES]
        ends = np.append(self.begin[1:], len(self.stream) - 1)[: len(self.begin)]
        left = np.repeat(ends, np.diff(np.append(self.begin, len(self.stream) - 1))) - np.arange(len(self.stream) - 1)
        for _, a, b, span in _PATTERNS:
            n = max(0, len(self.stream) - span)
            name = codes[0][:n] + codes[1][a : a + n] + codes[2][b : b + n] + codes[3][span : span + n]
            yield span, np.where(left[:n] >= span, (name >> np.uint32(32 - _BITS)) | np.uint32(1), np.uint32(0))

    def profiles(self, subsequences: list[tuple[int, np.ndarray]] | None = None) -> np.ndarray:
        """One row for each text: the mean of its words' subsequence counts, every word having length one."""
        places, lengths = 1 << _PLACES_BITS, np.diff(np.append(self.begin, len(self.stream) - 1))
        found = np.zeros((len(self.first) - 1, places), np.float32)
        words = np.diff(self.first)
        row = np.repeat(np.repeat(np.arange(len(words)) * places, words), lengths)
        share = np.repeat((1 / (self.norm * np.repeat(words, words))).astype(np.float32), lengths)
        for span, names in subsequences or self.subsequences():
            n = len(names)
            amount = share[:n] * (names > 0) * np.float32(_WEIGHT[span])
            np.add.at(found.reshape(-1), row[:n] + (names >> np.uint32(_BITS - _PLACES_BITS)), amount)
        return found

    def word(self, i: int) -> str:
        """Word ``i``, spelled out."""
        end = self.begin[i + 1] if i + 1 < len(self.begin) else len(self.stream) - 1
        return self.stream[self.begin[i] + 1 : end].tobytes().decode("utf-8", "replace")


def letters_of(texts: pa.Array) -> Letters:
    """The words of a string column, ready for the kernel."""
    words = words_of(plain(texts))
    size = words.end - words.start
    begin = np.concatenate([[0], np.cumsum(size + 1)])
    stream = np.full(begin[-1] + 1, 32, np.uint8)
    inside = np.ones(len(stream), bool)
    inside[begin] = False
    blank = (words.data == 32) | ((words.data - np.uint8(9)) <= 4)
    stream[inside] = words.data[~blank]
    # A word of n letters and two ends has n + 2 - span places for each subsequence of that span.
    square = sum(np.maximum(size + 2 - span, 0) * _WEIGHT[span] ** 2 for *_, span in _PATTERNS)
    return Letters(stream, begin[:-1], np.sqrt(np.maximum(square, 1)).astype(np.float32), words.first)


@dataclass
class Manner:
    """How toxic documents choose their words: a direction among document profiles, and its curve to a probability."""

    mean: np.ndarray
    spread: np.ndarray
    direction: np.ndarray
    slope: float
    middle: float

    def probability(self, profiles: np.ndarray) -> np.ndarray:
        """Probability that each profile is that of a toxic document; 0 for one without words."""
        # The same as the standard profile times the direction, without writing the standard profile out.
        along, shared = (profiles @ np.stack([self.direction / self.spread, self.mean / self.spread**2], 1)).T
        square = np.square(profiles) @ self.spread**-2 - 2 * shared + np.square(self.mean / self.spread).sum()
        x = (along - (self.mean / self.spread) @ self.direction) / np.sqrt(np.maximum(square, 1e-12))
        return np.where(profiles.any(axis=1), _logistic(self.slope, self.middle, x), 0.0)


def _logistic(slope: float, middle: float, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * (x - middle), -50, 50)))


def _standard(profiles: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Profiles as differences from the mean, rare subsequences raised, each of length one."""
    moved = (profiles - mean) / spread
    return moved / (np.linalg.norm(moved, axis=1, keepdims=True) + np.float32(1e-9))


@dataclass
class ToxicityModel:
    """Weights of subsequences, the curve from a document's highest word to a probability, and the manner of whole documents."""

    weights: np.ndarray
    slope: float
    middle: float
    manner: Manner | None = None

    def __getstate__(self) -> dict:
        used = np.flatnonzero(self.weights)
        return {"used": used, "values": self.weights[used], "slope": self.slope, "middle": self.middle, "manner": self.manner}

    def __setstate__(self, state: dict) -> None:
        self.weights = np.zeros(1 << _BITS, np.float32)
        self.weights[state["used"]] = state["values"]
        self.slope, self.middle, self.manner = state["slope"], state["middle"], state["manner"]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        found = [np.zeros(0)]
        for low in range(0, len(texts), _TEXTS_AT_ONCE):
            letters = letters_of(texts.slice(low, _TEXTS_AT_ONCE))
            parts = list(letters.subsequences())
            score = _logistic(self.slope, self.middle, _highest(letters.sums(self.weights, parts), letters.first))
            found.append(np.maximum(score, self.manner.probability(letters.profiles(parts))) if self.manner else score)
        return np.concatenate(found)


def _highest(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The highest value of each text, 0 at least."""
    best = np.zeros(len(first) - 1)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        best[filled] = np.maximum(np.maximum.reduceat(values, first[filled]), 0)
    return best


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights, the last one the offset, of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    w, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(30):
        a = x[active] * cost[active, None]
        w = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        before, active = active, y * (x @ w) < 1
        if (before == active).all():
            break
    return w


def _surplus(parts: list[Letters], toxic: np.ndarray) -> np.ndarray:
    """A first guess for every word: how much more often than by chance its runs of four letters are in toxic texts."""
    size = 1 << _BITS
    seen, of_toxic, before, runs = np.zeros(size), np.zeros(size), 0, []
    for part in parts:
        _, names = next(part.subsequences())
        lengths = np.diff(np.append(part.begin, len(part.stream) - 1))
        text = before + np.repeat(np.repeat(np.arange(len(part.first) - 1), np.diff(part.first)), lengths)[: len(names)]
        pairs = np.unique((text << _BITS) | names)
        seen += np.bincount(pairs & (size - 1), minlength=size)
        of_toxic += np.bincount(pairs & (size - 1), toxic[pairs >> _BITS], size)
        before += len(part.first) - 1
        runs.append(names)
    expected = seen * toxic.mean()
    surplus = (of_toxic - expected) / np.sqrt(expected + 1)
    surplus[0] = 0
    scores = []
    for part, names in zip(parts, runs):
        evidence = np.zeros(max(0, len(part.stream) - 1))
        evidence[: len(names)] = surplus[names]
        if len(part.begin):
            scores.append(np.add.reduceat(evidence, part.begin) / np.maximum(np.diff(np.append(part.begin, len(evidence))), 4))
    return np.concatenate(scores)


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Learn from texts and their labels, 1 for toxic."""
    nothing = ToxicityModel(np.zeros(1 << _BITS, np.float32), 0.0, 0.0)
    if not (0 < toxic.sum() < len(toxic)):
        return ToxicityModel(nothing.weights, 1.0, 50.0)
    # Letters of a few texts at a time; what is kept for all texts is a few numbers for each word.
    parts = [letters_of(p.column(0)) for p in slices(pa.record_batch({"text": pa.array(texts, pa.string())}), "text", 1 << 20)]
    text_of = np.repeat(np.arange(len(texts)), np.concatenate([np.diff(p.first) for p in parts]))
    bad = toxic[text_of].astype(bool)
    if not bad.any() or bad.all():
        return ToxicityModel(nothing.weights, 1.0, 50.0)
    score = _surplus(parts, toxic)
    model, rng = nothing, np.random.default_rng(11)
    ahead = np.cumsum([0, *(len(p.begin) for p in parts)])
    for _ in range(ROUNDS):
        top = np.full(len(texts), -1)
        order = np.argsort(score, kind="stable")
        top[text_of[order]] = order  # the last one, and so the highest, stays
        telling, hard = top[(toxic == 1) & (top >= 0)], top[(toxic == 0) & (top >= 0)]
        # Some labels are wrong: a word tells only what hardly any clean document has.
        usual = np.quantile(score[hard], USUAL)
        above = np.flatnonzero(bad & (score > usual))
        telling, clean = above if len(above) else telling, np.flatnonzero(~bad)
        chosen = np.concatenate([telling, hard, rng.choice(clean, min(len(clean), WORDS_IN_TRAINING))])
        part = np.searchsorted(ahead, chosen, "right") - 1
        spelled = [parts[p].word(i - ahead[p]) for p, i in zip(part.tolist(), chosen.tolist())]
        labelled = [(w, k < len(telling)) for k, w in enumerate(spelled) if w]
        words, times = np.unique(np.array([f"{int(t)}{w}" for w, t in labelled]), return_counts=True)
        y = np.where(np.char.startswith(words, "1"), 1.0, -1.0)
        words = [w[1:] for w in words.tolist()]
        positive, negative = np.flatnonzero(y > 0), np.flatnonzero(y < 0)
        marks = np.concatenate(
            [positive[np.argsort(-times[positive], kind="stable")[: LANDMARKS // 2]], rng.permutation(negative)[: LANDMARKS // 2]]
        )
        own = letters_of(pa.array(words, pa.string()))
        found = [(span, names) for span, names in own.subsequences()]
        word_ends = np.append(own.begin[1:], len(own.stream) - 1)
        tables, kernel = [], np.zeros((len(words), len(marks)))
        for column, mark in enumerate(marks):
            table = np.zeros(1 << _BITS, np.float32)
            for span, names in found:
                np.add.at(table, names[own.begin[mark] : word_ends[mark]], _WEIGHT[span] / own.norm[mark])
            table[0] = 0
            used = np.flatnonzero(table)
            tables.append((used, table[used]))
            total = np.zeros(len(own.stream) - 1, np.float32)
            for span, names in found:
                total[: len(names)] += table[names] * np.float32(_WEIGHT[span])
            kernel[:, column] = np.add.reduceat(total, own.begin) / own.norm
        values, vectors = np.linalg.eigh(kernel[marks] + 1e-6 * np.eye(len(marks)))
        live = values > 1e-4
        root = vectors[:, live] / np.sqrt(values[live])
        cost = times / np.where(y > 0, times[positive].sum(), times[negative].sum()) * len(words) / 4
        learned = _svm(kernel @ root, y, cost)
        weights = np.zeros(1 << _BITS, np.float32)
        for share, (used, amount) in zip(root @ learned[:-1], tables):
            weights[used] += np.float32(share) * amount
        score = np.concatenate([p.sums(weights) for p in parts])
        model = ToxicityModel(weights, 1.0, 0.0)

    highest = _highest(score, np.searchsorted(text_of, np.arange(len(texts) + 1)))
    model.slope, model.middle = _curve(highest, toxic)
    model.manner = _manner(texts, toxic)
    return model


def _manner(texts: list[str], toxic: np.ndarray) -> Manner | None:
    """Learn from whole documents; None where a label has fewer than two."""
    kinds = [np.flatnonzero(toxic == label) for label in (1, 0)]
    if min(map(len, kinds)) < 2:
        return None

    def profiles(rows: np.ndarray) -> Iterator[np.ndarray]:
        for low in range(0, len(rows), _TEXTS_AT_ONCE):
            yield letters_of(pa.array([texts[i] for i in rows[low : low + _TEXTS_AT_ONCE]], pa.string())).profiles()

    everything, total, squares = np.arange(len(texts)), 0.0, 0.0
    for part in profiles(everything):
        total, squares = total + part.sum(0, dtype=float), squares + np.square(part).sum(0, dtype=float)
    mean = total / len(texts)
    deviation = np.sqrt(np.maximum(squares / len(texts) - mean**2, 0))
    mean, spread = mean.astype(np.float32), np.sqrt(deviation + 1e-5).astype(np.float32)

    rng = np.random.default_rng(5)
    marks = np.concatenate([rng.permutation(kind)[:DOCUMENT_LANDMARKS] for kind in kinds])
    landmarks = np.concatenate([_standard(part, mean, spread) for part in profiles(marks)])
    kernel = np.concatenate([_standard(part, mean, spread) @ landmarks.T for part in profiles(everything)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[marks])
    live = values > 1e-6 * max(values[-1], 1e-6)
    root = vectors[:, live] / np.sqrt(values[live])
    x, y = kernel @ root, np.where(toxic == 1, 1.0, -1.0)
    cost = np.where(toxic == 1, len(kinds[1]) / len(kinds[0]), 1.0) * DOCUMENT_COST

    # The curve is fitted to scores of documents that the machine had not seen.
    unseen, fold = np.zeros(len(texts)), np.zeros(len(texts), int)
    for kind in kinds:
        fold[kind] = np.arange(len(kind)) % 5
    for f in range(5):
        learned = _svm(x[fold != f], y[fold != f], cost[fold != f])
        unseen[fold == f] = x[fold == f] @ learned[:-1] + learned[-1]
    slope, middle = _curve(unseen, toxic)
    # The sample holds more toxic documents than a corpus does, so clean ones set the threshold.
    highest = np.quantile(unseen[kinds[1]], CLEAN_BELOW_THRESHOLD)
    middle = max(middle, highest - np.log(THRESHOLD / (1 - THRESHOLD)) / slope)
    learned = _svm(x, y, cost)
    return Manner(mean, spread, ((root @ learned[:-1]) @ landmarks).astype(np.float32), slope, middle - learned[-1])


def _curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits the labels, which count as slightly uncertain."""
    good, bad = (toxic == 0).sum(), (toxic == 1).sum()
    target = np.where(toxic == 1, (bad + 1) / (bad + 2), 1 / (good + 2))
    features, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        step = np.linalg.solve(
            (features * (p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2), features.T @ (target - p) - 1e-3 * w
        )
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return (float(w[0]), float(-w[1] / w[0])) if w[0] > 0 else (1.0, 50.0)


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic") -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents: ``SAMPLE`` of each label, by smallest hash."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic"))
    first = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(most) for label, most in SAMPLE.items()
    ]
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # Only the labels are sorted; the few chosen ids then go to every task that reads texts.
    sample = (
        rows.join(F.broadcast(first[0].unionByName(first[1])), "id")
        .where(F.char_length("text") <= LONGEST_SAMPLE)
        .orderBy("id", "text")
        .collect()
    )
    return train([r.text for r in sample], np.array([r.toxic for r in sample], int))


def score_documents(documents: DataFrame, model: ToxicityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, score`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(shared.value.scores(part.column("text")))})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(work, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` that score below the threshold, all columns kept."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(shared.value.scores(part.column(text)) < THRESHOLD))

    return documents.mapInArrow(work, documents.schema)
