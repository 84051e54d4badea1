"""Toxic spans by a linear-chain conditional random field.

Every word of a text is tagged clean or toxic.  Labels exist for documents
only, so words of toxic documents are labelled first: those whose form keeps
turning up in toxic documents and hardly in others.
The field learns from these tokens; its forward-backward marginals give each
word's probability, the offending spans and the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents
from kestrel.session import ship_package
from kestrel.sources.tables import read_table_file

FOLDS = 5
# Labelled documents to learn from, per label; the driver holds their texts.
SAMPLE = 1500
PREFIXES = range(3, 9)
MARKS = ".,;:!?…#*$%&|<>\"'’”“()[]«»"
LANE = 256
WORDS_KEPT = 1_000_000


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, without marks around it."""
    core = word.strip(MARKS)
    return [f"={core}", *(core[:n] for n in PREFIXES if n <= len(core))] if core else []


def without_near_copies(texts: list[list[str]], width: int = 5) -> list[int]:
    """Positions of the texts of which at most half the word shingles came before."""
    seen, kept = set(), []
    for at, words in enumerate(texts):
        shingles = {hash(tuple(words[k:k + width])) for k in range(max(1, len(words) - width + 1))}
        if 2 * len(shingles & seen) <= len(shingles):
            kept.append(at)
        seen |= shingles
    return kept


def toxic_forms(texts: list[list[str]], toxic: np.ndarray, least: int = 4, log_odds: float = 3.0) -> set[str]:
    """Features that mark a word as toxic: at least ``least`` toxic texts have them, and hardly any others."""
    found = Counter(), Counter()
    for words, label in zip(texts, toxic):
        found[label].update({feature for word in set(words) for feature in word_features(word)})
    totals = [1 + int((toxic == label).sum()) for label in (0, 1)]
    return {
        feature for feature, count in found[1].items()
        if count >= least
        and np.log((count + 0.5) / totals[1]) - np.log((found[0][feature] + 0.5) / totals[0]) > log_odds
    }


class ToxicTagger:
    """Weights of the field: one per feature, a bias, and the four transitions."""

    def __init__(self, weights: dict[str, float], bias: float, transitions: np.ndarray, calibration: np.ndarray):
        self.weights, self.bias = weights, bias
        self.transitions, self.calibration = transitions, calibration
        self.known: dict[str, float] = {}

    def potential(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            value = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
            self.known[word] = value
        return value

    def marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The probability of being toxic for every word of every text."""
        lengths = np.array([len(words) for words in texts], dtype=np.int64)
        potentials = [np.fromiter(map(self.potential, words), dtype=float, count=len(words)) for words in texts]
        return chain_marginals(potentials, lengths, np.exp(self.transitions))

    def summary(self, marginals: np.ndarray) -> np.ndarray:
        """What a document's score rests on: its most toxic word and the expected number of them."""
        top = np.clip(marginals.max(initial=0.0), 1e-6, 1 - 1e-6)
        return np.array([1.0, np.log(top / (1 - top)), np.log1p(marginals[marginals > 0.05].sum())])

    def score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.summary(marginals) @ self.calibration, -30, 30))))


def chain_marginals(potentials: list[np.ndarray], lengths: np.ndarray, transition: np.ndarray) -> list[np.ndarray]:
    """Exact forward-backward over many chains of two states at once.

    Chains are cut into lanes of equal length that advance together.  The
    product of a lane's steps carries the state from lane to lane, so a long
    text is not one long loop and loses nothing at the cuts.
    """
    lanes = [values[at:at + LANE] for values in potentials for at in range(0, len(values), LANE)]
    if not lanes:
        return [np.empty(0) for _ in potentials]
    first = np.array([at == 0 for values in potentials for at in range(0, len(values), LANE)])
    used = np.array([len(lane) for lane in lanes])
    width = used.max()
    toxic = np.zeros((width, len(lanes)))
    for k, lane in enumerate(lanes):
        toxic[:len(lane), k] = np.exp(np.clip(lane, -30, 30))
    live = np.arange(width)[:, None] < used[None, :]

    def step(state, at):  # state: lanes x (rows x) 2, through the transition, then the word's potential
        new = state @ transition
        new[..., 1] *= toxic[at][(...,) + (None,) * (new.ndim - 2)]
        new /= new.sum(axis=-1).max(axis=-1 if new.ndim == 3 else 0, keepdims=True)[..., None] if new.ndim == 3 \
            else new.sum(axis=-1, keepdims=True)
        return np.where(live[at][(...,) + (None,) * (new.ndim - 1)], new, state)

    through = np.broadcast_to(np.eye(2), (len(lanes), 2, 2)).copy()
    for at in range(width):
        through = step(through, at)
    entering, leaving = np.ones((len(lanes), 2)), np.ones((len(lanes), 2))
    for k in range(1, len(lanes)):
        if not first[k]:
            state = entering[k - 1] @ through[k - 1]
            entering[k] = state / state.sum()
    for k in range(len(lanes) - 2, -1, -1):
        if not first[k + 1]:
            state = through[k + 1] @ leaving[k + 1]
            leaving[k] = state / state.sum()
    forward = np.empty((width, len(lanes), 2))
    state = entering
    for at in range(width):
        state = forward[at] = step(state, at)
    result, state = np.empty((width, len(lanes))), leaving
    for at in range(width - 1, -1, -1):
        both = forward[at] * state
        result[at] = both[:, 1] / both.sum(axis=1)
        after = state * np.stack([np.ones(len(lanes)), toxic[at]], axis=1) @ transition.T
        state = np.where(live[at][:, None], after / after.sum(axis=1, keepdims=True), state)
    flat = np.concatenate([result[:n, k] for k, n in enumerate(used)])
    return np.split(flat, np.cumsum(lengths)[:-1])


def fit_tagger(texts: list[str | None], labels: list[int], passes: int = 60, rate: float = 0.2) -> ToxicTagger:
    """Learn the field from documents and their labels.

    The likelihood of the labelled tokens is climbed by gradient steps on
    segments of up to 32 words: all that hold a toxic token, and two others drawn
    from the whole of each text.
    """
    split = [(text or "").lower().split() for text in texts]
    kept = without_near_copies(split)
    split, toxic = [split[k] for k in kept], np.array([labels[k] for k in kept], dtype=np.int64)
    forms = toxic_forms(split, toxic)
    segments = []
    for number, (words, label) in enumerate(zip(split, toxic)):
        marked = [bool(label) and not forms.isdisjoint(word_features(word)) for word in words]
        places = range(0, len(words), 32)
        hits = [at for at in places if any(marked[at:at + 32])]
        plain = sorted(set(places).difference(hits), key=lambda at: crc32(f"{number}:{at}".encode()))[:2]
        segments.extend((words[at:at + 32], marked[at:at + 32]) for at in hits + plain)
    common = Counter(f for words, _ in segments for word in set(words) for f in word_features(word))
    index = {f: k for k, f in enumerate(f for f, n in common.items() if n >= 3)}
    width, count = 32, max(1, len(segments))
    live, truth = np.zeros((width, count), dtype=bool), np.zeros((width, count))
    places, columns = [], []
    for k, (words, marked) in enumerate(segments):
        live[:len(words), k], truth[:len(words), k] = True, marked
        for at, word in enumerate(words):
            own = [index[f] for f in word_features(word) if f in index]
            places.extend([at * count + k] * len(own))
            columns.extend(own)
    places, columns = np.array(places, dtype=np.int64), np.array(columns, dtype=np.int64)
    n = len(index)
    values, speed = np.zeros(n + 5), np.full(n + 5, 1e-8)
    values[n] = -3.0
    pairs = live[1:]
    seen_pairs = np.array([[((truth[:-1] == a) & (truth[1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(passes):
        potential = np.bincount(places, values[columns], width * count).reshape(width, count) + values[n]
        toxic_factor, transition = np.exp(np.clip(potential, -30, 30)), np.exp(values[n + 1:].reshape(2, 2))
        factor = np.stack([np.ones_like(toxic_factor), toxic_factor], axis=2)
        ahead, behind = np.empty_like(factor), np.ones_like(factor)
        ahead[0] = factor[0] / factor[0].sum(axis=1, keepdims=True)
        for at in range(1, width):
            state = ahead[at - 1] @ transition * factor[at]
            ahead[at] = state / state.sum(axis=1, keepdims=True)
        for at in range(width - 2, -1, -1):
            state = (behind[at + 1] * factor[at + 1]) @ transition.T
            behind[at] = np.where(live[at + 1][:, None], state / state.sum(axis=1, keepdims=True), 1.0)
        both = ahead * behind
        marginal = both[..., 1] / both.sum(axis=2)
        joint = ahead[:-1, :, :, None] * transition * (factor * behind)[1:, :, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        error = np.where(live, truth - marginal, 0.0)
        slope = np.concatenate([
            np.bincount(columns, error.ravel()[places], n) if n else np.empty(0), [error.sum()],
            (seen_pairs - (joint * pairs[:, :, None, None]).sum(axis=(0, 1))).ravel()]) - 0.1 * values
        speed += slope ** 2
        values += rate * slope / np.sqrt(speed)
    weights = {f: float(values[k]) for f, k in index.items() if abs(values[k]) > 1e-3}
    tagger = ToxicTagger(weights, float(values[n]), values[n + 1:].reshape(2, 2), np.zeros(3))
    tagger.calibration = calibrated(np.array([tagger.summary(m) for m in tagger.marginals(split)]).reshape(-1, 3), toxic)
    return tagger


def calibrated(inputs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the document labels, by Newton steps."""
    weights = np.array([-1.0, 0.1, 0.1])
    for _ in range(25 if len(toxic) else 0):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(3)
        weights = weights + np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.1 * weights)
    return weights


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> DataFrame:
    """Texts and labels of at most ``per_label`` documents of each label outside the held-out fold.

    They are the first in the order of a hash of their id.  Texts are joined
    after the choice, so no more than these are moved.
    """
    rows = labels.where(labels["toxic"].isNotNull() & ~held_out(labels["doc_id"])).select(
        F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("label"),
        F.xxhash64("doc_id").alias("draw"))
    chosen = [rows.where(F.col("label") == label).orderBy("draw", "labelled_id").limit(per_label) for label in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    return docs.select(docs["doc_id"], docs["text"]).join(sample, F.col("doc_id") == F.col("labelled_id")).select(
        "doc_id", "text", "label")


def held_out(doc_id):
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def score_toxicity(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """Score whole texts: ``doc_id``, ``held_out``, ``score``, ``predicted``, ``spans``.

    ``spans`` has start, end and probability of every word that is more likely
    toxic than not.  NULL and empty texts have no words and the score of a text
    without any toxic word.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("score double, spans array<struct<start:int,end:int,probability:double>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for at in range(0, len(texts), 256):
            part = [text or "" for text in texts[at:at + 256]]
            for text, chances in zip(part, model.value.marginals([text.lower().split() for text in part])):
                toxic = np.flatnonzero(chances > 0.5)
                places = [m.span() for m in re.finditer(r"\S+", text)] if len(toxic) else []
                rows.append((model.value.score(chances),
                             [(*places[k], float(chances[k])) for k in toxic if k < len(places)]))
        return pd.DataFrame(rows, columns=["score", "spans"])

    return docs.select(docs["doc_id"], held_out(docs["doc_id"]).alias("held_out"), tag(docs["text"]).alias("tagged")).select(
        "doc_id", "held_out", "tagged.score", (F.col("tagged.score") >= 0.5).cast("int").alias("predicted"), "tagged.spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by a tagger learnt from the ``labels`` table."""
    docs = documents(spark, folder)
    sample = training_sample(docs, read_table_file(spark, folder, "labels")).collect()
    sample.sort(key=lambda row: row["doc_id"])
    return score_toxicity(docs, fit_tagger([row["text"] for row in sample], [row["label"] for row in sample]))
