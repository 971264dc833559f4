"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the three-letter subsequences they share.  The letters may stand apart,
each gap costs weight, so ``i-d1ot`` still resembles ``idiot`` and an inflected insult its stem.  A
sentence is the sum of its words, seen through their similarity to a few dozen landmark words and
stems (the Nyström approximation of the kernel), and a linear support vector machine
separates toxic sentences from clean ones.

Labels mark whole documents.  A toxic one need hold only one toxic sentence, so training
alternates between picking the toxic sentences of toxic documents, with the most toxic one
of each clean document against them, and fitting to these.  A document's score follows
from its most toxic sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distances from the first to the second and from there to the third letter; each skipped letter costs GAP.
PATTERNS = [(1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1)]
GAP = 0.7
#: Words less similar to a landmark than this are taken as unlike it; above, weight rises exponentially.
UNLIKE, SHARPNESS = 0.58, 1.0
LONGEST_WORD = 40
#: Longer sentences are read in parts of so many words, or many mild words would add up.
SENTENCE_WORDS = 30
#: A text is judged by so many of its most toxic sentences.
JUDGED = 2
REMEMBERED_WORDS = 600_000
#: A landmark is at least e to this power as frequent in toxic texts as in clean ones.
TELLING = 1.5
#: New words of so many texts are compared with the landmarks together.
TEXTS_AT_ONCE = 256
#: Marks say nothing about a word, around it or inserted between its letters.
_MARKS = dict.fromkeys(map(ord, "#*$%&|!?.:;\"'()[]<>-_~+=/\\"))
_SENTENCE_END = re.compile(r"[.!?]+\s|\n")
_LETTERS = re.compile(r" \w \w \w ")
_SPELT_OUT = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
_START, _END = 62, 63
STEM = "…"


def sentences(text: str | None) -> list[set[str]]:
    """Distinct lower-case words of each sentence; single letters in a row make one word.

    Over-long words and sentences are cut into parts.
    """
    text = (text or "").lower().replace(",", " ")
    if _LETTERS.search(text):
        text = _SPELT_OUT.sub(lambda m: m[0].replace(" ", ""), text)
    found = []
    for part in _SENTENCE_END.split(text):
        words = part.split()
        if len(part) > LONGEST_WORD and len(max(words, key=len, default="")) > LONGEST_WORD:
            words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD - 5)]
        found += [set(words[at : at + SENTENCE_WORDS]) for at in range(0, len(words), SENTENCE_WORDS)]
    return found


def bare(word: str) -> str:
    """``word`` without marks, unless it has nothing else."""
    return word if word.isalnum() else word.translate(_MARKS) or word


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes (pattern, place, word) of the letter triples, 0 where a word has ended, and each word's length in the kernel.

    A word's start and end count as letters; a stem is written with a trailing ``STEM`` and has no end.
    """
    letters = np.array(words, dtype=np.str_)
    letters = letters.view(np.uint32).reshape(len(words), -1)
    codes = np.zeros((letters.shape[1] + 5, len(words)), np.int32)
    # a-z and digits have codes of their own, all other letters share the rest.
    coded = np.where(letters - 97 < 26, letters - 96, np.where(letters - 48 < 10, letters - 21, 37 + letters % 25))
    codes[1 : 1 + letters.shape[1]] = np.where(letters > 0, coded, 0).T
    codes[0] = _START
    size, each = np.count_nonzero(letters, axis=1), np.arange(len(words))
    stem = letters[each, size - 1] == ord(STEM)
    codes[size + 1, each] = np.where(stem, 0, _END)
    codes[size[stem], each[stem]] = 0
    places = codes.shape[0] - 4
    triples = np.zeros((len(PATTERNS), places, len(words)), np.int32)
    for k, (a, b) in enumerate(PATTERNS):
        first, second, third = codes[:places], codes[a : a + places], codes[a + b : a + b + places]
        triples[k] = np.where(third > 0, first << 12 | second << 6 | third, 0)
    weights = np.array([GAP ** (2 * (a + b - 2)) for a, b in PATTERNS])
    return triples, np.sqrt(np.maximum((weights[:, None] * (triples > 0).sum(axis=1)).sum(axis=0), 1e-9))


@dataclass
class ToxicityModel:
    """Landmarks with their triples, the weight of each landmark, and the slope of the score."""

    rows: np.ndarray  # of a triple's code in ``table``; 0 for those that no landmark has
    table: np.ndarray
    weights: np.ndarray | None = None
    slope: float = 1.0
    middle: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of_landmarks(cls, landmarks: list[str]) -> ToxicityModel:
        triples, lengths = subsequences(landmarks)
        used = np.unique(triples)
        rows = np.zeros(1 << 18, np.int32)
        rows[used[used > 0]] = np.arange(1, (used > 0).sum() + 1)
        table = np.zeros((rows.max() + 1, len(landmarks)), np.float32)
        for k, (a, b) in enumerate(PATTERNS):
            for place in triples[k]:
                np.add.at(table, (rows[place], np.arange(len(landmarks))), GAP ** (a + b - 2) / lengths)
        table[0] = 0
        return cls(rows, table)

    def similarities(self, words: list[str]) -> np.ndarray:
        """Sharpened kernel between each word and each landmark."""
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        highest, costs = self.table.max(axis=1), [np.float32(GAP ** (a + b - 2)) for a, b in PATTERNS]
        for at in range(0, len(words), 2048):  # words of like length together: little padding
            own = order[at : at + 2048]
            triples, lengths = subsequences([words[i] for i in own])
            rows = self.rows[triples]
            # No landmark can be closer than if one had the highest share of every triple.
            bound = sum(cost * highest[found].sum(axis=0) for cost, found in zip(costs, rows))
            near = np.flatnonzero(bound >= UNLIKE * lengths)
            if len(near):
                total = sum(cost * self.table[found[:, near]].sum(axis=0) for cost, found in zip(costs, rows))
                total /= lengths[near, None].astype(np.float32)
                out[own[near]] = np.where(total >= UNLIKE, np.exp(SHARPNESS * (np.minimum(total, 1) - 1)), 0)
        return out

    def learn_words(self, words: Iterable[str]) -> None:
        """Make the words' own scores known; a sentence's score is their sum."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), 1 << 14):
            part = new[at : at + (1 << 14)]
            self.known.update(zip(part, (self.similarities([*map(bare, part)]) @ self.weights).tolist()))

    def scores(self, texts: list[str | None]) -> list[float]:
        """Between 0 and 1 for each text; from 0.7 on it is taken as toxic."""
        read = [sentences(text) for text in texts]
        self.learn_words({w for found in read for words in found for w in words})
        known = self.known.__getitem__
        evidence = np.array([worst_sentences([sum(map(known, words)) for words in found]) for found in read])
        return (1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.middle), -50, 50)))).tolist()


def worst_sentences(scores: list[float]) -> float:
    """Sum of the highest sentence scores; clean sentences don't speak for a text."""
    return sum(max(x, 0.0) for x in sorted(scores, reverse=True)[:JUDGED])


def pick_landmarks(words_of: list[set[str]], toxic: np.ndarray, at_most: int, cover: int = 4) -> list[str]:
    """Words and stems that toxic texts hold and clean ones don't.

    Each pick is the one that marks most toxic texts which have fewer than ``cover`` landmarks so far,
    so the common insults of every language come before words of a few copied texts.
    """
    forms = [{w for w in words if len(w) > 2} | {w[:n] + STEM for w in words for n in (4, 5, 6) if len(w) > n} for words in words_of]
    bad, good = (Counter(f for own, t in zip(forms, toxic) if t == kind for f in own) for kind in (True, False))
    n_bad, n_good = toxic.sum() + 1, (~toxic).sum() + 1

    def telling(form: str) -> float:
        return float(np.log((bad[form] + 0.1) / n_bad * n_good / (good[form] + 0.5)))

    best = sorted((f for f in bad if telling(f) > TELLING), key=lambda f: (-bad[f] * telling(f), f.endswith(STEM), -len(f), f))[:4000]
    column = {f: i for i, f in enumerate(best)}
    holds = np.zeros((int(toxic.sum()), len(best)), np.float32)
    for row, own in enumerate(f for f, t in zip(forms, toxic) if t):
        holds[row, [column[f] for f in own if f in column]] = 1
    worth, need, picked = np.array([telling(f) for f in best]), np.full(len(holds), cover), []
    taken = np.zeros(len(best), bool)
    while len(picked) < min(at_most, len(best)) and (need > 0).any():
        gain = worth * holds[need > 0].sum(axis=0)
        gain[taken] = -1
        top = int(gain.argmax())
        if gain[top] <= 0 or holds[need > 0, top].sum() < max(2, 0.005 * len(holds)):
            break
        picked.append(top)
        own = best[top].rstrip(STEM)  # its longer and shorter forms add nothing
        taken |= np.array([f.startswith(own) or own.startswith(f.rstrip(STEM)) for f in best])
        need -= holds[:, top].astype(int)
    return [best[i] for i in picked]


def support_vector_weights(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last column of ``x`` is the bias."""
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    balance = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y) * cost
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * balance[active, None]
        new = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_toxicity_model(texts: list[str], toxic: list[bool], landmarks: int = 48, turns: int = 4) -> ToxicityModel | None:
    """Learn from labelled texts; None unless both labels occur among texts that hold words."""
    bags = [
        ([{*map(bare, words)} for words in found], label)
        for text, label in sorted({(text or "", label) for text, label in zip(texts, toxic)}) if (found := sentences(text))
    ]
    labels = np.array([label for _, label in bags], bool)
    if not len(labels) or labels.all() or not labels.any():
        return None
    words_of = [{w for words in found for w in words} for found, _ in bags]
    chosen = pick_landmarks(words_of, labels, landmarks)
    if not chosen:
        return None
    model = ToxicityModel.of_landmarks(chosen)

    vocabulary = sorted(set().union(*words_of))
    index = {w: i for i, w in enumerate(vocabulary)}
    similar = model.similarities(chosen)
    values, vectors = np.linalg.eigh((similar + similar.T) / 2)
    whiten = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    closeness = model.similarities(vocabulary)
    features, worth = closeness @ whiten.astype(np.float32), closeness.max(axis=1)
    numbered = [[[index[w] for w in sorted(words)] for words in found] for found, _ in bags]
    for turn in range(turns):
        x, y = [], []
        for found, toxic_text in zip(numbered, labels):
            # At first a sentence is as toxic as its word closest to a landmark, and half of that will do.
            scores = [worth[words].max() - 0.5 if turn == 0 else worth[words].sum() + weights[-1] for words in found]
            picked = {int(np.argmax(scores))} | {i for i, s in enumerate(scores) if s > 0 and toxic_text}
            x += [np.append(features[found[i]].sum(axis=0), 1) for i in sorted(picked)]
            y += [1.0 if toxic_text else -1.0] * len(picked)
        weights = support_vector_weights(np.stack(x), np.array(y), 1.0)
        worth = features @ weights[:-1]
    model.weights = (whiten @ weights[:-1]).astype(np.float32)
    margins = np.array([worst_sentences([worth[words].sum() for words in found]) for found in numbered])
    # The score is 0.7 at the cut with fewest mistakes; among equal ones, in the middle of the widest gap.
    order = np.sort(margins)
    cuts, gaps = (order[1:] + order[:-1]) / 2, np.diff(order)
    mistakes = np.searchsorted(np.sort(margins[labels]), cuts) + (~labels).sum() - np.searchsorted(np.sort(margins[~labels]), cuts)
    cut = cuts[np.lexsort((-gaps, mistakes))[0]]
    model.slope = float(4 / max(cut, 0.5))
    model.middle = float(cut - np.log(0.7 / 0.3) / model.slope)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: how likely its text is toxic, 0 to 1.

    Null and empty texts score near 0, whole texts are read however long, repeated rows score
    alike, and other columns are ignored.  Without a model every score is 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                scores = model.scores(part.column("text").to_pylist()) if model else [0.0] * part.num_rows
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
