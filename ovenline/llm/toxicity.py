"""Toxicity by a weighted finite-state grammar over clauses.

Words first become symbols: insults, threats, targets (the people spoken to or
of), negations and verbs of reported speech. Small transducers then rewrite the
symbols of a clause, one after the other: an insult near a target becomes a
direct one, a negated or reported one counts less, a threat counts if a target
suffers it. They are composed into two machines: one reads the clause from its end and so knows
the targets behind a word, the other then reads from its start. The weights of what
they write add up to the clause's score, so a word is judged by the clause it stands in.

The grammar's word lists for threats, targets, negations and speech are given.
The insults are learned: they are the fewest word beginnings that together occur
again and again in the texts labelled toxic and hardly in any others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.llm.texts import slices, stratified_sample, text_function
from ovenline.llm.token_counts import Memo
from ovenline.session import stored

CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:(?<=n)['’]t\b)?")  # "isn't" is one word, "you're" two
OTHER, INSULT, THREAT, TARGET, SUFFERER, NOT, SAID = ".ityonq"
DIRECT, DENIED, REPORTED, MENACE = "dIrm"

#: Word lists of the grammar in English, German, French and Spanish.
THREATS = "kill hurt destroy beat strangle töten schlagen vernichten tuer frapper détruire matar golpear destruir"
TARGETS = "you your they he she du ihr sie tu vous toi ils elle tú usted vosotros ellos ella"
SUFFERERS = "them him dich euch ihn te leur os les los las"
NEGATIONS = "not no never nicht kein keine nie pas jamais aucun nunca jamás ningún"
SPEECH = "said says called wrote quoted reported sagte nannte schrieb dit appelé écrit dijo llamó escribió"

Machine = dict[tuple[object, str], tuple[object, str]]


class Transducer:
    """Rewrites symbols one by one; a move missing from ``moves`` keeps the symbol and falls back to ``otherwise``."""

    def __init__(self, start: object, moves: Machine, otherwise: dict[object, object]):
        self.start, self.moves, self.otherwise = start, moves, otherwise

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.moves.get((state, symbol)) or (self.otherwise.get(state, state), symbol)

    def write(self, symbols: Iterable[str]) -> list[str]:
        """What becomes of a clause."""
        state, written = self.start, []
        for symbol in symbols:
            state, symbol = self.step(state, symbol)
            written.append(symbol)
        return written

    def then(self, other: Transducer) -> Transducer:
        """The composition: the other transducer reads what this one writes."""
        return Composed(self, other)


class Composed(Transducer):
    def __init__(self, first: Transducer, second: Transducer):
        super().__init__((first.start, second.start), {}, {})
        self.first, self.second = first, second

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        if (state, symbol) not in self.moves:
            one, written = self.first.step(state[0], symbol)
            two, written = self.second.step(state[1], written)
            self.moves[state, symbol] = (one, two), written
        return self.moves[state, symbol]


def near(trigger: str, rewrites: dict[str, str], reach: int) -> Transducer:
    """Rewrites symbols that stand within ``reach`` words after the trigger."""
    moves: Machine = {(state, trigger): (reach, trigger) for state in range(reach + 1)}
    for state in range(1, reach + 1):
        moves |= {(state, old): (state - 1, new) for old, new in rewrites.items()}
    return Transducer(0, moves, {state: max(0, state - 1) for state in range(reach + 1)})


def after(trigger: str, rewrites: dict[str, str]) -> Transducer:
    """Rewrites all symbols between the trigger and the end of the clause."""
    moves: Machine = {(0, trigger): (1, trigger)} | {(1, old): (1, new) for old, new in rewrites.items()}
    return Transducer(0, moves, {})


def from_the_end() -> Transducer:
    """Reads a clause backwards: whoever stands behind a threat suffers it."""
    hit = {INSULT: DIRECT, THREAT: MENACE}
    return near(TARGET, hit, 2).then(near(SUFFERER, hit, 2))


def from_the_start() -> Transducer:
    """Reads what the first machine wrote; only an object stands before the threat that it suffers."""
    weaker = lambda symbol: {INSULT: symbol, DIRECT: symbol, THREAT: OTHER, MENACE: OTHER}
    return (
        near(NOT, weaker(DENIED), 2)
        .then(after(SAID, weaker(REPORTED)))
        .then(near(TARGET, {INSULT: DIRECT}, 3))
        .then(near(SUFFERER, {INSULT: DIRECT, THREAT: MENACE}, 3))
    )


WEIGHTS = {INSULT: 1.0, DIRECT: 1.5, DENIED: 0.4, REPORTED: 0.4, MENACE: 1.5, THREAT: 0.1}


def beginnings(word: str, least: int = 3, most: int = 8) -> Iterable[str]:
    """The beginnings of a word that can stand for it, and ``word$`` for the whole."""
    return [word[:n] for n in range(least, min(len(word), most) + 1)] + [f"{word}$"]


@dataclass
class ToxicityModel:
    """Learned insults with their weights, and the curve from features to a probability."""

    insults: dict[str, float]
    curve: tuple[float, ...] = (-3.0, 2.0, 2.0)
    classes: dict[str, str] = field(default_factory=lambda: {
        word: symbol
        for words, symbol in ((THREATS, THREAT), (TARGETS, TARGET), (SUFFERERS, SUFFERER), (NEGATIONS, NOT), (SPEECH, SAID))
        for word in words.split()
    })

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("insults", "curve", "classes")}

    @cached_property
    def machines(self) -> tuple[Transducer, Transducer]:
        return from_the_end(), from_the_start()

    @cached_property
    def strengths(self) -> Memo:
        """Weight of the insult that a word is, 0 for other words."""
        return Memo(lambda word: max((self.insults.get(start, 0.0) for start in beginnings(word)), default=0.0))

    def symbol(self, word: str) -> str:
        if self.strengths[word]:
            return INSULT
        return NOT if word.endswith(("'t", "’t")) else self.classes.get(word, OTHER)

    def clause_score(self, words: list[str]) -> float:
        backwards, forwards = self.machines
        symbols = backwards.write(map(self.symbol, reversed(words)))
        written = forwards.write(reversed(symbols))
        return sum(WEIGHTS[symbol] * (self.strengths[word] or 1.0) for word, symbol in zip(words, written) if symbol in WEIGHTS)

    def features(self, text: str) -> tuple[float, float]:
        """Largest clause score and the sum over all clauses, both on a log scale."""
        text, top, total = text.lower(), 0.0, 0.0
        words = WORD.findall(text)
        if any(map(self.strengths.__getitem__, words)) or not self.threats.isdisjoint(words):
            for clause in CLAUSE_END.split(text):
                score = self.clause_score(WORD.findall(clause))
                top, total = max(top, score), total + score
        return float(np.log1p(top)), float(np.log1p(total))

    @cached_property
    def threats(self) -> frozenset[str]:
        return frozenset(word for word, symbol in self.classes.items() if symbol == THREAT)

    def probability(self, text: str) -> float:
        constant, *slopes = self.curve
        return float(1 / (1 + np.exp(-constant - np.dot(slopes, self.features(text)))))


def fit_curve(features: np.ndarray, labels: np.ndarray, rounds: int = 50, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with balanced classes."""
    if len(set(labels.tolist())) < 2:
        return ToxicityModel({}).curve
    x = np.column_stack([np.ones(len(features)), features])
    share = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum()) * len(labels)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (labels - chance)) - ridge * weights
        bend = (x * (share * chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(weights.tolist())


def choose_insults(
    occurrences: dict[str, set], clean_share: dict[str, float], toxic: int, times: int = 3, least: int = 3
) -> dict[str, float]:
    """The fewest terms that cover the toxic texts, each text up to ``times`` times.

    Terms that only fill one group of copies gain nothing once real insults
    cover it. The weight of a term is how rare it is in clean texts, from 0.5 to 1.
    """
    chosen: dict[str, float] = {}
    open_ = Counter({text: times for texts in occurrences.values() for text in texts})
    needed = max(least, toxic // 400)
    gains = {term: len(texts) for term, texts in occurrences.items()}
    while gains:
        term = max(gains, key=lambda t: (gains[t] * (1 - min(1.0, 20 * clean_share[t])), -len(t), t))
        gain = sum(open_[text] > 0 for text in occurrences[term])
        if gain < gains[term]:  # counted before others were chosen
            gains[term] = gain
            if gain < needed:
                del gains[term]
            continue
        if gain < needed:
            break
        del gains[term]
        if any(term.startswith(known) for known in chosen):
            continue
        chosen[term] = 1.0 - 0.5 * min(1.0, 20 * clean_share[term])
        for text in occurrences[term]:
            open_[text] -= 1
    return chosen


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, toxic texts with it, clean texts with it) of the word beginnings in a task's texts."""
    counts = (Counter(), Counter())
    for batch in batches:
        labels, start = batch.column(0).to_pylist(), 0
        for texts in slices(batch.column(1)):
            for label, text in zip(labels[start:], texts):
                counts[label].update({term for word in set(WORD.findall(text.lower())) for term in beginnings(word)})
            start += len(texts)
    terms = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at : at + 50_000]
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(part, pa.string()),
            "toxic": pa.array([counts[1][term] for term in part], pa.int64()),
            "clean": pa.array([counts[0][term] for term in part], pa.int64()),
        })


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_per_label: int = 6000,
    most_terms: int = 4000,
) -> ToxicityModel:
    """Learn insults and the score curve from about ``most_per_label`` texts of each label.

    ``labels`` has the id and ``toxic`` (0 or 1; others are left out). Only the
    bounded sample is ever broadcast; the driver gets its candidate terms and features.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).select(F.col(id_column), F.col("toxic").cast("int").alias("toxic"))
    chosen = stratified_sample(marked, "toxic", id_column, most_per_label, "toxicity").dropDuplicates([id_column])
    sample = stored(
        docs.select(id_column, F.col(text_column).alias("text"))
        .join(F.broadcast(chosen), id_column)
        .select("toxic", "text")
        .dropDuplicates()
        .select("toxic", "text", F.xxhash64("text").alias("key"))
    )
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    terms = (
        sample.select("toxic", "text").mapInArrow(term_counts, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(3, toxic // 400)) & (F.col("toxic") * clean >= 20 * F.col("clean") * toxic))
        .orderBy(F.desc("toxic"), "term").limit(most_terms).collect()
    )
    clean_share = {row["term"]: row["clean"] / max(clean, 1) for row in terms}

    def with_terms(texts: list[str]) -> pa.Array:
        return pa.array([
            sorted({term for word in set(WORD.findall(text.lower())) for term in beginnings(word)} & clean_share.keys())
            for text in texts
        ], pa.list_(pa.string()))

    occurrences: dict[str, set] = {}
    found = text_function(with_terms, "array<string>")
    for key, own in sample.where("toxic = 1").select("key", found("text")).collect():
        for term in own:
            occurrences.setdefault(term, set()).add(key)
    model = ToxicityModel(choose_insults(occurrences, clean_share, toxic))
    rows = sample.select("toxic", text_features(model)("text").alias("f")).collect()
    features = np.array([list(row["f"]) for row in rows]).reshape(-1, 2)
    model.curve = fit_curve(features, np.array([row["toxic"] for row in rows]))
    return model


def text_features(model: ToxicityModel):
    return text_function(
        lambda texts: pa.array([list(model.features(text)) for text in texts], pa.list_(pa.float64())), "array<double>"
    )


def toxicity(model: ToxicityModel):
    """Column function: probability that a text is toxic; null counts as the empty text."""
    return text_function(lambda texts: pa.array([model.probability(text) for text in texts], pa.float64()), "double")
