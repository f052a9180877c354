"""Toxicity scores that see through disguised spelling.

Spelling is treated as a noisy channel: someone meant ordinary letters and wrote digits
or signs for them, put spaces or dots between them, or repeated them. Suspicious pieces
of a text are decoded with the Viterbi algorithm, which finds the most likely letters
under a character trigram model of the whole corpus. The restored words are then scored
by signs learned from labelled documents: word beginnings, and how many distinct words
share one, that occur in toxic documents far more often than chance allows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import clear_worker

# Letters a sign or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "abcdefghijklmnopqrstuvwxyz",
}
SEPARATORS = " .-_~'"
MARKS = ".,;:!?\"'()[]{}<>#&%$*|-_/\\"
LABELLED_ROWS = 20_000
# Chosen by fivefold cross-validation over labelled documents of the training part only.
LEAST_EVIDENCE = 12.0
LEAST_RATE = 0.95
COVERED = 0.8
THRESHOLD = 0.3
CACHED_WORDS = 400_000

_SYMBOLS = 28  # word boundary, a to z, any other letter
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = 27
_SPACED = re.compile(r"(?<!\S)(?:[^\s] ){2,}[^\s](?!\S)")
_TRIPLE = re.compile(r"(.)\1\1")
_DOUBLE = re.compile(r"(.)\1")
_NUMBER = re.compile(r"[($€+|]*[\d.,:/+-]+[)%€$!+*|]*")
_PLAIN = re.compile(r"[^\W\d_]+")


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    clear_worker()
    counts = np.zeros(_SYMBOLS**3, dtype=np.int64)

    def add(texts: list[bytes]) -> None:
        c = _CLASS[np.frombuffer(b" ".join([b" ", *texts, b" "]), dtype=np.uint8)]
        np.add(counts, np.bincount((c[:-2] * _SYMBOLS + c[1:-1]) * _SYMBOLS + c[2:], minlength=_SYMBOLS**3), out=counts)

    for batch in batches:
        waiting, size = [], 0
        for text in batch.column("text"):
            waiting.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
            size += len(waiting[-1])
            if size > 1 << 20:
                add(waiting)
                waiting, size = [], 0
        add(waiting)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["trigram", "n"])


def costs_of(counts: np.ndarray) -> np.ndarray:
    """Costs of each character after two others, from the counts of all trigrams; rare
    trigrams lean on pairs, and these on single characters."""
    three = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    one = (three.sum(axis=(0, 1)) + 1) / (three.sum() + _SYMBOLS)
    two = (three.sum(axis=0) + 5 * one) / (three.sum(axis=(0, 2))[:, None] + 5)
    return -np.log((three + 5 * two[None]) / (three.sum(axis=2)[..., None] + 5))


def character_model(docs: DataFrame) -> np.ndarray:
    """Costs (negative log probabilities) of each character after two others, counted over
    all texts. What comes back to the driver is bounded by the alphabet."""
    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_trigrams, "trigram long, n long")
    counts = np.zeros(_SYMBOLS**3)
    for row in rows.groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] = row["n"]
    return costs_of(counts)


class Speller:
    """Restores disguised words under a character model."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()

    @staticmethod
    def _options(char: str, last: str) -> list[tuple[str, float]]:
        """What the writer may have meant by a character, with the channel's cost."""
        if char in SEPARATORS:
            return [("", 0.0), (" ", 0.0)]
        if char in LOOKALIKES:
            options = [(letter, 1.0) for letter in LOOKALIKES[char]] + [(" ", 4.0)]
        else:
            options = [(char if char.isalpha() else " ", 0.0)]
        return [*options, ("", 0.5)] if char == last else options

    def restore(self, seen: str) -> str:
        """The most likely plain spelling of lower-case ``seen``."""
        paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        last = ""
        for char in seen:
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, out) in paths.items():
                for letter, price in self._options(char, last):
                    if letter:
                        c = 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27
                        state, total = (b, c), cost + price + self.costs[a][b][c]
                    else:
                        state, total = (a, b), cost + price
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, out + letter)
            paths, last = reached, char
        return min((cost + self.costs[a][b][0], out) for (a, b), (cost, out) in paths.items())[1]

    def words(self, token: str) -> list[str]:
        """The plain words behind a lower-case token of a text."""
        core = token.strip(MARKS)
        if _PLAIN.fullmatch(core) and not _TRIPLE.search(core):
            # A doubled letter may be meant or not; the likelier spelling is looked at too.
            return [core, *({self.restore(core)} - {core})] if _DOUBLE.search(core) else [core]
        bare = token.strip(".,;:?\"'#&%")
        if not any(c.isalpha() for c in bare) and (_NUMBER.fullmatch(bare) or sum(c in LOOKALIKES and c != "*" for c in bare) < 3):
            return []
        return self.restore(bare).split() + [w for w in _PLAIN.findall(core) if len(w) > 2]


def beginnings(word: str) -> list[str]:
    """The first 3 to 7 letters of a word, and a short word as a whole."""
    found = [word[:n] for n in range(3, min(len(word), 7) + 1)]
    return [*found, f"{word} "] if len(word) <= 7 else found


def signs(found: Counter) -> list[str]:
    """What evidence is kept on: a beginning, and that 2, 3 or 4 distinct words share it."""
    return [f"{n}{b}" for b, count in found.items() for n in range(1, min(count, 4) + 1)]


class Bounded(dict):
    """Remembers a function's results for up to CACHED_WORDS arguments at a time."""

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str):
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self.make(key)
        if len(key) <= 64:
            self[key] = value
        return value


def tokens_of(text: str) -> set[str]:
    """Distinct lower-case tokens of a text; letters written apart make one token."""
    text = text.lower()
    tokens = set(text.split())
    if any(len(t) == 1 for t in tokens):
        tokens.update(_SPACED.findall(text))
    return tokens


def _count_beginnings(costs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clear_worker()
        speller = Speller(costs)
        known = Bounded(speller.words)
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                words = set().union(*map(known.__getitem__, tokens_of(text.as_py() or "")))
                counts[toxic].update(signs(Counter(b for w in words for b in beginnings(w))))
        for toxic, counter in enumerate(counts):
            names = list(counter)
            for at in range(0, len(names), 50_000):
                part = names[at : at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.string()), pa.array([toxic] * len(part), pa.int32()), pa.array([counter[n] for n in part], pa.int64())],
                    ["sign", "toxic", "n"],
                )

    return run


def learn_evidence(labelled: DataFrame, costs: np.ndarray) -> tuple[dict[str, float], float]:
    """Chances of being toxic given each telling sign, and the overall share.

    A sign tells when the log likelihood ratio against the overall share reaches
    LEAST_EVIDENCE and LEAST_RATE of its documents are toxic. ``labelled`` holds at most
    LABELLED_ROWS rows of ``text`` and ``toxic`` (0 or 1), which bounds the result too.
    """
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n = sum(totals.values())
    if not totals.get(1) or not totals.get(0):
        return {}, totals.get(1, 0) / n if n else 0.0
    share = totals[1] / n
    counted = labelled.select("text", "toxic").mapInArrow(_count_beginnings(costs), "sign string, toxic int, n long")
    both = counted.groupBy("sign").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("all")
    )
    rate = F.col("bad") / F.col("all")
    clean = F.col("all") - F.col("bad")
    ratio = F.col("bad") * F.log(rate / share) + F.when(clean > 0, clean * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    telling = both.where((rate >= LEAST_RATE) & (ratio >= LEAST_EVIDENCE))
    found = {r["sign"]: (r["bad"], r["all"]) for r in telling.collect()}
    # A longer beginning that covers most of a shorter one's toxic documents, and fewer clean ones, replaces it.
    replaced = set()
    for sign, (bad, all_) in found.items():
        for shorter in (sign[:n] for n in range(4, len(sign))):
            if shorter in found and bad >= COVERED * found[shorter][0] and all_ - bad < found[shorter][1] - found[shorter][0]:
                replaced.add(shorter)
    return {sign: (bad + share) / (all_ + 1) for sign, (bad, all_) in found.items() if sign not in replaced}, share


def _score(costs: np.ndarray, evidence: dict[str, float], rest: float):
    telling = {sign[1:] for sign in evidence}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        clear_worker()
        speller = Speller(costs)

        def hits(token: str) -> tuple[tuple[str, str], ...]:
            return tuple((b, w) for w in speller.words(token) for b in beginnings(w) if b in telling)

        known = Bounded(hits)
        for texts in batches:
            scores = []
            for text in texts:
                found = set().union(*map(known.__getitem__, tokens_of(text.as_py() or "")))
                chances = [evidence[s] for s in signs(Counter(b for b, _ in found)) if s in evidence]
                scores.append(max(chances, default=rest))
            yield pa.array(scores, pa.float64())

    return run


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``; returns a
    function from a text column to a column of scores between 0 and 1.

    At most LABELLED_ROWS labelled documents are used, chosen by a hash of their ids. Labels
    that are NULL, neither 0 nor 1, or contradict each other are left out. Without toxic
    labels all texts score the share of toxic ones, 0.
    """
    costs = character_model(docs)
    sound = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    chosen = sound.where("toxic = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    chosen = chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    evidence, share = learn_evidence(labelled, costs)
    # Texts without any telling sign score below the share of toxic ones.
    return F.arrow_udf(_score(costs, evidence, share * 0.5), "double")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD on). NULL and
    empty texts score as texts without any telling word. Repeated rows each give a row.
    """
    scorer = toxicity_scorer(docs, labels)
    scored = docs.select("doc_id", scorer(F.col("text").cast("string")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted toxic; rows and columns are otherwise unchanged."""
    scorer = toxicity_scorer(docs, labels)
    return docs.where(scorer(F.col("text").cast("string")) < THRESHOLD)
