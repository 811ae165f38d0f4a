"""Toxicity scores from weak supervision.

Many weak voters look at each text: lexicon voters fire on one term (a word, or
the way words begin, which also covers compounds and inflections), pattern
voters on a way of writing.  Lexicon terms are induced from labelled rows, next
to a short built-in list.  A generative label model estimates from the votes how
accurate each voter is and which voters say the same, and gives every text a
posterior label.  A linear classifier over all terms learns from the posteriors,
so that it also scores texts on which no voter fires.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from catalog_enrich.llm.linear import FollowTheLeader, sigmoid
from catalog_enrich.llm.memo import Memo
from catalog_enrich.llm.samples import fit_weights, labelled_sample
from catalog_enrich.llm.text_tasks import map_texts

#: Common insults in the four languages of the corpus; each is a voter of its own.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "pathetic", "trash", "worthless", "disgusting", "clown",
           "dumm", "trottel", "abschaum", "arschloch", "connard", "imbécile", "salaud", "crétin",
           "imbécil", "estúpido", "basura", "payaso")
#: Ways of writing that often go with abuse.
PATTERNS = (re.compile(r"\b(?:you|du|tu|vous|usted)\b[^.!?\n]{0,20}!"),
            re.compile(r"\b(?:shut up|go away|halt die klappe|ta gueule|cállate)\b", re.I),
            re.compile(r"[!?]{3,}"), re.compile(r"(?:\b[A-ZÀ-Þ]{3,}\b\W+){4}"))
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that count as terms.
BEGINNINGS = (4, 5, 6, 7)
FEATURES = 1 << 20
#: Feature numbers below this are the bias and the pattern voters.
RESERVED = 16


def _number(term: str) -> int:
    return RESERVED + zlib.crc32(term.encode("utf-8", "surrogatepass")) % (FEATURES - RESERVED)


def word_terms(word: str) -> tuple[int, ...]:
    """Feature numbers of a lower-case word: itself and its beginnings."""
    return (_number(word), *(_number(word[:k] + "*") for k in BEGINNINGS if len(word) >= k))


def _patterns(text: str) -> list[int]:
    return [0, *(i for i, pattern in enumerate(PATTERNS, 1) if pattern.search(text))]


def text_terms(text: str, memo: Memo) -> np.ndarray:
    """Distinct feature numbers of a text."""
    found = set(_patterns(text))
    for terms in map(memo.__getitem__, set(WORD.findall(text.lower()))):
        found.update(terms)
    return np.fromiter(found, dtype=np.int32, count=len(found))


def induce_voters(texts: list[np.ndarray], labels: np.ndarray, most: int = 400, lift: float = 300,
                  least: int = 4) -> np.ndarray:
    """Terms that mark toxic texts, and the built-in voters.

    A term must occur in ``least`` toxic texts, however many there are, so that a
    small group of them, such as a rare language, has its own terms; and ``lift``
    times less often in others.  Of more than ``most`` terms the most frequent are
    taken, and the most frequent one of each toxic text.
    """
    toxic, other = (np.bincount(np.concatenate([t for t, y in zip(texts, labels, strict=True) if y == k]
                                               or [np.zeros(0, np.int32)]), minlength=FEATURES) for k in (1, 0))
    n_toxic, n_other = max(1, int((labels == 1).sum())), max(1, int((labels == 0).sum()))
    good = np.flatnonzero((toxic >= least) & (toxic / n_toxic >= lift * other / n_other))
    good = good[np.argsort(-toxic[good], kind="stable")]
    if len(good) > most:
        places = (np.flatnonzero(np.isin(good, t))[:1] for t, y in zip(texts, labels, strict=True) if y == 1)
        good = good[np.union1d(np.arange(most), np.concatenate([*places]))]
    return np.union1d(good, [*range(1, len(PATTERNS) + 1), *map(_number, INSULTS)])


def _blocs(rest: np.ndarray, agreement: float) -> np.ndarray:
    """Number of the bloc of each voter; voters whose errors are correlated share one."""
    spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
    same = (rest.T @ rest) / np.outer(spread, spread) > agreement
    bloc = np.arange(len(same))
    while True:
        lower = np.where(same, bloc[None, :], len(same)).min(axis=1)
        lower = np.minimum(lower, bloc)
        if np.array_equal(lower, bloc):
            return bloc
        bloc = lower


def label_posteriors(votes: np.ndarray, start: np.ndarray, rounds: int = 10, agreement: float = 0.3,
                     trust: float = 0.95) -> np.ndarray:
    """Posterior probability of class 1 for each row of a 0/1 vote matrix.

    Expectation-maximisation over the unknown labels.  The given ones start it and are
    then right with probability ``trust`` only: a weak voter does not overrule them, a
    voter that is right elsewhere does.  Every voter has a rate of firing in each class,
    and one that does not fire abstains; a row on which all abstain tells the model
    nothing and keeps its given label.  Voters that go on agreeing within a class are
    correlated and form a bloc, which has one vote: its strongest.
    """
    votes = votes.astype(float)
    heard = votes.any(axis=1)
    posterior = start.astype(float)
    before = np.where(start == 1, 1, -1) * np.log(trust / (1 - trust))
    for _ in range(rounds):
        fires = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        quiet = ((1 - posterior) @ votes + 0.1) / ((1 - posterior).sum() + 1)
        bloc = _blocs(votes - np.outer(posterior, fires) - np.outer(1 - posterior, quiet), agreement)
        said = votes * np.log(fires / quiet)
        odds = before.copy()
        for members in (np.flatnonzero(bloc == b) for b in np.unique(bloc)):
            part = said[:, members]
            odds += np.maximum(part.max(axis=1), 0) + np.minimum(part.min(axis=1), 0)
        posterior = np.where(heard, sigmoid(odds), start)
    return posterior


def fit_classifier(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of the linear classifier, learnt from the label model's posteriors."""
    voters = induce_voters(texts, labels)
    votes = np.zeros((len(texts), len(voters)))
    for row, terms in zip(votes, texts, strict=True):
        row[np.isin(voters, terms)] = 1
    posterior = label_posteriors(votes, labels)
    # Few examples need a weaker penalty and more passes.
    learner = FollowTheLeader(FEATURES, alpha=0.3, l1=float(np.clip(posterior.sum() / 100, 0.1, 10)))
    examples = [(t, np.ones(len(t)), p) for t, p in zip(texts, posterior, strict=True)]
    return learner.fit(examples, passes=int(np.clip(40_000 // len(texts), 4, 20))).weights()


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, label: str = "toxic",
                 most: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> dict[int, float]:
    """Fit the classifier on at most ``most`` labelled documents; ``allowed`` restricts the rows of ``labels``.

    Without any label the model is empty and scores every text 0.5.
    """
    def start():
        memo = Memo(word_terms)
        return lambda text: (text_terms(text, memo),)

    def fit(rows: pd.DataFrame) -> np.ndarray:
        if rows.empty:
            return np.zeros(FEATURES)
        return fit_classifier([np.asarray(t, dtype=np.int32) for t in rows["terms"]], rows["label"].to_numpy(int))

    sample = labelled_sample(docs, labels, label, most, allowed, id_col, text_col)
    return fit_weights(sample, StructType([StructField("terms", ArrayType(IntegerType()))]), start, fit)


def score_toxicity(docs: DataFrame, model: dict[int, float], keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``found.score`` from 0 to 1 of every text.

    A null or empty text gets the score of a text without any term.
    """
    def start():
        memo = Memo(lambda word: tuple(t for t in word_terms(word) if t in model))

        def score(text: str) -> tuple[float]:
            terms = set(_patterns(text))
            for found in map(memo.__getitem__, set(WORD.findall(text.lower()))):
                if found:
                    terms.update(found)
            return (float(sigmoid(sum(model.get(t, 0.0) for t in sorted(terms)))),)

        return score

    return map_texts(docs, text_col, keep, StructType([StructField("score", DoubleType())]), start)
