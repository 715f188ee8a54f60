"""Language identification in two steps: the family first, then the language within it.

Texts become shares of hashed letter sequences. Linear support vector machines, one for each family
against the rest, choose the family. Within a family there is one for each pair of languages, and the
language that wins most of its pairs is the answer, so close relatives are told apart by what
separates just these two.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import map_texts

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
#: Training documents for each language, about; chosen by a hash of the id.
TRAINING_DOCUMENTS = 800
BUCKETS = 4096
_LETTER = re.compile(r"[^\W\d_]")
_PART = 1 << 20


def features(text: str) -> np.ndarray | None:
    """Root shares of hashed sequences of two and three bytes of words, scaled to length 1; None without letters."""
    if not _LETTER.search(text):
        return None
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text), _PART):
        data = np.frombuffer(f" {text[start : start + _PART].lower()} ".encode("utf-8", "replace"), np.uint8)
        codes = np.where((data >= 0x80) | ((data >= 0x61) & (data <= 0x7A)), data, 32).astype(np.uint32)
        pairs = codes[:-1] << np.uint32(8) | codes[1:]
        triples = pairs[:-1] << np.uint32(8) | codes[2:]
        for values in (pairs[pairs != 0x2020], triples[pairs[1:] != 0x2020]):
            counts += np.bincount((values * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    if not counts.any():
        return None
    return np.sqrt(counts / counts.sum())


def fit_svm(samples: np.ndarray, positive: np.ndarray, *, epochs: int = 12, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last one for a constant) of a linear machine with hinge loss, by averaged stochastic descent in small batches."""
    samples = np.hstack([samples, np.ones((len(samples), 1), samples.dtype)])
    signs = np.where(positive, 1.0, -1.0)
    balance = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9))
    weights, total, step, rng = np.zeros(samples.shape[1]), np.zeros(samples.shape[1]), 0, np.random.default_rng(0)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(samples)), max(1, len(samples) // 32)):
            step += 1
            wrong = part[signs[part] * (samples[part] @ weights) < 1]
            weights *= 1 - 1 / (step + 100)
            weights += (signs[wrong] * balance[wrong]) @ samples[wrong] / (penalty * (step + 100) * len(part))
            total += step * weights
    return total / (step * (step + 1) / 2)


@dataclass
class LanguageModel:
    """``families``: weights by family; ``pairs``: weights by (language, other), positive for the first."""

    families: dict[str, np.ndarray] = field(default_factory=dict)
    members: dict[str, list[str]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str) -> tuple[str, float]:
        """Language and score from 0 to 1; ("und", 0) without letters or without a trained language."""
        sample = features(text) if self.members else None
        if sample is None:
            return "und", 0.0
        margins = {f: sample @ w[:-1] + w[-1] for f, w in self.families.items()}
        family = max(margins, key=margins.get)
        sure = [margins[family] - m for f, m in margins.items() if f != family]
        languages = self.members[family]
        wins, least = dict.fromkeys(languages, 0), dict.fromkeys(languages, np.inf)
        for pair in combinations(languages, 2):
            margin = sample @ self.pairs[pair][:-1] + self.pairs[pair][-1]
            wins[pair[int(margin < 0)]] += 1
            least[pair[0]], least[pair[1]] = min(least[pair[0]], margin), min(least[pair[1]], -margin)
        best = max(languages, key=lambda x: (wins[x], least[x]))
        sure += [least[best]] if len(languages) > 1 else []
        return best, float(1 / (1 + np.exp(-np.clip(2 * min(sure, default=30.0), -30, 30))))


def train(labelled: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
          per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language; others than these never leave the executors."""
    usable = labelled.where(labelled[language_column].isNotNull() & labelled[text_column].isNotNull() & labelled[id_column].isNotNull())
    counts = dict(usable.groupBy(language_column).count().collect())
    if not counts:
        return LanguageModel()
    share = F.create_map(*(F.lit(x) for language, n in sorted(counts.items()) for x in (language, min(1.0, per_language / n))))
    sampled = usable.where(F.pmod(F.xxhash64(F.lit(7), id_column), F.lit(1_000_003)) < share[F.col(language_column)] * 1_000_003)

    def sample(text: bytes) -> tuple:
        found = features(text.decode("utf-8", "replace"))
        return (None if found is None else found.astype(np.float32).tobytes(),)

    rows = map_texts(sampled, sample, "features binary", id_column=language_column, text_column=text_column).where("features is not null").collect()
    rows.sort()
    samples = np.array([np.frombuffer(row.features, np.float32) for row in rows])
    languages = np.array([row[0] for row in rows])
    model = LanguageModel()
    for language in sorted(set(languages.tolist())):
        model.members.setdefault(_FAMILY.get(language, language), []).append(language)
    families = np.array([_FAMILY.get(x, x) for x in languages.tolist()])
    for family, members in model.members.items():
        model.families[family] = fit_svm(samples, families == family)
        for pair in combinations(members, 2):
            own = np.isin(languages, pair)
            model.pairs[pair] = fit_svm(samples[own], languages[own] == pair[0])
    return model


def identify(documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` of every row, from the text alone; ``und`` for NULL and texts without letters."""
    return map_texts(documents, lambda text: model.predict(text.decode("utf-8", "replace")), "lang_pred string, score double",
                     id_column=id_column, text_column=text_column)
