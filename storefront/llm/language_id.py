"""Language identification in two steps: first the family, then the language within it.

Telling Spanish from German is easy and telling Spanish from Portuguese is not, so closely
related languages get classifiers of their own.  Families are told apart by linear support
vector machines, one for each pair of families, and so are the languages of each family;
the class that wins most of its pairs is chosen.  All machines are fitted side by side, each
pair in a task of its own.  Features are the relative frequencies of
hashed letter sequences of one to three letters over the whole text.

The machines are fitted on a sample of about ``SAMPLE_PER_LANGUAGE`` different labelled texts
of each language; prediction reads nothing but the text.  A text that is null or has no
letter is ``und`` with score 0, and so is every text if no row is labelled.  Columns of
the input are kept unless they have the name of an output column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.batches import map_column, once
from storefront.llm.components import checkpointed

# Different labelled texts of each language that fitting uses, about; all if there are fewer.
SAMPLE_PER_LANGUAGE = 1000

FEATURES = 2048

# Families of common languages by ISO 639-1 code; any other language is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "ne"),
    "semitic": ("ar", "he"),
}


@dataclass
class Ballot:
    """Classes, and a separating plane for each pair of them."""

    classes: list[str]
    planes: np.ndarray = field(default_factory=lambda: np.zeros((0, FEATURES + 1)))

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, and how sure its closest win or loss is (0 to 1)."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.planes[:, :-1] @ x + self.planes[:, -1]
        wins = np.zeros(len(self.classes))
        least = np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins, strict=True):
            wins[a] += (margin > 0) + 1e-6 * np.tanh(margin)
            wins[b] += (margin <= 0) - 1e-6 * np.tanh(margin)
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = int(wins.argmax())
        return self.classes[best], float(1 / (1 + np.exp(-2 * least[best])))


@dataclass
class LanguageModel:
    """What is broadcast for prediction: one ballot of families, one for each family."""

    families: Ballot
    languages: dict[str, Ballot]

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        family, sure = self.families.decide(x)
        language, surely = self.languages[family].decide(x)
        return language, sure * surely


def letter_features() -> Callable[[str], np.ndarray]:
    """A function from text to its features, all zero where it has no letter."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)

    def features(text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4")
        known = letters[codes]
        if not known.any():
            return np.zeros(FEATURES)
        codes = np.concatenate([[0], np.where(known, codes, 0), [0]]).astype(np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
        counts = np.zeros(FEATURES)
        for grams in (codes, pairs, triples):
            places = (grams * np.uint32(0xC2B2AE35)) >> np.uint32(21)
            counts += np.bincount(places, minlength=FEATURES)
        return np.sqrt(counts / counts.sum()) * 10

    return features


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def separating_plane(x: np.ndarray, side: np.ndarray, weight: float = 1e-3, rounds: int = 200) -> np.ndarray:
    """The linear support vector machine for rows of ``x`` on either side (1 or -1): coefficients,
    then the intercept.  Squared hinge loss, minimised by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    kept = np.full(x.shape[1], weight, dtype=x.dtype)
    kept[-1] = 0
    # The steepest direction limits the length of a step.
    steep = np.ones(x.shape[1], dtype=x.dtype)
    for _ in range(10):
        steep = x.T @ (x @ (steep / np.linalg.norm(steep)))
    step = 1 / (2.2 * np.linalg.norm(steep) / len(x) + weight)
    plane = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    for i in range(rounds):
        short = np.maximum(0, 1 - side * (x @ ahead))
        new = ahead - step * (kept * ahead - 2 * (x.T @ (side * short)) / len(x))
        ahead = new + i / (i + 3) * (new - plane)
        plane = new
    return plane


def _planes(rows: DataFrame, families: dict[str, list[str]]) -> dict[tuple[str, str, str], np.ndarray]:
    """A plane for each pair of families, under ("", a, b), and of languages, under (family, a, b),
    from rows of lang and features."""
    pairs = [(lang, group, a, b, side) for group, classes in (("", list(families)), *families.items())
             for a, b in combinations(classes, 2) for side, own in ((1, a), (-1, b))
             for lang in (families[own] if group == "" else [own])]
    if not pairs:
        return {}

    def plane(key: tuple, table: pa.Table) -> pa.Table:
        held = b"".join(table.column("features").to_pylist())
        x = np.frombuffer(held, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
        fitted = separating_plane(x, table.column("side").to_numpy().astype(np.float32))
        return pa.table({**{n: [k.as_py()] for n, k in zip(("group", "a", "b"), key, strict=True)},
                         "plane": [fitted.astype(np.float64).tobytes()]})

    contests = rows.sparkSession.createDataFrame(pairs, "lang string, group string, a string, b string, side int")
    fitted = rows.join(F.broadcast(contests), "lang").groupBy("group", "a", "b").applyInArrow(
        plane, "group string, a string, b string, plane binary")
    return {(r["group"], r["a"], r["b"]): np.frombuffer(r["plane"]) for r in fitted.collect()}


def fit(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Learn from the rows whose ``language`` isn't null; None if there are none."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    # Copies count once: a hash draws all of them or none.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).distinct()

    def worker() -> Callable[[str], bytes]:
        features = once("letters", letter_features)
        return lambda value: features(value).astype(np.float16).tobytes()

    sample = checkpointed(map_column(chosen, "text", "features binary", worker))
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(family_of(lang), []).append(lang)
    planes = _planes(sample, families)

    def ballot(group: str, classes: list[str]) -> Ballot:
        return Ballot(classes, np.array([planes[group, a, b] for a, b in combinations(classes, 2)]).reshape(-1, FEATURES + 1))

    return LanguageModel(ballot("", list(families)), {f: ballot(f, langs) for f, langs in families.items()})


def predict(df: DataFrame, model: LanguageModel | None, text: str = "text",
            keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); drop ``text`` unless ``keep_text``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def worker() -> Callable[[str], tuple[str, float]]:
        features = once("letters", letter_features)

        def identify(value: str) -> tuple[str, float]:
            x = features(value)
            return shared.value.predict(x) if shared.value and x.any() else ("und", 0.0)
        return identify

    return map_column(df, text, "lang_pred string, score double", worker, keep=keep_text)
