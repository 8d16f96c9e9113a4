"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first mapped to symbols: insult, threat, target, negation, reported speech, other.
The insult lexicon is learned from labelled documents: word beginnings that occur far more
often in toxic ones. Small transducers then read each clause from one stop mark to the next;
composed, they tell whether an insult or a threat in it is aimed at someone, negated or quoted,
by words on either side of the match.
The matched clauses of a text, by kind, feed a logistic model fitted on the same labelled
sample, so an isolated word counts less than clauses that repeat or aim an insult.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.llm.common import Memo, fold_of, read_corpus, text_or_empty

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, STOP = range(7)
#: Closed word classes of the grammar in English, German, French and Spanish.
SYMBOLS = {
    THREAT: "kill hurt destroy beat burn töten umbringen schlagen tuer frapper brûler matar golpear quemar",
    TARGET: "you your he him she her they them du dich ihr euch er sie tu toi vous il ils eux tú usted ustedes él ella ellos",
    NEGATION: "not never no isn't nicht kein keine nie pas jamais aucun no nunca ningún",
    REPORT: "said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}
TOKEN = re.compile(r"[^\W_]+|[.!?;:\n]")
STOPS = frozenset(".!?;:\n")
#: Clause kinds that the composed transducers emit.
PLAIN, AIMED, NEGATED, REPORTED, THREATENED = range(5)
BEGINNINGS = range(4, 9)
#: A threat weighs as much as the weakest insult that is learned, also where no labelled text has one.
THREAT_WEIGHT = math.log(8.0)
#: A negation reaches over two words, forwards and backwards.
REACH = 3


def learn_insults(texts: list[str], toxic: list[int], most: int = 400, ratio: float = 8.0) -> dict[str, float]:
    """Word beginnings (4 to 8 letters) or whole short words whose share of words is `ratio`
    times larger in toxic texts, with the log of that ratio as weight; at most `most`."""
    seen, inside, words = (Counter(), Counter()), (Counter(), Counter()), [1, 1]
    for text, label in zip(texts, toxic, strict=True):
        counts = Counter(w for w in TOKEN.findall(text.lower()) if len(w) >= 3)
        words[label] += sum(counts.values())
        stems: Counter[str] = Counter()
        for word, n in counts.items():
            for stem in {word[:k] for k in BEGINNINGS} | ({word + " "} if len(word) < 12 else set()):
                stems[stem] += n
        seen[label].update(stems)
        inside[label].update(stems.keys())
    docs = [max(1, toxic.count(0)), max(1, toxic.count(1))]
    found = []
    for stem, n in inside[1].items():
        weight = math.log((seen[1][stem] + 0.5) / words[1] * words[0] / (seen[0][stem] + 0.5))
        if n >= 3 and weight >= math.log(ratio) and n / docs[1] > 4 * inside[0][stem] / docs[0]:
            found.append((n * weight, -len(stem), stem, weight))
    lexicon: dict[str, float] = {}
    for _, _, stem, weight in sorted(found, reverse=True):
        if len(lexicon) < most and not any(stem[:k] in lexicon for k in BEGINNINGS):
            lexicon[stem] = min(weight, 6.0)
    return lexicon


class Grammar:
    """Classifies words and reads clauses; holds only small dictionaries."""

    def __init__(self, lexicon: dict[str, float]):
        self._lexicon = lexicon
        self._closed = {w: s for s, words in SYMBOLS.items() for w in words.split()}
        self._symbol = Memo(self._classify)

    def _classify(self, word: str) -> tuple[int, float]:
        if word in STOPS:
            return STOP, 0.0
        for stem in (word + " ", *(word[:k] for k in BEGINNINGS)):
            if stem in self._lexicon:
                return INSULT, self._lexicon[stem]
        symbol = self._closed.get(word, OTHER)
        return symbol, THREAT_WEIGHT if symbol == THREAT else 0.0

    def features(self, text: str) -> list[float]:
        """Matches per clause kind, their summed weight, and matches per hundred words (logs)."""
        tokens = TOKEN.findall(text.lower())
        kinds, weight = [0] * 5, 0.0
        matches, negations, aimed, reported = [], [], False, False
        for i, (symbol, w) in enumerate([*map(self._symbol.__getitem__, tokens), (STOP, 0.0)]):
            if symbol == OTHER:
                continue
            if symbol == TARGET:
                aimed = True
            elif symbol == STOP:
                for at, match, of_match in matches:
                    kind = self._compose(match, aimed, any(abs(at - n) <= REACH for n in negations), reported)
                    if kind is not None:
                        kinds[kind] += 1
                        weight += of_match
                matches, negations, aimed, reported = [], [], False, False
            elif symbol == NEGATION:
                negations.append(i)
            elif symbol == REPORT:
                reported = True
            else:
                matches.append((i, symbol, w))
        hits = sum(kinds)
        return [*(math.log1p(k) for k in kinds), math.log1p(weight), math.log1p(100 * hits / max(1, len(tokens)))]

    @staticmethod
    def _compose(match: int, aimed: bool, negated: bool, reported: bool) -> int | None:
        """The kind of an insult or threat by what its whole clause holds: reported speech outranks
        negation, negation a target."""
        if match == THREAT:
            return THREATENED if aimed and not (reported or negated) else None
        return REPORTED if reported else NEGATED if negated else AIMED if aimed else PLAIN


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and logistic weights: a few hundred entries, whatever the size of the corpus."""

    lexicon: dict[str, float]
    weights: tuple[float, ...]

    def scorer(self):
        grammar, weights = Grammar(self.lexicon), np.array(self.weights)

        def score(text: str) -> float:
            z = weights[0] + float(np.dot(weights[1:], grammar.features(text)))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

        return score


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 40) -> np.ndarray:
    """Logistic regression with intercept by Newton steps; the ridge leaves the intercept free."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit on labelled texts. The lexicon comes from one half, the logistic weights from the
    other, then the lexicon is learned again from all; without both labels, scores stay at the
    share of toxic texts."""
    if len(set(toxic)) < 2:
        share = (sum(toxic) + 0.5) / (len(toxic) + 1) if toxic else 0.01
        return ToxicityModel({}, (math.log(share / (1 - share)), *[0.0] * 7))
    x = np.zeros((len(texts), 7))
    for half in (0, 1):
        grammar = Grammar(learn_insults(texts[half::2], toxic[half::2]))
        x[1 - half::2] = [grammar.features(t) for t in texts[1 - half::2]]
    return ToxicityModel(learn_insults(texts, toxic), tuple(fit_logistic(x, np.array(toxic, float))))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> list[tuple[str, int]]:
    """At most `most` labelled texts, chosen by a hash of the id, so the same on every run."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    chosen = known.distinct().orderBy(F.xxhash64("_id"), "_label").limit(most)
    texts = docs.select(F.col(id_col).alias("_id"), text_or_empty(text_col).alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_id").orderBy(F.xxhash64("_id"), "_label", "_text").limit(most).select("_text", "_label").collect()
    return [(r[0], r[1]) for r in rows]


def score_toxicity(docs: DataFrame, text_col: str, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """`docs` with score (0 to 1) and predicted (1 from `threshold` on) appended or replaced.
    Null texts score as empty ones; every row is scored by itself."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score(text_or_empty(text_col))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


#: Labelled documents that the model is fitted on, at most.
SAMPLE = 4_000


def document_toxicity(spark: SparkSession, tables_dir: str, sample: int = SAMPLE) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted. Fitted on labelled documents
    outside the held-out third; a document's labels, language, source and id are no inputs."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = (fold_of("doc_id", 3) == 1).alias("held_out")
    labels = read_corpus(spark, tables_dir, "labels").where(fold_of("doc_id", 3) != 1)
    pairs = labelled_sample(docs, labels, "doc_id", "text", "toxic", sample)
    model = fit_toxicity([t for t, _ in pairs], [y for _, y in pairs])
    return score_toxicity(docs, "text", model).select("doc_id", held_out, "score", "predicted")
