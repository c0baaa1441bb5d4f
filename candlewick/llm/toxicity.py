"""Toxicity of texts by a weighted finite-state grammar.

Words of a clause are tagged as insult, threat, intention, target, negation or
speech. Five small transducers read the tags, one for each of these notions,
and are composed into one. Its best path weighs the clause: an insult counts
more when aimed at someone and less when negated or reported, and a threat
needs a target. Texts are scored by their matched clauses.

The weights of insults, written as word stems, and the step from clauses to a
score are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.plans.storage import materialize

#: Labelled texts that a model is fitted on, about.
FIT_ROWS = 20_000
#: Most stems that a model learns.
LEXICON = 5_000
#: Weight of the words below before any label is seen.
KNOWN = 4.0
#: Regression weights (constant, all clauses, heaviest clause) without labels, and how firmly they hold.
PRIOR, HOLD = (-3.0, 1.0, 1.0), 0.1

INSULT, THREAT, INTENT, TARGET, NEGATION, SPEECH, OTHER = "insult", "threat", "intent", "target", "negation", "speech", "other"
TAGS = (INSULT, THREAT, INTENT, TARGET, NEGATION, SPEECH, OTHER)
#: Common words of English, Spanish, French and German by tag.
VOCABULARY = {
    INSULT: "idiot idiots moron morons imbecile scumbag retard idiota imbécil estúpido connard salaud abruti arschloch wichser dummkopf",
    THREAT: "kill murder hurt stab shoot strangle matar matarte tuer töten umbringen",
    INTENT: "will gonna going ll must should voy vamos vais werde",
    TARGET: "you your yours yourself u ur they them he she him her tú tu te ti usted vosotros toi vous tes du dich dir euch",
    NEGATION: "not no never isn aren wasn don doesn didn nunca jamás ne pas jamais nicht kein keine nie",
    SPEECH: "said says say wrote called calls quoted told dijo dice escribió dit disait écrit sagte sagt schrieb",
}
_TAG = {word: tag for tag, words in VOCABULARY.items() for word in words.split()}
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[^.!?;:\n]+")


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][tag]`` lists next states with the factor that the tag's
    weight takes; a tag without arcs keeps the state and its weight."""

    start: Hashable
    ends: frozenset
    arcs: dict

    def steps(self, state: Hashable, tag: str) -> list[tuple[Hashable, float]]:
        return self.arcs.get(state, {}).get(tag, [(state, 1.0)])


def compose(a: Transducer, b: Transducer) -> Transducer:
    """Both transducers over the same tags; their factors multiply."""
    todo, arcs = [(a.start, b.start)], {}
    while todo:
        state = todo.pop()
        if state not in arcs:
            arcs[state] = {t: [((x, y), f * g) for x, f in a.steps(state[0], t) for y, g in b.steps(state[1], t)] for t in TAGS}
            todo += [to for steps in arcs[state].values() for to, _ in steps]
    return Transducer((a.start, b.start), frozenset(s for s in arcs if s[0] in a.ends and s[1] in b.ends), arcs)


def _fading(first: str, words: int, factor: float) -> Transducer:
    """After ``first`` the next words' weights take ``factor``."""
    arcs = {k: {t: [(max(k - 1, 0), factor if k else 1.0)] for t in TAGS} | {first: [(words, 1.0)]} for k in range(words + 1)}
    return Transducer(0, frozenset(arcs), arcs)


#: An insult counts wherever it stands.
INSULTS = Transducer("any", frozenset(["any"]), {})
#: A threat counts fully after a word of intention.
THREATS = Transducer("calm", frozenset(["calm", "meant"]), {"calm": {INTENT: [("meant", 1.0)], THREAT: [("calm", 0.5)]}})
#: A target may come before or after what is aimed at it; "open" still needs one.
TARGETS = Transducer(
    "none",
    frozenset(["none", "met"]),
    {
        "none": {INSULT: [("none", 1.0), ("open", 1.5)], THREAT: [("none", 0.0), ("open", 1.0)], TARGET: [("met", 1.0)]},
        "open": {INSULT: [("open", 1.5)], TARGET: [("met", 1.0)]},
        "met": {INSULT: [("met", 1.5)]},
    },
)
GRAMMAR = reduce(compose, [INSULTS, THREATS, TARGETS, _fading(NEGATION, 3, 0.3), _fading(SPEECH, 12, 0.5)])


def clause_weight(tagged: list[tuple[str, float]]) -> float:
    """Weight of the grammar's best path through tagged words."""
    best, still = {GRAMMAR.start: 0.0}, False
    for tag, weight in tagged:
        if still and tag == OTHER:
            continue  # a long row of other words changes nothing after its first ones
        then: dict = {}
        for state, total in best.items():
            for to, factor in GRAMMAR.arcs[state][tag]:
                then[to] = max(then.get(to, 0.0), total + weight * factor)
        best, still = then, tag == OTHER and then == best
    return max(total for state, total in best.items() if state in GRAMMAR.ends)


class Matcher:
    """Finds the clauses of a text that hold insults or threats."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.automaton = ahocorasick.Automaton()
        for stem, weight in stems.items():
            self.automaton.add_word(stem, (len(stem), weight, INSULT))
        for word, tag in _TAG.items():
            if tag in (INSULT, THREAT) and word not in stems:
                self.automaton.add_word(word, (len(word), KNOWN, tag))
        self.automaton.make_automaton()

    def clauses(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, weight) of each matched clause; the longest stem of a word tells its weight."""
        lower = text.lower()
        if len(lower) != len(text):  # a few capitals have longer small forms
            lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        found: dict[int, tuple[int, float, str]] = {}
        for end, (length, weight, tag) in self.automaton.iter(lower):
            start = end - length + 1
            if (not start or not lower[start - 1].isalpha()) and (tag == INSULT or not lower[end + 1 : end + 2].isalpha()):
                found[start] = max(found.get(start, (0, 0.0, "")), (length, weight, tag))
        out, right = [], 0
        for start in sorted(found):
            if start < right:
                continue
            left = max(right, *(lower.rfind(c, right, start) + 1 for c in ".!?;:\n"))
            right = _CLAUSE.match(lower, left).end()
            tagged = []
            for word in _WORD.finditer(lower, left, right):
                known = found.get(word.start())
                tagged.append((known[2], known[1]) if known else (_TAG.get(word[0], OTHER), 0.0))
            if (weight := clause_weight(tagged)) > 0:
                out.append((left, right, weight))
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insult stems and of the regression on clause weights."""

    stems: dict[str, float]
    weights: tuple[float, ...]


def _features(clauses: list[tuple[int, int, float]]) -> tuple[float, float, float]:
    weights = [w for _, _, w in clauses]
    return 1.0, math.log1p(sum(weights)), math.log1p(max(weights, default=0.0))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each word."""
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            seen[toxic].update(set(_WORD.findall(text.lower())))
        words = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *(pa.array([seen[k][w] for w in words], pa.int64()) for k in (1, 0))], names=["word", "toxic", "clean"]
        )


def learn_stems(texts: DataFrame) -> dict[str, float]:
    """Beginnings of words that toxic texts hold more often than chance
    explains, with their log odds."""
    words = materialize(texts.mapInArrow(_word_counts, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    toxic, clean, number = words.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not toxic or not clean:
        return {}
    stem = F.explode(F.transform(F.sequence(F.lit(3), F.least(F.length("word"), F.lit(12))), lambda k: F.substring("word", F.lit(1), k)))
    stems = words.filter("length(word) > 2").select(stem.alias("stem"), "toxic", "clean").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share, t, c = toxic / (toxic + clean), F.col("toxic"), F.col("clean")
    # log likelihood of the stem's own share against that of all words; by chance, no stem gets this far
    surprise = t * F.log(t / ((t + c) * share)) + F.when(c > 0, c * F.log(c / ((t + c) * (1 - share)))).otherwise(0.0)
    odds = F.log((t + 0.5) / toxic) - F.log((c + 0.5) / clean)
    rows = stems.filter("toxic > 2").select("stem", "toxic", odds.alias("odds"), surprise.alias("surprise")).filter((F.col("surprise") > math.log(number) + 4) & (F.col("odds") > 2))
    found = {r.stem: r for r in rows.orderBy(F.desc("surprise"), "stem").limit(LEXICON).collect()}
    # "idio" says no more than "idiot"
    longer = {(s[:-1], r.toxic) for s, r in found.items()}
    return {s: r.odds for s, r in found.items() if (s, r.toxic) not in longer}


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", rows: int = FIT_ROWS) -> ToxicityModel:
    """A model from texts labelled 1 (toxic) or 0.

    Of larger tables about ``rows`` texts are used, chosen by their hash. Rows
    with a null text or another label are left out. Without labels of both
    kinds the grammar's own words decide alone."""
    texts = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).filter("text is not null and toxic in (0, 1)")
    total = texts.count()
    if total > rows:
        texts = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < (rows << 40) // total)
    texts = materialize(texts)
    stems = learn_stems(texts)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(stems)
        for batch in batches:
            rows = [_features(matcher.clauses(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.float64()) for c in np.array(rows).reshape(-1, 3).T), batch.column("toxic")], names=["a", "b", "c", "toxic"])

    found = texts.mapInArrow(weigh, "a double, b double, c double, toxic int").groupBy("a", "b", "c", "toxic").count().toPandas()
    x, y, often = found[["a", "b", "c"]].to_numpy(), found["toxic"].to_numpy(), found["count"].to_numpy()
    prior = np.array(PRIOR)
    weights = prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (often * (y - p)) - HOLD * (weights - prior)
        step = np.linalg.solve((x * (often * p * (1 - p))[:, None]).T @ x + HOLD * np.eye(3), slope)
        weights = weights + np.clip(step, -2, 2)
    return ToxicityModel(stems, tuple(map(float, weights)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of every text, 0 to 1, and the clauses behind it.

    Returns one row per input row: ``id_col``, ``score``, ``predicted`` (1
    from a score of 0.5) and ``clauses`` (start, end and weight of each
    matched clause, as characters of the text). A null or empty text has no
    clauses and the lowest score. Whole texts are read, in a time that grows
    with their length. Repeated rows score alike. An empty table
    gives an empty result; other columns are ignored."""
    clause = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("weight", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.stems)
        for batch in batches:
            found = [matcher.clauses(t or "") for t in batch.column("text").to_pylist()]
            x = np.array([_features(f) for f in found]).reshape(-1, 3) @ np.array(model.weights)
            p = 1 / (1 + np.exp(-np.clip(x, -30, 30)))
            spans = [[{"start": a, "end": b, "weight": w} for a, b, w in f] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(p), pa.array((p >= 0.5).astype(np.int32)), pa.array(spans, pa.list_(clause))], names=[id_col, "score", "predicted", "clauses"])

    rows = documents.select(id_col, F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)[id_col]
    return rows.mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int, clauses array<struct<start:long,end:long,weight:double>>")


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The same columns without the rows whose text scores 0.5 or more. Null and empty texts stay."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.stems)
        for batch in batches:
            x = [np.dot(_features(matcher.clauses(t or "")), model.weights) for t in batch.column(text_col).to_pylist()]
            yield batch.filter(pa.array([v < 0 for v in x], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
