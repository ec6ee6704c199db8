"""Toxicity by a weighted finite-state grammar.

Words map to a few symbols: insults, words for people, negators, verbs of
reported speech, words of intent, verbs of harm.  Small transducers rewrite
the symbols of a clause: one finds threats, one insults aimed at somebody,
one weakens what is negated and one what is only reported.  They are composed
into a single automaton that reads each clause once.  A clause scores by what
is left, so a lone word counts for less than the same word thrown at somebody
and for little in "he was not called an idiot".

Which words insult, and how strongly, is learned from labelled texts as log
odds of words and word stems; stems carry over to inflected forms that the
labelled texts lack.  A logistic model of the clause scores gives the score
of a text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peergrid.llm.text import sampled
from peergrid.session import scratch_path

#: Function words of the grammar in English, German, French and Spanish.
PEOPLE = frozenset("""you your you're yourself u ur he him his she her they them their du dich dir dein deine ihr euch sie
    tu toi te ton ta vous votre il elle eux tú ti usted ustedes vosotros él ella ellos""".split())
NEGATORS = frozenset("""not never no isn't aren't wasn't don't doesn't didn't won't nicht kein keine keinen nie niemals
    ne pas jamais aucun nunca jamás ningún""".split())
REPORTING = frozenset("""said says called calls calling wrote writes quoted quote claimed alleged accused nannte sagte schrieb
    zitierte dit disait appelé traité écrit dijo dice llamó llamado escribió""".split())
INTENT = frozenset("""will gonna going i'll we'll shall must should want werde werden wirst will soll vais allons va veux
    voy vamos quiero debes""".split())
HARM = frozenset("""kill hurt beat stab shoot destroy strangle burn hang töten umbringen schlagen erschießen tuer frapper
    égorger brûler matar golpear quemar apuñalar""".split())

WORD, INSULT, PERSON, NEGATOR, REPORT, WILL, HURT, END = "w", "i", "p", "n", "r", "v", "h", "."
AIMED, WEAK, THREAT = "I", "_", "T"

#: What each symbol that is left at the end counts; insults by their own weight.
FACTORS = {INSULT: 1.0, AIMED: 1.25, WEAK: 0.4}
THREAT_WEIGHT = 8.0
#: Intercept of a model that was learned from nothing.
NOTHING_TOXIC = -10.0

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*|[.!?;:\n]")
LETTERS = re.compile(r"[^\W\d_]+")
STEM = range(3, 9)

Arcs = dict[tuple[int, str], tuple[int, str]]


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, symbol) to (state, output); a symbol without an arc is
    copied and leads to ``fade[state]``, state 0 if not given.  The end of a
    clause always leads to state 0."""

    arcs: Arcs
    fade: dict[int, int]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        if symbol == END:
            return 0, END
        return self.arcs.get((state, symbol)) or (self.fade.get(state, 0), symbol)


#: Intent, then harm, then a person, each within three words.
THREATS = Transducer(
    {(s, WILL): (3, WILL) for s in range(7)} | {(s, HURT): (6, HURT) for s in (1, 2, 3)}
    | {(s, PERSON): (0, THREAT) for s in (4, 5, 6)}, {3: 2, 2: 1, 1: 0, 6: 5, 5: 4, 4: 0})
#: A person at most four words before an insult.
AIM = Transducer({(s, PERSON): (4, PERSON) for s in range(5)} | {(s, INSULT): (4, AIMED) for s in (1, 2, 3, 4)},
                 {4: 3, 3: 2, 2: 1, 1: 0})
#: A negator right before an insult or threat, or one word ahead.
NEGATION = Transducer({(s, NEGATOR): (2, NEGATOR) for s in range(3)}
                      | {(s, x): (0, WEAK) for s in (1, 2) for x in (INSULT, AIMED, THREAT)}, {2: 1, 1: 0})
#: Whatever follows a verb of speech in its clause.
SPEECH = Transducer({(0, REPORT): (1, REPORT)} | {(1, x): (1, WEAK) for x in (INSULT, AIMED, THREAT)}, {1: 1})


def compose(parts: Iterable[Transducer]) -> dict[tuple[int, str], tuple[int, str]]:
    """One table for transducers that each read what the one before wrote."""
    parts = tuple(parts)
    symbols = (WORD, INSULT, PERSON, NEGATOR, REPORT, WILL, HURT, END)
    numbers, table, todo = {(0,) * len(parts): 0}, {}, [(0,) * len(parts)]
    while todo:
        states = todo.pop()
        for symbol in symbols:
            out, following = symbol, []
            for part, state in zip(parts, states):
                state, out = part.step(state, out)
                following.append(state)
            if tuple(following) not in numbers:
                numbers[tuple(following)] = len(numbers)
                todo.append(tuple(following))
            table[numbers[states], symbol] = numbers[tuple(following)], out
    return table


GRAMMAR = compose((THREATS, AIM, NEGATION, SPEECH))
FUNCTION_WORDS = {w: s for words, s in ((PEOPLE, PERSON), (NEGATORS, NEGATOR), (REPORTING, REPORT), (HARM, HURT),
                                        (INTENT, WILL)) for w in words}


@dataclass
class Lexicon:
    """Weights of insulting words and, under ``stem*``, of word stems."""

    weights: dict[str, float]

    def __post_init__(self) -> None:
        self.heads = {k[:3] for k in self.weights}

    def weight(self, word: str) -> float:
        if word[:3] not in self.heads:
            return 0.0
        stem = next((w for n in reversed(STEM) if n < len(word) and (w := self.weights.get(word[:n] + "*"))), 0.0)
        return max(stem, self.weights.get(word, 0.0))


def _tokens(text: str, insults: dict[str, float]) -> Iterator[str]:
    """Words and ends of clauses.  Of words joined by an apostrophe, such as an
    elided article or a possessive ending and its noun, those that mean something
    to the grammar; contractions that it lists stay whole."""
    for token in TOKEN.findall(text):
        if "'" in token and token not in FUNCTION_WORDS:
            yield from [w for w in token.split("'") if w in insults or w in FUNCTION_WORDS] or [token]
        else:
            yield token


def clause_scores(text: str | None, lexicon: Lexicon) -> list[float]:
    """Scores of the clauses of a text that have one."""
    text = (text or "").lower().replace("’", "'")
    words = set(LETTERS.findall(text))
    insults = {w: x for w in words if (x := lexicon.weight(w))}
    if not insults and words.isdisjoint(HARM):
        return []
    scores, total, state = [], 0.0, 0
    for token in _tokens(text + "\n", insults):
        if token in insults:
            symbol = INSULT
        elif len(token) == 1 and not token.isalpha():
            symbol = END
        else:
            symbol = FUNCTION_WORDS.get(token, WORD)
        state, out = GRAMMAR[state, symbol]
        if out == THREAT:
            total += THREAT_WEIGHT
        elif out in FACTORS:
            total += FACTORS[out] * insults.get(token, THREAT_WEIGHT)
        elif symbol == END and total:
            scores.append(total)
            total = 0.0
    return scores


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """What the logistic model sees: the worst clause and all clauses together."""
    scores = clause_scores(text, lexicon)
    return [min(max(scores, default=0.0), 20.0), math.log1p(sum(scores))]


def stems(text: str | None) -> set[str]:
    out = set()
    for word in set(LETTERS.findall((text or "").lower())):
        out.add(word)
        out.update(word[:n] + "*" for n in STEM if n < len(word))
    return out


def _document_counts(rows: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """In how many texts each word and stem (of a given set) occurs."""
    wanted = rows.sparkSession.sparkContext.broadcast(among)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = stems(text)
                seen.update(found if wanted.value is None else found & wanted.value)
            if len(seen) > 500_000:
                yield pa.RecordBatch.from_pydict({"stem": list(seen), "n": list(seen.values())})
                seen.clear()
        if seen:
            yield pa.RecordBatch.from_pydict({"stem": list(seen), "n": list(seen.values())})

    return rows.select("text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def learn_lexicon(rows: DataFrame, min_count: int = 5, min_weight: float = 3.0) -> Lexicon:
    """Log odds of the words and stems that occur in at least ``min_count``
    toxic texts.  ``rows`` has ``text`` and ``toxic`` and is a bounded sample."""
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic = {r["stem"]: r["n"] for r in
             _document_counts(rows.filter("toxic = 1")).filter(F.col("n") >= min_count).collect()}
    clean = {r["stem"]: r["n"] for r in _document_counts(rows.filter("toxic = 0"), frozenset(toxic)).collect()}
    base = math.log((n.get(0, 0) + 1) / (n.get(1, 0) + 1))
    weights = {w: math.log((k + 0.5) / (clean.get(w, 0) + 0.5)) + base for w, k in toxic.items()}
    return Lexicon({w: x for w, x in weights.items() if x >= min_weight})


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    coefficients: list[float]
    intercept: float

    def score(self, text: str | None) -> float:
        z = self.intercept + sum(a * b for a, b in zip(self.coefficients, features(text, self.lexicon)))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, z))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_rows: int = 30_000) -> ToxicityModel:
    """Learn the lexicon and the logistic model from labelled documents.

    ``max_rows`` bounds the labelled rows used: beyond it each is taken with
    the same probability, by a hash of its id.  Three quarters teach the
    lexicon, the rest the logistic model.  Rows without a label or text are
    left out; an id with both labels counts as toxic.  Without texts of both
    labels there is nothing to tell apart, and the model finds nothing toxic.
    """
    spark = docs.sparkSession
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .filter(F.col("id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("id").agg(F.max("toxic").alias("toxic")))
    share = max_rows / max(1, marked.count())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
    # The labels taken are at most about max_rows, so they can go to every task.
    taken = F.broadcast(sampled(marked, F.col("id"), share))
    sample = sampled(texts, F.col("id"), share).join(taken, "id")
    stored = scratch_path(spark, "toxicity-sample")
    sample.withColumn("part", F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(64)) % 4).write.parquet(stored)
    sample = spark.read.parquet(stored)

    lexicon = learn_lexicon(sample.filter("part < 3"))

    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, lexicon) for t in texts], dtype=object)

    seen = array_to_vector(F.pandas_udf(read, "array<double>")("text"))
    rows = sample.filter("part = 3").select(seen.alias("features"), F.col("toxic").alias("label")).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return ToxicityModel(Lexicon({}), [0.0, 0.0], NOTHING_TOXIC)
        fit = LogisticRegression(regParam=0.001).fit(rows)
    finally:
        rows.unpersist()
    return ToxicityModel(lexicon, [float(c) for c in fit.coefficients], float(fit.intercept))


def _score_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return F.pandas_udf(score, "double")(F.col(text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns with the toxicity of the whole text, from 0 to 1,
    as ``score_col`` (replacing a column of that name).  Null and blank texts
    score like a text without any insult."""
    return docs.withColumn(score_col, _score_column(docs, model, text_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows that score below ``threshold``, unchanged.  Null texts stay."""
    return docs.filter(_score_column(docs, model, text_col) < threshold)
