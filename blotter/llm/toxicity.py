"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of insults, how near they stand to a second-person pronoun, and rates of
capitals, exclamation marks and obfuscated spellings. The insults are a list of common ones and those
words that labelled toxic documents share and clean ones lack. The trees' raw scores are calibrated by
isotonic regression. Lexicon, trees and calibration learn from separate labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import named_texts, stored, text_of, without_names

#: Common insults, in lower case.
INSULTS = frozenset("""
asshole bastard bitch bullshit clown creep cretin crap cunt dick disgusting dumb dumbass fool freak fuck fucking
garbage idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic pig prick retard retarded scum
shit slut stupid sucker trash ugly vermin whore worthless
arschloch depp dummkopf fotze hurensohn idioten miststück schlampe vollidiot wichser
connard connasse salaud salope merde abruti crétin pute
cabrón estúpido gilipollas idiota imbécil mierda pendejo puta zorra
""".split())
#: Second-person pronouns.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine euch tu toi ton ta vous votre tú ti te usted vosotros".split())
#: Characters that stand for letters in obfuscated spellings.
LEET = str.maketrans("013457@$!|€", "oieastasiie")
#: Words between an insult and a pronoun that still count as near.
NEAR_WORDS = 6

FEATURES = ["insult_rate", "insults", "kinds", "near_you", "hidden_rate", "hidden", "capitals", "shouted", "exclaimed", "marks", "words"]

_NO_LETTERS = re.compile(r"[\W\d_]+")
_EDGES = " \t\r\n.,;:!?\"'()[]{}*%&#$<>|-–—…«»“”’"


def features(text: str, insults: frozenset[str] = INSULTS) -> tuple[float, ...]:
    """The values of :data:`FEATURES` for a whole text; all zero for an empty one."""
    if not text:
        return (0.0,) * len(FEATURES)
    bare = [w.strip(_EDGES) for w in text.lower().split()]
    n = max(1, len(bare))
    hits = [i for i, w in enumerate(bare) if w in insults]
    near = sum(any(w in YOU for w in bare[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    hidden = sum(_NO_LETTERS.sub("", w.translate(LEET)) in insults for w in bare if not w.isalpha() and w not in insults)
    letters = len(text)
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(hits) / n, math.log1p(len(hits)), float(len({bare[i] for i in hits})), near / n, hidden / n, math.log1p(hidden),
            capitals / letters, float(capitals > 0.5 * letters), text.count("!") / n,
            sum(map(text.count, "?*#$%&@")) / letters, math.log1p(len(bare)))


def learn_insults(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
                  least_docs: int = 3, least_share: float = 0.01, odds: float = 8.0) -> frozenset[str]:
    """Words that stand in toxic documents at least ``odds`` times as often as in others.

    A word needs ``least_docs`` toxic documents with different texts, and ``least_share`` of all of them.
    So the list has at most the mean number of different words of a document, divided by that share.
    """
    texts = labelled.groupBy(F.sha2(text_of(text_col), 256)).agg(F.first(text_of(text_col)).alias("text"), F.max(label_col).alias("label"))
    toxic, clean = texts.select(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not toxic or not clean:
        return frozenset()
    words = texts.select("label", F.explode(F.array_distinct(F.transform(
        F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(_EDGES))))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    found = counts.where((F.length("word") > 2) & (F.col("bad") >= max(least_docs, least_share * toxic))
                         & (F.col("bad") / toxic >= odds * (F.col("good") + 0.5) / clean))
    return frozenset(r["word"] for r in found.select("word").collect())


def toxicity_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      insults: frozenset[str] = INSULTS) -> DataFrame:
    """``id_col`` and :data:`FEATURES` of every row; a null text counts as empty."""
    known = docs.sparkSession.sparkContext.broadcast(insults)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(features(t, known.value) for t in batch.column(1).to_pylist())) if batch.num_rows else [()] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.float64()) for c in columns)], names=[id_col, *FEATURES])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_of(text_col)).mapInArrow(extract, f"`{id_col}` {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", trees: int = 20, depth: int = 4, lexicon_docs: int = 20_000) -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row of ``docs``, learned from ``labels`` (``id_col``, ``label_col``).

    Half of the labelled documents, but at most ``lexicon_docs``, find insults, three eighths grow the trees, and the rest calibrate
    their scores. An id that is labelled more than once counts as toxic if any of its labels says so.
    Where the labels hold only one class, or none, nothing can be learned: every score is then the
    share of toxic labels, or 0.
    """
    truth = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("double").alias("label"))
    part = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(8))
    chosen = truth.where(part < 4).orderBy(F.xxhash64(F.col(id_col).cast("string"), F.lit(1)), id_col).limit(lexicon_docs)
    insults = INSULTS | learn_insults(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
    rows = stored(toxicity_features(docs, id_col, text_col, insults))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = stored(vector.transform(rows.join(truth.where(part >= 4), id_col)).select("features", "label", (part == 4).alias("calibrates")))
    seen = {(r["calibrates"], r["label"]): r["count"] for r in known.groupBy("calibrates", "label").count().collect()}
    if len(seen) < 4:
        toxic, total = truth.select(F.sum("label"), F.count("label")).first()
        return rows.select(id_col, F.lit(toxic / total if total else 0.0).alias("score"))
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(known.where("not calibrates"))
    raw = vector_to_array("probability")[1].alias("raw")
    steps = grown.transform(known.where("calibrates")).select("label", raw).groupBy("raw").agg(
        F.avg("label").alias("label"), F.count("label").cast("double").alias("weight"))  # many documents have the same raw score
    calibrated = IsotonicRegression(featuresCol="raw", predictionCol="score", weightCol="weight").fit(steps)
    scored = calibrated.transform(grown.transform(vector.transform(rows)).select(id_col, raw))
    return scored.select(id_col, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; the columns stay as they are.

    Rows that share an id go together. Rows without an id are judged by their own text.
    """
    known = labels.select(F.col(id_col).cast("string").alias("name"), "toxic")
    scores = score_toxicity(named_texts(docs, id_col, text_col), known, "name", "text")
    return without_names(docs, scores.where(F.col("score") >= threshold).select("name"), id_col, text_col)
