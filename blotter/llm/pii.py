"""Personal data by weak supervision.

Emails, IP addresses, card and phone numbers that pass their own checks are always spans. Looser patterns
propose further candidates: credentials, account and identity numbers, local phone numbers, titled names.
Four labelers (shape, gazetteer, context, counter-context) vote on every candidate or abstain.
The gazetteer of names is a table of any size, which candidates are joined with.
Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler is; a logistic
regression, trained on the resulting probabilities, decides which candidates become spans.

All work on texts is DataFrame expressions. Only counts of vote patterns, at most a few hundred rows, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import broadcast_if_small, stored, text_of

#: Patterns of the base kinds, in the order of the output. A match begins where a run of its first class
#: begins or the last match ended: the leftmost match always does, and long runs are read once only.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns of further candidates.
MORE = {
    "account": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}\b",
    "credential": r"\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|secret|token|api_?key)\x20?[=:]\x20?[\"']?[^\s\"']{8,}+)",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])",
    "person": r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora?)\.?\x20|(?<=\b[Nn]ame(?:\x20is|:)\x20))\p{Lu}\p{L}{1,30}(?:\x20\p{Lu}\p{L}{1,30})?",
}
#: What a text must hold for a pattern to be tried.
NEEDS = {"email": "@", "phone": r"\+", "person": r"\b(?:M[rs]|Dr|Prof|Herr|Frau|Mon|Mad|Señ|[Nn]ame)"}
#: Common given names, the gazetteer where no table of names is passed.
NAMES = """anna|carlos|claire|david|elena|emma|hans|jean|john|jose|josé|juan|julia|karl|laura|louis|luis|maria|marie|mark|martin
mary|michael|paul|peter|pierre|robert|sarah|thomas|william"""
#: Words before a span that speak for personal data, and words that speak against it.
CUES = r"(?i)\b(?:tel|phone|call|mobile|fax|contact|mail|account|iban|ssn|social security|born|name|login|user|password|key|token|telefon|konto|teléfono|compte)\W*\w*\W*$"
COUNTER_CUES = r"(?i)\b(?:version|isbn|issn|order|invoice|figure|table|section|example|page|chapter|part no|serial)\W*$"

VOTERS = ["shape", "gazetteer", "context", "counter"]
_BLOCK = 512


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, d: a + d) % 10 == 0


def passes(kind: str, match: Column) -> Column:
    """Whether a match of a base pattern is of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.when(F.length(digits).between(13, 19), luhn(digits))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(df: DataFrame, kinds: dict[str, str], text: str = "text") -> DataFrame:
    """``df`` with an array column for each kind: ``start``, ``end`` (code points), ``match`` and the text ``before`` it."""
    for kind, pattern in kinds.items():
        there = F.col(text).rlike(NEEDS.get(kind, "[0-9]")) if kind != "credential" else F.lit(True)
        df = df.withColumn("_found", F.when(there, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
        df = df.withColumn("_steps", F.when(F.size("_found") > 0, F.zip_with(
            F.slice(F.split(text, pattern, -1), 1, F.size("_found")), "_found",
            lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"), m.alias("match"), F.right(gap, F.lit(40)).alias("before")))))
        df = df.withColumn(kind, _placed(F.col("_steps"))).drop("_found", "_steps")
    return df


def _placed(steps: Column) -> Column:
    """Running positions, block by block, so that the work stays near linear in the number of matches."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int")), lambda k: F.slice(steps, k * _BLOCK + 1, _BLOCK))
    wide = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x["gap"] + x["size"])

    def place(block: Column, k: Column) -> Column:
        empty = F.slice(F.transform(block, lambda x: F.struct(x["gap"].alias("start"), x["gap"].alias("end"), x["match"].alias("match"), x["before"].alias("before"))), 1, 0)
        return F.aggregate(block, F.struct(wide(F.slice(steps, 1, k * _BLOCK)).alias("at"), empty.alias("out")), lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(acc["out"], F.array(F.struct((acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["size"]).alias("end"), x["match"].alias("match"), x["before"].alias("before")))).alias("out")),
            lambda acc: acc["out"])

    return F.when(steps.isNotNull(), F.flatten(F.transform(blocks, place)))


def votes(kind: str, span: Column) -> list[Column]:
    """The labelers' votes on a candidate: 1 for personal data, -1 against it, 0 to abstain.

    On persons the gazetteer votes later, see :func:`_with_known_names`.
    """
    value = span["match"]
    kinds_of_signs = sum(value.rlike(p).cast("int") for p in ("[a-z]", "[A-Z]", "[0-9]"))
    shape = F.lit(0) if kind in ("identity", "local_phone") else F.when(kinds_of_signs >= 2, 1).otherwise(-1)  # their patterns fix the signs
    known = {"credential": r"^AKIA|[0-9a-f]{12,}", "account": r"^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PL|PT|SE)"}.get(kind)
    gazetteer = F.when(value.rlike(known), 1).otherwise(0) if known else F.lit(0)
    context = F.when(span["before"].rlike(CUES) | value.rlike("(?i)^(?:password|passwd|secret|token|api_?key|mr|mrs|ms|dr|herr|frau|mad|mon)"), 1).otherwise(0)
    return [shape, gazetteer, context, F.when(span["before"].rlike(COUNTER_CUES), -1).otherwise(0)]


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a candidate with each vote pattern is personal data.

    ``patterns`` maps votes to counts. Each labeler has one accuracy, kept between 0.55 and 0.99, so that
    the classes cannot swap; abstaining says nothing. Both classes are taken as equally likely beforehand: a share
    estimated from votes that mostly say yes would outvote the few labelers that say no.
    """
    accuracy = [0.8] * len(VOTERS)
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for p in patterns:
            odds = sum(v * math.log(a / (1 - a)) for v, a in zip(p, accuracy))
            chance[p] = 1 / (1 + math.exp(-odds))
        for k in range(len(accuracy)):
            voted = sum(n for p, n in patterns.items() if p[k])
            right = sum(n * (chance[p] if p[k] > 0 else 1 - chance[p]) for p, n in patterns.items() if p[k])
            accuracy[k] = min(0.99, max(0.55, (right + 8) / (voted + 10)))
    return chance


def _base_spans(kind: str) -> Column:
    """The matches of a base kind that pass its check."""
    spans = F.transform(F.filter(kind, lambda s: passes(kind, s["match"])), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.coalesce(spans, F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def _candidates(kind: str) -> Column:
    """The matches of a looser pattern, with the labelers' votes and a length class."""
    spans = F.transform(kind, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.array(*votes(kind, s)).alias("votes"),
        F.least(F.floor((s["end"] - s["start"]) / 8), F.lit(6)).cast("int").alias("wide"),
        (F.split(F.lower(s["match"]), r"[^\p{L}]+") if kind == "person" else F.lit(None).cast("array<string>")).alias("names")))
    return F.coalesce(spans, F.array().cast("array<struct<kind:string,start:int,end:int,votes:array<int>,wide:int,names:array<string>>>"))


def _with_known_names(found: DataFrame, names: DataFrame) -> DataFrame:
    """``found`` with the gazetteer's votes on persons: 1 where a word of the candidate is among ``names``."""
    words = found.select("row", F.explode("more").alias("m")).select("row", "m.start", F.explode("m.names").alias("name"))
    known = words.join(broadcast_if_small(names), "name", "left_semi").groupBy("row").agg(F.collect_set("start").alias("known"))
    listed = lambda m: F.coalesce(F.array_contains("known", m["start"]), F.lit(False)) & (m["kind"] == "person")
    voted = F.transform("more", lambda m: m.withField("votes", F.transform(
        m["votes"], lambda v, i: F.when((i == VOTERS.index("gazetteer")) & listed(m), 1).otherwise(v))))
    return found.join(known, "row", "left").select("id", "base", voted.alias("more"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: DataFrame | None = None) -> DataFrame:
    """``id_col``, ``base`` and ``added`` of every row: arrays of spans (``kind``, ``start``, ``end``, in code points).

    Base spans are sorted by kind, then start. Added ones never overlap them. A null or empty text has
    none of either. Rows that repeat an id are treated one by one. The first column of ``names`` lists names of people, in any
    case; without it a few common given names count.
    """
    listed = names.select(F.lower(names[names.columns[0]]).alias("name")) if names is not None else docs.sparkSession.range(1).select(
        F.explode(F.split(F.lit(NAMES), r"[|\s]+")).alias("name"))
    rows = matches(docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")), BASE | MORE)
    base = F.concat(*map(_base_spans, BASE))
    more = F.concat(*map(_candidates, MORE))
    found = stored(rows.select("id", base.alias("base"), more.alias("more"), F.monotonically_increasing_id().alias("row")))
    clear = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = _with_known_names(found.select("row", "id", "base", clear.alias("more")), listed.where("name != ''").distinct())

    counted = found.select(F.explode("more").alias("m")).groupBy("m.kind", "m.votes", "m.wide").count().collect()
    return found.select(F.col("id").alias(id_col), "base", F.transform(F.filter("more", _classifier(docs, counted)), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).alias("added"))


def _classifier(docs: DataFrame, counted: list):
    """A test for candidates, trained on ``counted`` features weighted by the estimated probabilities."""
    if not counted:
        return lambda m: F.lit(False)
    patterns: dict[tuple[int, ...], int] = {}
    for r in counted:
        patterns[tuple(r["votes"])] = patterns.get(tuple(r["votes"]), 0) + r["count"]
    chance = estimate(patterns)
    kinds = list(MORE)
    rows = [([float(v) for v in r["votes"]] + [float(r["kind"] == k) for k in kinds] + [r["wide"] / 6], label, r["count"] * weight)
            for r in counted for p in [chance[tuple(r["votes"])]] for label, weight in ((1.0, p), (0.0, 1 - p))]
    table = docs.sparkSession.createDataFrame(rows, "x array<double>, label double, weight double")
    fitted = LogisticRegression(weightCol="weight", regParam=0.001).fit(table.select(array_to_vector("x").alias("features"), "label", "weight"))
    w = [float(x) for x in fitted.coefficients]

    def likely(m: Column) -> Column:
        terms = [m["votes"][i] * w[i] for i in range(len(VOTERS))]
        terms += [F.when(m["kind"] == k, w[len(VOTERS) + i]).otherwise(0.0) for i, k in enumerate(kinds)]
        return sum(terms, m["wide"] / 6 * w[-1] + float(fitted.intercept)) >= 0

    return likely
