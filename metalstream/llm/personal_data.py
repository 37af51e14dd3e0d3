"""Personal data in texts, by weak supervision.

Patterns propose spans. Labelers vote on each: the *shape* of the span, a *gazetteer* of known
endings and prefixes, and the *context* before it. No labeler is trusted as such:
expectation-maximisation over the counts of all vote combinations estimates how often each
is right, and the resulting probabilities train a classifier on features of the span and
its surroundings. Spans of the four base kinds always stay; the classifier decides on the
others.

Everything runs as column expressions; only counts of bounded number reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.session import run_folder
from metalstream.sources.tables import read_table

# Possessive repeats and look-behinds keep matching linear on long runs of such characters;
# they don't change what matches.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ADDED = {
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+(?![A-Za-z0-9+/_-])",
    "local_phone": r"(?<![0-9(+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
KINDS = [*BASE, *ADDED]

# Known endings and beginnings of real values, by kind.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|33|34|44|49)",
    "secret": r"^(?:sk|pk|ghp|xox[a-z]|AKIA|eyJ)|^[0-9a-f]{32,}$",
    "local_phone": r"555|^\(?[2-9]",
    "name": r" (?:Smith|Jones|Müller|Schmidt|Martin|Bernard|García|López)$",
}
# Words that announce such a value, in the languages of the corpus.
CONTEXT = {
    "email": r"(?i)(?:mail|contact|kontakt|write|correo)\W*$",
    "ip": r"(?i)(?:ip|host|server|address|from)\W*$",
    "card": r"(?i)(?:card|visa|karte|carte|tarjeta|payment)\W*$",
    "phone": r"(?i)(?:phone|call|tel|fax|mobile|teléfono)\W*$",
    "secret": r"(?i)(?:token|secret|password|passwd|api.?key|bearer)\W*$",
    "local_phone": r"(?i)(?:phone|call|tel|fax|mobile|teléfono)\W*$",
    "name": r"(?i)(?:by|from|von|par|por|dear|signed)\W*$",
}
LABELERS = ("shape", "gazetteer", "context")
BUCKETS = 256
BEFORE = 24  # characters of context

_SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """What a match must satisfy beside its pattern."""
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(9)).cast("int") <= 255))
    if kind == "card":
        return n.between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return n.between(9, 15)
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def _located(kind: str, found: Column, gaps: Column) -> Column:
    """Spans of the matches in ``found``, placed by the lengths of the texts between them."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["match"].alias("value"), F.right(x["gap"], F.lit(BEFORE)).alias("before"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(x["match"].isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(span))).alias("out"))

    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("match"))
    spans = F.aggregate(pairs, none, add, lambda done: done["out"])
    return F.filter(F.coalesce(spans, F.array().cast(f"array<{_SPAN}>")), lambda s: _valid(kind, s["value"]))


def propose(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``proposed``: every span that a pattern finds, by kind and place. Spans of
    added kinds that touch a base span are left out."""
    names = [c for c in docs.columns if c != "proposed"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = BASE | ADDED
    found = docs.select(*names, *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_found_{k}") for k, p in patterns.items()])
    # Texts without a match are not split; a step of its own keeps each pattern from running twice.
    gaps = [F.when(F.size(f"_found_{k}") > 0, F.split(text, p, -1)).alias(f"_gaps_{k}") for k, p in patterns.items()]
    spans = found.select("*", *gaps).select(*names, *[_located(k, F.col(f"_found_{k}"), F.col(f"_gaps_{k}")).alias(f"_{k}") for k in patterns])
    spans = spans.select(*names, F.concat(*[f"_{k}" for k in BASE]).alias("_base"), F.concat(*[f"_{k}" for k in ADDED]).alias("_added"))
    apart = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return spans.select(*names, F.concat("_base", F.filter("_added", apart)).alias("proposed"))


def _by_kind(kind: Column, patterns: Mapping[str, str], value: Column) -> Column:
    out = F.lit(False)
    for k, p in patterns.items():
        out = F.when(kind == k, value.rlike(p)).otherwise(out)
    return out


def _votes(span: Column) -> list[Column]:
    """Whether each labeler takes the span for personal data."""
    repeated = span["value"].rlike(r"(.)\1{5}")
    return [~repeated, _by_kind(span["kind"], GAZETTEER, span["value"]), _by_kind(span["kind"], CONTEXT, span["before"])]


def _features(span: Column) -> list[Column]:
    """Bucket numbers of what the classifier sees: kind with length, kind with the word before,
    and kind with the outline of the value."""
    word = F.lower(F.regexp_extract(span["before"], r"(\p{L}+)\P{L}*$", 1))
    outline = F.regexp_replace(F.regexp_replace(F.left(span["value"], F.lit(12)), r"\p{L}+", "a"), "[0-9]+", "9")
    return [F.pmod(F.xxhash64(F.lit(i), span["kind"], x), F.lit(BUCKETS)).cast("int") for i, x in enumerate((F.length(span["value"]), word, outline))]


def estimate(counts: Mapping[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """The probability that a span is personal data, for each ``(kind, votes...)`` in ``counts``.

    Expectation-maximisation for two classes: each labeler has one rate of yes votes for
    true spans and one for others, shared by all kinds; each kind has its own share of true spans.
    The start takes labelers for better than chance, which tells the classes apart.
    """
    kinds = {key[0] for key in counts}
    prior = dict.fromkeys(kinds, 0.5)
    rates = [[0.7] * len(LABELERS), [0.3] * len(LABELERS)]
    sure: dict[tuple, float] = {}
    for _ in range(rounds):
        for key in counts:
            odds = [math.prod(r if vote else 1 - r for r, vote in zip(side, key[1:])) for side in rates]
            yes = prior[key[0]] * odds[0]
            sure[key] = yes / (yes + (1 - prior[key[0]]) * odds[1])
        for kind in kinds:
            own = {k: n for k, n in counts.items() if k[0] == kind}
            prior[kind] = (sum(n * sure[k] for k, n in own.items()) + 1) / (sum(own.values()) + 2)
        for side, weight in zip(rates, (lambda k: sure[k], lambda k: 1 - sure[k])):
            total = sum(n * weight(k) for k, n in counts.items())
            side[:] = [(sum(n * weight(k) for k, n in counts.items() if k[i + 1]) + 1) / (total + 2) for i in range(len(side))]
    return sure


class Classifier(NamedTuple):
    """Log odds in general and for each bucket of each feature."""

    bias: float
    weights: list[list[float]]

    def accepts(self, span: Column) -> Column:
        odds = [F.get(F.array(*map(F.lit, w)), f) for w, f in zip(self.weights, _features(span))]
        return span["kind"].isin(*BASE) | (sum(odds, F.lit(self.bias)) > 0)


def train(proposed: DataFrame) -> Classifier:
    """A naive Bayes classifier of the spans in ``proposed``, taught by the labelers' votes on
    all of them. Without spans it accepts none but base ones."""
    spans = proposed.select(F.explode("proposed").alias("span"))
    votes = spans.select(F.col("span.kind").alias("kind"), *[v.alias(n) for n, v in zip(LABELERS, _votes(F.col("span")))], F.array(*_features(F.col("span"))).alias("features"))
    keys = ["kind", *LABELERS]
    # At most kinds * 2 ** labelers * features * buckets rows.
    seen = votes.select(*keys, F.posexplode("features").alias("feature", "bucket")).groupBy(*keys, "feature", "bucket").count().collect()
    counts: dict[tuple, int] = {}
    for r in seen:
        if r["feature"] == 0:
            key = tuple(r[k] for k in keys)
            counts[key] = counts.get(key, 0) + r["count"]
    sure = estimate(counts)
    yes = sum(n * sure[k] for k, n in counts.items()) + 1
    no = sum(n * (1 - sure[k]) for k, n in counts.items()) + 1
    sums = [[[1.0, 1.0] for _ in range(BUCKETS)] for _ in range(3)]
    for r in seen:
        p = sure[tuple(r[k] for k in keys)]
        sums[r["feature"]][r["bucket"]][0] += r["count"] * p
        sums[r["feature"]][r["bucket"]][1] += r["count"] * (1 - p)
    weights = [[math.log(a / yes) - math.log(b / no) for a, b in feature] for feature in sums]
    return Classifier(math.log(yes / no) if counts else -math.inf, weights)


def accept(proposed: DataFrame) -> DataFrame:
    """The result of ``propose`` with ``spans``, those that a classifier trained on all of them
    accepts, in place of ``proposed``.

    Training and the result both read the proposals, so they are saved in the shared work
    folder; otherwise every pattern would search all texts several times.
    """
    spark, folder = proposed.sparkSession, run_folder(proposed.sparkSession, "personal_data")
    proposed.write.parquet(folder)
    saved = spark.read.schema(proposed.schema).parquet(folder)
    return saved.withColumn("spans", F.filter("proposed", train(saved).accepts)).drop("proposed")


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: personal data in ``text_col`` as an array of ``kind, start, end,
    value, before``, by kind, then place. Places are characters from 0, ends exclusive.

    A null or empty text has no spans. A column ``spans`` in ``docs`` is replaced.
    """
    return accept(propose(docs.drop("spans"), text_col))


def mask(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The result of ``find`` with each span in the text replaced by its kind in brackets, as
    ``[EMAIL]``; spans that overlap become one. Drops ``spans``."""
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        out = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], between, F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    placed = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    masked = F.aggregate(placed, start, replace, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size("spans") > 0, masked).otherwise(text)).drop("spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many spans of each base kind it has, their digest, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = accept(propose(docs).drop("text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    number = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *number, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
