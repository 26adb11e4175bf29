"""Language identification in two steps: the family first, then the language within it.

Texts are described by the shares of their letter trigrams. Linear support
vector machines tell the language families apart, each against the rest; within
a family one machine for each pair of languages votes, so closely related
languages are separated by what differs between the two alone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm.common import table

UNDETERMINED = "und"
# Hashed trigrams.
BUCKETS = 1 << 12
# Labelled texts to learn each language from, about.
TEXTS_PER_LANGUAGE = 1000
SLICE_BYTES = 1 << 20
# Brings shares, mostly below a hundredth, to the size of the intercept's input.
SCALE = 20.0

# ISO 639-1 codes of closely related languages. Any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nb nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
}

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def family(lang: str) -> str:
    return next((f for f, codes in FAMILIES.items() if lang in codes.split()), lang)


def trigrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashed trigrams of lower-cased words, and where each text starts and ends among them.

    Digits and punctuation separate words. The texts come in slices of about
    :data:`SLICE_BYTES`.
    """
    some, size = [], 0
    for i, t in enumerate(texts, 1):
        words = (t or "").lower().encode().translate(_LETTERS).split()
        some.append(b" %b  " % b" ".join(words))
        size += len(some[-1])
        if size >= SLICE_BYTES or i == len(texts):
            b = np.frombuffer(b"".join(some), np.uint8).astype(np.uint32)
            h = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F)
            ends = np.cumsum([len(x) for x in some])
            starts = ends - [len(x) for x in some]
            yield h >> np.uint32(32 - BUCKETS.bit_length() + 1), np.stack([starts, ends - 2], axis=1)
            some, size = [], 0


def shares(texts: pd.Series) -> pd.DataFrame:
    """The trigrams of each text and their shares, for learning."""
    rows = []
    for t in texts:
        found, n = np.unique(next(trigrams([t]))[0], return_counts=True)
        rows.append((found.astype(np.int32), (n / n.sum()).astype(np.float32)))
    return pd.DataFrame(rows, columns=["found", "share"])


def support_vector_machine(rows: pd.DataFrame, passes: int = 20, cost: float = 1.0) -> np.ndarray:
    """The weights of a linear support vector machine and, last, its intercept.

    ``rows`` have ``found`` and ``share``, and ``sign`` 1 or -1. Dual coordinate
    descent takes one text after the other and moves the weights until it is on
    its side of the margin, or has had the most influence that ``cost`` allows.
    """
    rows = rows.sort_values("order")
    places = [np.append(f, BUCKETS) for f in rows["found"]]
    values = [np.append(s * SCALE, 1.0) for s in rows["share"]]
    signs, size = rows["sign"].to_numpy(), [float(v @ v) for v in values]
    weights, influence = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    rng = np.random.default_rng(1)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            short = 1 - signs[i] * (weights[places[i]] @ values[i])
            now = min(max(influence[i] + short / size[i], 0.0), cost)
            weights[places[i]] += (now - influence[i]) * signs[i] * values[i]
            influence[i] = now
    weights[:-1] *= SCALE
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Linear machines over trigram shares: ``weights`` has a column for each.

    The first ones tell each of ``families`` from the rest (none if there is one
    family), the others tell the languages of each of ``pairs`` apart.
    """

    families: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    languages: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language, and how sure the least sure decision on the way to it was."""
        margins = []
        for hashes, spans in trigrams(texts):
            # The weights of each text's trigrams, summed between its start and end.
            sums = np.add.reduceat(self.weights[np.append(hashes, [0, 0])], spans.ravel())[::2]
            margins.append(sums / (spans[:, 1] - spans[:, 0])[:, None] + self.intercepts)
        margin = np.concatenate(margins) if margins else np.zeros((0, len(self.intercepts)))
        n = len(self.families) if len(self.families) > 1 else 0
        chosen = margin[:, :n].argmax(axis=1) if n else np.zeros(len(margin), int)
        sure = margin[:, :n].max(axis=1) if n else np.full(len(margin), np.inf)
        langs = np.empty(len(margin), object)
        for f, name in enumerate(self.families):
            rows = np.flatnonzero(chosen == f)
            members = [x for x in self.languages if family(x) == name]
            votes, least = np.zeros((len(rows), len(members))), np.full((len(rows), len(members)), np.inf)
            for k, (a, b) in enumerate(self.pairs, n):
                if a in members:
                    m = margin[rows, k]
                    for x, won in ((members.index(a), m), (members.index(b), -m)):
                        votes[:, x] += won > 0
                        least[:, x] = np.minimum(least[:, x], won)
            # Of equally many votes, the one whose closest decision was clearest wins.
            best = (votes + 0.5 * np.tanh(np.minimum(least, 9))).argmax(axis=1)
            langs[rows] = np.array(members, object)[best]
            sure[rows] = np.minimum(sure[rows], least[np.arange(len(rows)), best])
        return langs.tolist(), 1 / (1 + np.exp(-np.clip(2 * sure, -30, 30)))


def learn(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the non-null ``lang`` of ``labelled`` rows with letters in their ``text``.

    Each language is learnt from about ``per_language`` of its distinct texts (all if it
    has no more), chosen by a hash; copies of a text count once. Returns ``None`` if no row
    has a language.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & has_letters(F.col("text")))
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    sizes = {r["lang"]: max(r["n"], 1) for r in texts.collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    found = F.pandas_udf(shares, "struct<found:array<int>,share:array<float>>")("text")
    sample = labelled.filter(chosen).groupBy("lang", F.xxhash64("text").alias("order")).agg(F.min("text").alias("text"))
    sample = sample.select("lang", "order", found.alias("x"))
    languages = sorted(sizes)
    families = sorted({family(x) for x in languages})
    pairs = [p for p in itertools.combinations(languages, 2) if family(p[0]) == family(p[1])]
    # For each machine, the languages on either side.
    sides = [([x for x in languages if family(x) == f], languages) for f in families if len(families) > 1]
    sides += [([a], [a, b]) for a, b in pairs]
    if not sides:
        return LanguageModel(tuple(families), (), tuple(languages), np.zeros((BUCKETS, 0)), np.zeros(0))

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ours = set(sides[key[0]][0])
        rows["sign"] = [1.0 if x in ours else -1.0 for x in rows["lang"]]
        return pd.DataFrame({"machine": [key[0]], "weights": [support_vector_machine(rows)]})

    taking_part = F.create_map(
        *[F.lit(y) for x in languages for y in (x, ",".join(str(i) for i, s in enumerate(sides) if x in s[1]))]
    )
    machines = F.explode(F.split(taking_part[F.col("lang")], ",").cast("array<int>"))
    sample = sample.select("lang", "order", "x.found", "x.share", machines.alias("machine"))
    weights = np.zeros((len(sides), BUCKETS + 1))
    for r in sample.groupBy("machine").applyInPandas(fit, "machine int, weights array<double>").collect():
        weights[r["machine"]] = r["weights"]
    kept = np.ascontiguousarray(weights[:, :-1].T, np.float32)
    return LanguageModel(tuple(families), tuple(pairs), tuple(languages), kept, weights[:, -1])


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` (0 to 1) from the whole ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no model. Existing columns of those names are replaced.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    docs = docs.drop("lang_pred", "score")
    found = none
    if model is not None:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @F.pandas_udf("struct<lang:string,score:double>")
        def predict(texts: pd.Series) -> pd.DataFrame:
            langs, scores = shared.value.predict(texts.tolist())
            return pd.DataFrame({"lang": langs, "score": scores})

        found = F.when(has_letters(F.col("text")), predict("text")).otherwise(none)
    docs = docs.withColumn("_found", found)
    return docs.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def held_out() -> Column:
    """A quarter of all documents, chosen by their id, that languages are not learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of those not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    model = learn(docs.filter(~F.col("held_out")))
    return identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")
