"""Suggest a PR type label from the title and description.

Features are the words of the whole title and body (lower-cased letter and
digit runs), title words again with a ``title:`` prefix, and one
``tick:<text>`` token per ticked checkbox, hashed into a fixed-size binary
vector, so no vocabulary has to be collected and long descriptions do not
outweigh short ones. A multinomial logistic regression is trained with Spark
ML (distributed gradient aggregation); the model is a small matrix of classes
by those hashed features that the examples tell apart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipnotes.config import materialize
from shipnotes.rules import Rules

NUM_FEATURES = 1 << 18
_TICKED = r"(?i)- \[ ?x ?\] ([\p{L} ]+)"


def tokens(title: Column | str = "title", body: Column | str = "body") -> Column:
    """Word tokens of title and body, plus a token per ticked checkbox text."""
    t = F.col(title) if isinstance(title, str) else title
    b = F.col(body) if isinstance(body, str) else body
    text = F.lower(F.concat_ws(" ", t, F.coalesce(b, F.lit(""))))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    title_words = F.transform(
        F.filter(F.split(F.lower(t), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0),
        lambda w: F.concat(F.lit("title:"), w),
    )
    ticks = F.transform(
        F.regexp_extract_all(F.coalesce(b, F.lit("")), F.lit(_TICKED), 1),
        lambda s: F.concat(F.lit("tick:"), F.lower(F.trim(s))),
    )
    return F.concat(words, title_words, ticks)


def featurize(df: DataFrame) -> DataFrame:
    with_tokens = df.withColumn("_tokens", tokens())
    return HashingTF(
        inputCol="_tokens", outputCol="_features", numFeatures=NUM_FEATURES, binary=True
    ).transform(with_tokens)


def label_index(rules: Rules, label: Column | str = "true_label") -> Column:
    c = F.col(label) if isinstance(label, str) else label
    idx = F.create_map(*[x for i, r in enumerate(rules.types) for x in (F.lit(r.label), F.lit(float(i)))])
    return F.try_element_at(idx, c)


def train(examples: DataFrame, rules: Rules, reg: float = 0.05, iterations: int = 100) -> PipelineModel:
    """Fit the model on ``examples(title, body, true_label)``.

    Each step of the fit adds up one gradient, as large as the model, from every partition.
    So the examples are kept in one partition per core, however many there are, and features
    that are the same in all examples, whose weights are zero, are left out.
    """
    data = materialize(featurize(examples).select("_features", label_index(rules).alias("_label")))
    varying = VarianceThresholdSelector(featuresCol="_features", outputCol="_varying")
    lr = LogisticRegression(
        featuresCol="_varying",
        labelCol="_label",
        probabilityCol="_prob",
        predictionCol="_pred",
        rawPredictionCol="_raw",
        family="multinomial",
        regParam=reg,
        elasticNetParam=0.0,
        maxIter=iterations,
    )
    return Pipeline(stages=[varying, lr]).fit(data.coalesce(data.sparkSession.sparkContext.defaultParallelism))


def suggest(model: PipelineModel, prs: DataFrame, rules: Rules) -> DataFrame:
    """Add ``suggested_label`` and ``score`` (the model's probability of that label)."""
    labels = F.array(*[F.lit(r.label) for r in rules.types])
    probs = vector_to_array("_prob")
    return model.transform(featurize(prs)).withColumn("suggested_label", F.get(labels, F.col("_pred").cast("int"))).withColumn(
        "score", F.array_max(probs).cast("double")
    ).drop("_tokens", "_features", "_varying", "_prob", "_pred", "_raw")


def examples_from(prs: DataFrame, rules: Rules) -> DataFrame:
    """PRs carrying exactly one type-rule label, with that label as ``true_label``."""
    present = F.filter(F.array(*[F.lit(r.label) for r in rules.types]), lambda x: F.array_contains("labels", x))
    return prs.withColumn("_types", present).filter(F.size("_types") == 1).withColumn(
        "true_label", F.get("_types", 0)
    ).drop("_types")


def accuracy(rows: DataFrame) -> float | None:
    """Share of holdout rows whose suggestion equals the true label."""
    r = rows.filter("holdout").agg(F.avg((F.col("suggested_label") == F.col("true_label")).cast("double"))).first()
    return None if r is None else r[0]
