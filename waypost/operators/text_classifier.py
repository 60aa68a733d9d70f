"""A naive Bayes classifier for short texts.

Training only aggregates counts, so it is deterministic and takes a fixed number of passes. The
model has one row per token and is joined rather than collected, so the vocabulary needs no cap.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.operators.keyed import lookup
from waypost.workspace import materialize

MAX_CLASSES = 100
# Weights are summed as fixed-point multiples of this unit, so task order cannot affect the sum.
_WEIGHT_UNIT = 2.0**-30


@dataclass(frozen=True)
class Classifier:
    """A fitted naive Bayes model.

    ``classes`` has one row per ``label``, with its example count (``texts``) and the tokenizer
    expression (``tokens_sql``). ``weights`` has one row per ``token``, with its log-likelihoods
    (``chances``) in sorted label order.
    """

    classes: DataFrame
    weights: DataFrame

    def save(self, path: str) -> None:
        self.classes.write.parquet(f"{path}/classes")
        self.weights.write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        return cls(
            spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/weights")
        )


def fit_classifier(examples: DataFrame, tokens_sql: str) -> Classifier | None:
    """Train a model to predict the string ``label`` from ``text``; return None without examples.

    ``tokens_sql`` is the SQL expression that turns ``text`` into an array of tokens. Additive
    smoothing gives each token one pseudo-count per label, distributed in proportion to the labels'
    token counts, so that smoothing alone does not bias rare tokens towards rare labels.
    """
    tokens = F.expr(tokens_sql)
    classes = materialize(
        examples.groupBy("label")
        .agg(F.count("*").alias("texts"), (F.sum(F.size(tokens)) + 1).alias("size"))
        .withColumn("tokens_sql", F.lit(tokens_sql))
    )
    class_sizes = sorted(classes.select("label", "size").take(MAX_CLASSES + 1))
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"at most {MAX_CLASSES} labels are supported")
    if not class_sizes:
        return None
    smoothing = len(class_sizes) / sum(size for _, size in class_sizes)
    log_probs = (
        F.log(F.count_if(F.col("label") == label) / size + smoothing)
        for label, size in class_sizes
    )
    token_groups = examples.select("label", F.explode(tokens).alias("token")).groupBy(
        "token"
    )
    return Classifier(
        classes, materialize(token_groups.agg(F.array(*log_probs).alias("chances")))
    )


def classify(texts: DataFrame, model: Classifier | None) -> DataFrame:
    """Add the ``predicted`` label and ``chances``, a map from label to probability.

    Both columns are null if ``model`` is None.
    """
    if model is None:
        null = F.lit(None)
        return texts.withColumns(
            {
                "predicted": null.cast("string"),
                "chances": null.cast("map<string, double>"),
            }
        )
    classes = sorted(model.classes.select("label", "texts", "tokens_sql").collect())

    def score_class(index: int) -> Column:
        fixed_point_sum = F.sum((F.col("chances")[index] / _WEIGHT_UNIT).cast("bigint"))
        return (
            F.log(F.lit(classes[index].texts))
            + F.zeroifnull(fixed_point_sum) * _WEIGHT_UNIT
        )

    token = F.explode_outer(F.expr(classes[0].tokens_sql)).alias("token")
    labels = F.lit([row.label for row in classes])
    argmax = F.array_position("odds", F.array_max("odds")).cast("int")
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    probabilities = F.transform("odds", lambda x: x / total)
    predictions = (
        lookup(
            texts.select("text").distinct().select("text", token),
            model.weights,
            ["token"],
        )
        .groupBy("text")
        .agg(F.array(*map(score_class, range(len(classes)))).alias("scores"))
        .withColumn(
            "odds",
            F.transform("scores", lambda score: F.exp(score - F.array_max("scores"))),
        )
        .select(
            "text",
            F.element_at(labels, argmax).alias("predicted"),
            F.map_from_arrays(labels, probabilities).alias("chances"),
        )
    )
    return lookup(texts, predictions, ["text"]).select(
        *texts.columns, "predicted", "chances"
    )
