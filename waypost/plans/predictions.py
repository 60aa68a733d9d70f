"""Text classifiers trained and evaluated with a time-based train/test split."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.text import is_blank, is_non_empty
from waypost.operators.text_classifier import Classifier, classify, fit_classifier
from waypost.plans.answers import build_answer_table
from waypost.workspace import materialize

# Place types that describe the attraction itself rather than its kind of address.
CATEGORIES = (
    "museum",
    "park",
    "restaurant",
    "store",
    "church",
    "cemetery",
    "lodging",
    "amusement_park",
)

# Tokenize a name after stripping HTML tags and entities. The last word and any word before "of"
# tend to indicate the category ("Teapot Museum", "Tomb of the Yak"), so they are counted twice.
_NORMALIZED_NAME_SQL = r"lower(regexp_replace(text, r'<[^<>]*>|&#?\w+;', ' '))"
_NAME_TOKENS_SQL = rf"""concat(
    regexp_extract_all({_NORMALIZED_NAME_SQL}, r'\p{{L}}+', 0),
    regexp_extract_all({_NORMALIZED_NAME_SQL}, r'(?<!\p{{L}})\p{{L}}++(?= of |\P{{L}}*+$)', 0))"""

# The distinct tokens of an address. A leading number maps to "^" and all other numbers to "#".
_ADDRESS_TOKENS_SQL = r"""array_distinct(regexp_extract_all(
    regexp_replace(regexp_replace(lower(text), '^ *[0-9]+', '^'), '[0-9]+', '#'),
    r'\p{L}+|[#&^]', 0))"""


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its predictions on held-out rows and its score on the labelled ones."""

    model: Classifier | None
    predictions: DataFrame
    metric: str
    score: float | None
    judged_rows: int


def predict_categories(places: DataFrame, model: Classifier | None) -> DataFrame:
    """Add the ``predicted`` category of each non-null ``name`` and the model's ``confidence``."""
    scored = classify(places.withColumn("text", F.col("name")), model)
    confidence = F.array_max(F.map_values("chances")).alias("confidence")
    return scored.select(*places.columns, "predicted", confidence)


def train_category_model(catalog: DataFrame, train_cutoff: datetime) -> TrainingResult:
    """Train a category classifier on the names of places published before ``train_cutoff``.

    Examples are deduplicated by name and label so that a heavily duplicated place cannot dominate.
    """
    first_type = F.get("types", 0)
    named_places = catalog.filter(~is_blank("name")).withColumn(
        "label", F.when(first_type.isin(*CATEGORIES), first_type)
    )
    is_train = F.col("label").isNotNull() & (F.col("published_at") < train_cutoff)
    train_df = named_places.filter(is_train).select(
        F.col("name").alias("text"), "label"
    )
    model = fit_classifier(materialize(train_df.distinct()), _NAME_TOKENS_SQL)
    holdout_df = named_places.filter(~is_train).select("place_id", "label", "name")
    predictions = materialize(predict_categories(holdout_df, model).drop("name"))
    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    accuracy, eval_count = predictions.agg(F.avg(is_correct), F.count("label")).first()
    return TrainingResult(model, predictions, "accuracy", accuracy, eval_count)


def predict_miss_risk(addresses: DataFrame, model: Classifier | None) -> DataFrame:
    """Add ``risk``, the probability that the geocoder returns no result for each ``address``.

    The risk is 0 if the training data contained no misses.
    """
    scored = classify(addresses.withColumn("text", F.col("address")), model)
    risk = F.coalesce(F.try_element_at("chances", F.lit("true")), F.lit(0.0))
    return scored.select(*addresses.columns, risk.alias("risk"))


def train_geocode_miss_model(
    records: DataFrame, lookups: DataFrame, train_cutoff: datetime
) -> TrainingResult:
    """Train a classifier to predict empty geocoder answers from lookups before ``train_cutoff``."""
    status = F.col("status")
    is_miss = F.when(status.isin("empty", "resolved", "incomplete"), status == "empty")
    is_train = is_miss.isNotNull() & (F.col("requested_at") < train_cutoff)
    queried_addresses = materialize(
        build_answer_table(lookups).select(
            "address", is_miss.alias("missed"), is_train.alias("learned")
        )
    )
    train_df = queried_addresses.filter("learned").select(
        "address", F.col("missed").cast("string")
    )
    model = fit_classifier(train_df.toDF("text", "label"), _ADDRESS_TOKENS_SQL)

    record_addresses = records.select("address").distinct()
    all_addresses = queried_addresses.join(record_addresses, "address", "full").fillna(
        {"learned": False}
    )
    holdout_df = all_addresses.filter(is_non_empty("address") & ~F.col("learned")).drop(
        "learned"
    )
    predictions = materialize(predict_miss_risk(holdout_df, model))
    eval_df = predictions.select(
        F.col("missed").cast("double").alias("label"), "risk"
    ).dropna()
    eval_count, class_count = eval_df.agg(
        F.count("*"), F.count_distinct("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(eval_df) if class_count == 2 else None
    return TrainingResult(model, predictions, "area_under_roc", auc, eval_count)
