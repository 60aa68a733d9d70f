"""Tests for the prediction models, which are evaluated on held-out rows."""

import pytest

from tests.compare import run_duckdb_query, rows
from tests.samples import at, make_candidate, make_df, place, response, table
from waypost.functions.times import parse_utc
from waypost.jobs import predictions as jobs
from waypost.operators.text_classifier import classify, fit_classifier
from waypost.plans import predictions
from waypost.sources.editions import read_published
from waypost.sources.tables import read_table


@pytest.mark.parametrize(("scale", "floor"), [("sf0.01", 0.55), ("sf0.1", 0.65)])
def test_predicts_categories_for_held_out_places(
    spark, data_root, out_dir, scale, floor
):
    data_dir = f"{data_root}/{scale}"
    predictions_pdf = jobs.predict_place_category(spark, data_dir, out_dir).toPandas()
    held_out = run_duckdb_query(
        data_dir,
        f"""SELECT place_id FROM catalog_places WHERE trim(name, ' ') <> ''
        AND NOT (coalesce(types[1], '') IN {predictions.CATEGORIES}
            AND published_at < TIMESTAMPTZ '2024-11-01 00:00:00+00')""",
    )
    assert sorted(predictions_pdf.place_id) == sorted(held_out["place_id"].to_pylist())
    assert predictions_pdf.predicted.isin(predictions.CATEGORIES).all()
    assert predictions_pdf.confidence.between(0, 1).all()
    labeled_pdf = predictions_pdf.dropna(subset="label")
    accuracy = (labeled_pdf.label == labeled_pdf.predicted).mean()
    assert accuracy >= floor
    metrics = rows(read_published(spark, out_dir, "category_model", "evaluation"))
    assert metrics == [("accuracy", pytest.approx(accuracy), len(labeled_pdf))]

    model = jobs.load_model(spark, out_dir, "category_model")
    new_names_df = make_df(spark, "name string", [("<em>Brand-New Thing Museum</em>",)])
    assert rows(predictions.predict_categories(new_names_df, model), "predicted") == [
        ("museum",)
    ]


def test_partitioning_does_not_change_predictions(spark, data_root):
    catalog_df = read_table(spark, f"{data_root}/sf0.01", "catalog_places")
    first, second = (
        predictions.train_category_model(
            catalog_df.repartition(num_partitions), parse_utc("2024-11-01")
        )
        for num_partitions in (1, 7)
    )
    assert rows(first.predictions) == rows(second.predictions)


def test_category_model_handles_one_or_no_training_examples(spark):
    held_out_rows = [
        place(2, name="🦖", types=None),
        place(3, name="  "),
        place(4, name=None, types=[]),
    ]
    for training_rows, expected in [
        ([place(1, types=["store"])], ("store", 1.0)),
        ([], (None, None)),
    ]:
        catalog_df = table(spark, "catalog_places", training_rows + held_out_rows)
        result = predictions.train_category_model(catalog_df, at(1))
        assert rows(result.predictions) == [(2, None, *expected)]


@pytest.mark.parametrize(("scale", "floor"), [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_predicts_geocode_miss_risk_for_held_out_addresses(
    spark, data_root, out_dir, scale, floor
):
    risks_pdf = jobs.predict_geocode_misses(
        spark, f"{data_root}/{scale}", out_dir
    ).toPandas()
    assert risks_pdf.address.is_unique
    assert risks_pdf.risk.between(0, 1).all()
    labeled_pdf = risks_pdf.dropna(subset="missed")
    positive_ranks = labeled_pdf.risk.rank()[labeled_pdf.missed.astype(bool)]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labeled_pdf) - len(positive_ranks)
    )
    assert auc >= floor
    metrics = rows(read_published(spark, out_dir, "miss_model", "evaluation"))
    assert metrics == [
        ("area_under_roc", pytest.approx(auc, abs=0.002), len(labeled_pdf))
    ]


def test_only_addresses_outside_training_set_are_scored(spark):
    lookup_rows = [
        (1, "learned", at(1), response(make_candidate())),
        (2, "outage", at(1), "<html>"),
        (3, "asked again", at(1), response(make_candidate())),
        (4, "asked again", at(9), "[]"),
        (5, "", at(9), "[]"),
    ]
    record_rows = [
        (1, "AL", n, "u", "n", a, at())
        for n, a in enumerate([" ", " ", None, "learned"])
    ]
    result = predictions.train_geocode_miss_model(
        table(spark, "detail_records", record_rows),
        table(spark, "geocode_responses", lookup_rows),
        at(5),
    )
    expected = [(" ", None, 0.0), ("asked again", True, 0.0), ("outage", None, 0.0)]
    assert rows(result.predictions) == expected


def test_classifier_keeps_rare_tokens_in_large_vocabulary(spark):
    common_df = spark.range(280_000).selectExpr(
        "string(id div 4) AS text", "string(id % 2) AS label"
    )
    rare_df = make_df(spark, "text string, label string", [("yak", "0"), ("zebu", "1")])
    model = fit_classifier(common_df.union(rare_df), "array(text)")
    assert model.weights.count() == 70_002
    assert rows(classify(rare_df, model), "text", "predicted") == [
        ("yak", "0"),
        ("zebu", "1"),
    ]
