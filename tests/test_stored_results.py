"""Tests for the results that built-in jobs persist to the target catalog."""

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from twinsift.jobs import gold, learned


def test_classifier_is_saved_with_held_out_error(spark, house, sample_dir):
    predictions_df = learned.learned_pair_classifier(
        spark, str(sample_dir), house.catalog
    )
    held_out_rows = predictions_df.filter("held_out_label IS NOT NULL").collect()
    squared_errors = [
        (row.match_probability - row.held_out_label) ** 2 for row in held_out_rows
    ]
    report = house.analysis("pair_classifier_quality").read().first()
    assert report.model_error == pytest.approx(
        sum(squared_errors) / len(squared_errors)
    )
    assert LogisticRegressionModel.load(report.model_path).numFeatures > 0
