"""The quality report of the day classifier."""

from daywatch.plans import classifier


def test_folds_with_one_verdict_are_reported(spark):
    """Made-up days: fold 0 has both verdicts, fold 1 has one, fold 2 both again, and others no days."""
    rows = [(fold, float(label), *[float(label + k % 3)] * len(classifier.FEATURES)) for fold, labels in ((0, (0, 1)), (1, (0,)), (2, (0, 1))) for label in labels for k in range(6)]
    train = spark.createDataFrame(rows, ["fold", "label", *classifier.FEATURES])
    report = classifier.cross_validated_auc(train)
    assert set(report["fold_auc"]) == set(range(classifier.FOLDS))
    assert report["fold_auc"][0] > 0.5 and report["fold_auc"][1] is None
    assert report["labelled_days"] == len(rows) and report["pooled_auc"] > 0.5
