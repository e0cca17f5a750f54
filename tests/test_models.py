"""Model jobs: quality floors and output shapes."""
from tidepool.plans import visits as V


def test_train_purchase_model_quality(spark, sf, duck):
    scored = V.train_purchase_model(spark, sf).cache()
    n = duck.execute("SELECT count(*) FROM web_sessions WHERE date BETWEEN '20240501' AND '20240630'").fetchall()[0][0]
    assert scored.count() == n
    assert scored.filter("purchase_probability < 0 OR purchase_probability > 1").count() == 0
    assert scored.filter("(predicted_label = 1) <> (purchase_probability > 0.5)").count() == 0
    from tidepool.operators.ml import binary_metrics
    m = binary_metrics(scored).first()
    assert m.roc_auc >= 0.75
    base = duck.execute("SELECT avg(CASE WHEN totals.transactions IS NOT NULL THEN 1.0 ELSE 0 END) FROM web_sessions WHERE date BETWEEN '20240101' AND '20240430'").fetchall()[0][0]
    import math
    rows = scored.select("label").collect()
    base_loss = -sum(math.log(base) if r.label == 1 else math.log(1 - base) for r in rows) / len(rows)
    assert m.log_loss < base_loss


def test_binary_metrics_against_pairs(spark):
    from tidepool.operators.ml import binary_metrics
    data = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.2), (0, 0.7), (1, 0.4), (0, 0.1)]
    df = spark.createDataFrame([(y, 1 if p > 0.5 else 0, p) for y, p in data], "label int, predicted_label int, purchase_probability double")
    m = binary_metrics(df).first()
    pos = [p for y, p in data if y == 1]
    neg = [p for y, p in data if y == 0]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(m.roc_auc - auc) < 1e-12
    assert m.n_rows == 7 and abs(m.accuracy - 4 / 7) < 1e-12


def test_evaluate_and_top_countries(spark, sf):
    ev = V.evaluate_purchase_model(spark, sf).first()
    assert ev.roc_auc >= 0.75 and ev.grade in ("good", "fair")
    top = V.top_predicted_countries(spark, sf).collect()
    assert len(top) <= 10 and all(r.predicted_purchases <= r.visits for r in top)


def test_select_purchase_model(spark, sf):
    rows = V.select_purchase_model(spark, sf).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: r.val_auc)
    assert [r.family for r in rows if r.chosen] == [best.family] and best.val_auc >= 0.75


def test_training_history(spark, sf):
    rows = V.training_history(spark, sf).collect()
    train = [r.loss for r in rows if r.kind == "train"]
    assert len(train) >= 2 and train[-1] <= train[0]
    assert sum(1 for r in rows if r.kind == "holdout") == 1
