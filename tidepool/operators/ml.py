"""Model training and scoring on ``pyspark.ml``; every fitted model carries its preprocessing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.operators.ordering import global_running_sum


def fit_linear(df: DataFrame, label: str, features: Sequence[str], path: str) -> DataFrame:
    """Least squares (no regularization) of ``label`` on ``features``; saves the model
    and returns one row of n, slope, intercept and r2 (first feature's slope)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False)
    model = Pipeline(stages=[assembler, lr]).fit(df)
    model.write().save(path)
    lrm = model.stages[-1]
    s = lrm.summary
    spark = df.sparkSession
    return spark.createDataFrame([(int(s.numInstances), float(lrm.coefficients[0]), float(lrm.intercept), float(s.r2))],
                                 "n bigint, slope double, intercept double, r2 double")


def categorical_pipeline(cat_cols: Sequence[str], num_cols: Sequence[str], bool_cols: Sequence[str] = ()) -> list:
    """Index and one-hot the text columns (unseen values kept in an extra slot), then
    assemble them with numeric and boolean columns."""
    stages = []
    encoded = []
    for c in cat_cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    if cat_cols:
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in cat_cols], outputCols=encoded,
                                    handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=encoded + list(num_cols) + list(bool_cols), outputCol="features",
                                  handleInvalid="keep"))
    return stages


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def binary_metrics(scored: DataFrame, label: str = "label", predicted: str = "predicted_label",
                   prob: str = "purchase_probability") -> DataFrame:
    """Precision, recall, accuracy, F1, clipped log loss and ROC AUC (ties count half).

    AUC comes from the rank-sum formula over score groups: one aggregate per
    distinct score, then a running count, so no pairs are formed.
    """
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    base = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when((F.col(predicted) == 1) & (y == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col(predicted) == 1) & (y == 0), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col(predicted) == 0) & (y == 1), 1).otherwise(0)).alias("fn"),
        F.sum(F.when((F.col(predicted) == 0) & (y == 0), 1).otherwise(0)).alias("tn"),
        F.avg(-(y * F.ln(p) + (1 - y) * F.ln(1 - p))).alias("log_loss"))
    by_score = scored.groupBy(F.col(prob).alias("s")).agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))
    ranked = global_running_sum(by_score, "s", ["neg"])
    pairs = F.sum("pos") * F.sum("neg")
    auc = ranked.agg(F.try_divide(F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))),
                                  F.when(pairs != 0, pairs)).alias("roc_auc"))
    out = base.withColumn("__one", F.lit(1)).join(F.broadcast(auc.withColumn("__one", F.lit(1))), "__one")
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, F.when(tp + fp != 0, tp + fp))
    recall = F.try_divide(tp, F.when(tp + fn != 0, tp + fn))
    return out.select(
        "n_rows", precision.alias("precision"), recall.alias("recall"),
        F.try_divide(tp + tn, F.when(F.col("n_rows") != 0, F.col("n_rows").cast("double"))).alias("accuracy"),
        F.try_divide(2 * precision * recall, F.when(precision + recall != 0, precision + recall)).alias("f1"),
        "log_loss", "roc_auc")


def auc_grade(auc: Column) -> Column:
    return (F.when(auc > 0.8, "good").when(auc > 0.7, "fair").when(auc > 0.5, "not great").otherwise("poor"))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def fit_text_classifier(train: DataFrame, text_col: str, label_col: str) -> PipelineModel:
    """Lower-cased letter words to hashed term counts, then multinomial naive Bayes:
    one counting pass over the corpus, and the label index travels with the model."""
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, RegexTokenizer
    stages = [
        StringIndexer(inputCol=label_col, outputCol="__label", handleInvalid="keep"),
        RegexTokenizer(inputCol=text_col, outputCol="__words", pattern=r"(?U)[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="__words", outputCol="__features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="__features", labelCol="__label", modelType="multinomial", smoothing=1.0),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_top_class(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """The most probable class name and its probability for every row, plus every
    class with its probability; other columns pass through."""
    labels = model.stages[0].labels
    probs = vector_to_array(F.col("probability"))
    scored = model.transform(docs)
    best = F.array_position(probs, F.array_max(probs))
    names = F.array(*[F.lit(x) for x in labels])
    per_class = F.arrays_zip(F.slice(names, 1, len(labels)).alias("label"), F.slice(probs, 1, len(labels)).alias("prob"))
    return scored.select("*", F.element_at(names, best.cast("int")).alias("predicted"),
                        F.array_max(probs).alias("confidence"), per_class.alias("class_probabilities"))


def train_mlp(df: DataFrame, label: str, features: Sequence[str], hidden: Sequence[int] = (32, 32),
              seed: int = 42, max_iter: int = 200):
    """Softmax network ``len(features)-hidden-2`` giving the probability of class 1;
    features are scaled to unit range first. Rows with a missing or NaN feature are
    left out of training (see ``complete_rows``)."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import MinMaxScaler
    stages = [VectorAssembler(inputCols=list(features), outputCol="__raw", handleInvalid="skip"),
              MinMaxScaler(inputCol="__raw", outputCol="__features"),
              MultilayerPerceptronClassifier(featuresCol="__features", labelCol=label,
                                             layers=[len(features), *hidden, 2], seed=seed, maxIter=max_iter)]
    return Pipeline(stages=stages).fit(df)


def tune_regressor(train: DataFrame, evaluate: DataFrame, label: str, features: Sequence[str],
                   grid: Sequence[dict], parallelism: int = 2):
    """Fit one gradient-boosted regressor per setting (``parallelism`` at a time), keep
    the setting with the lowest RMSE on ``evaluate``, and refit it on both sets.

    Returns (final model, rows of (trial, setting, rmse, best)).
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.regression import GBTRegressor
    assembler = VectorAssembler(inputCols=list(features), outputCol="__features")
    ev = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")

    def fit(setting):
        est = GBTRegressor(featuresCol="__features", labelCol=label, seed=42, **setting)
        model = Pipeline(stages=[assembler, est]).fit(train)
        return ev.evaluate(model.transform(evaluate))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(fit, grid))
    best = min(range(len(grid)), key=lambda i: (scores[i], i))
    final = Pipeline(stages=[assembler, GBTRegressor(featuresCol="__features", labelCol=label, seed=42,
                                                     **grid[best])]).fit(train.unionByName(evaluate))
    trials = [(i + 1, str(sorted(g.items())), float(scores[i]), i == best) for i, g in enumerate(grid)]
    return final, trials


def complete_rows(df: DataFrame, features: Sequence[str]) -> Column:
    """True where every feature is present and a number (not NaN)."""
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return ok
