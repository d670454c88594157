"""Arrival-delay risk: the probability that a leg arrives more than 15 minutes
late, learned from schedule information only.

Categorical schedule attributes (airline, airports, route, hour, weekday,
month, line and authorisation type, the airline-by-hour cross and bucketed
scheduled block time) are target-encoded as smoothed late rates, out of fold
on the training legs, and a Spark ML logistic regression weighs them. It is
fitted on legs before a cut-off date and applied to the legs from it on. No
actual time, delay or status enters the features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import LEG_KEY

MISSING = "(missing)"
EMPTY = "(empty)"


def _category(expr):
    """Category text; NULL and the empty string get tokens of their own (ML
    attribute names cannot be empty)."""
    return F.when(expr.isNull(), F.lit(MISSING)).when(expr == "", F.lit(EMPTY)).otherwise(expr)


def schedule_features(wide: DataFrame) -> DataFrame:
    """Legs with a known arrival outcome, their label (late = 1.0) and the
    categorical schedule features as text (NULL becomes its own category)."""
    block = F.timestamp_diff("MINUTE", F.col("sched_dep"), F.col("sched_arr"))
    cats = {
        "airline": F.col("airline"),
        "origin": F.col("origin"),
        "dest": F.col("dest"),
        "line_type": F.col("line_type"),
        "auth_code": F.col("auth_code"),
        "sched_hour": F.col("sched_hour").cast("string"),
        "weekday": F.col("weekday"),
        "month_of_year": F.month("month_ref").cast("string"),
        "airline_hour": F.concat_ws("|", F.col("airline"), F.col("sched_hour").cast("string")),
        "route": F.concat_ws("|", F.col("origin"), F.col("dest")),
        "block_bucket": F.least(F.greatest(F.floor(block / 20), F.lit(-1)), F.lit(40)).cast("string"),
    }
    return wide.where(F.col("arr_on_time").isNotNull()).select(
        *LEG_KEY,
        (~F.col("arr_on_time")).cast("double").alias("label"),
        *[_category(expr).alias(f"f_{name}") for name, expr in cats.items()],
    )


ENCODED_FEATURES = (
    "airline_hour",
    "airline",
    "origin",
    "dest",
    "route",
    "sched_hour",
    "weekday",
    "month_of_year",
    "line_type",
    "auth_code",
    "block_bucket",
)

FOLDS = 5
SMOOTHING = 20.0


class TargetEncoding:
    """Smoothed late rates per category value of each feature, learned from the
    training legs. Training legs get out-of-fold rates (their own fold left
    out, so no leg sees its own label); other legs get the full-training rate.

    All features are counted in one aggregation over a melted view of the
    training legs; the resulting table is bounded by the number of category
    values (times the folds), is checkpointed once and its row count proves
    the broadcast bound for the per-feature joins."""

    def __init__(self, train: DataFrame, features=ENCODED_FEATURES, folds: int = FOLDS, smoothing: float = SMOOTHING):
        from skyledger.operators.joins import MAX_BROADCAST_ROWS
        from skyledger.session import checkpoint_root

        self.features = features
        self.folds = folds
        self.smoothing = smoothing
        self.prior = train.agg(F.avg("label")).first()[0] or 0.0
        melted = _with_fold(train, folds).select(
            "fold",
            "label",
            F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"f_{f}").alias("value")) for f in features])).alias("m"),
        )
        counts = melted.groupBy("m.feature", "m.value", "fold").agg(
            F.count(F.lit(1)).alias("n"), F.sum("label").alias("late")
        )
        checkpoint_root(train.sparkSession)
        self.counts = counts.checkpoint(eager=True)
        self.small = self.counts.count() <= MAX_BROADCAST_ROWS
        self.totals = self.counts.groupBy("feature", "value").agg(F.sum("n").alias("n_all"), F.sum("late").alias("late_all"))

    def _rate(self, late, n):
        return (late + F.lit(self.smoothing * self.prior)) / (n + F.lit(self.smoothing))

    def _lookup(self, df: DataFrame) -> DataFrame:
        from skyledger.operators.joins import maybe_broadcast

        return maybe_broadcast(df, self.small)

    def transform(self, legs: DataFrame, out_of_fold: bool) -> DataFrame:
        """Add ``te_<feature>`` (log-odds of the smoothed late rate) per feature."""
        out = _with_fold(legs, self.folds) if out_of_fold else legs
        for f in self.features:
            totals = self._lookup(self.totals.where(F.col("feature") == f).select(
                F.col("value").alias(f"f_{f}"), F.col("n_all").alias("__n"), F.col("late_all").alias("__l")
            ))
            out = out.join(totals, f"f_{f}", "left")
            n = F.coalesce(F.col("__n"), F.lit(0))
            late = F.coalesce(F.col("__l"), F.lit(0.0))
            if out_of_fold:
                own = self._lookup(self.counts.where(F.col("feature") == f).select(
                    F.col("value").alias(f"f_{f}"), "fold", F.col("n").alias("__nf"), F.col("late").alias("__lf")
                ))
                out = out.join(own, [f"f_{f}", "fold"], "left")
                n = n - F.coalesce(F.col("__nf"), F.lit(0))
                late = late - F.coalesce(F.col("__lf"), F.lit(0.0))
            rate = self._rate(late, n)
            out = out.withColumn(f"te_{f}", F.log(rate / (1 - rate))).drop("__n", "__l", "__nf", "__lf")
        return out.drop("fold") if out_of_fold else out


def _with_fold(df: DataFrame, folds: int) -> DataFrame:
    """A deterministic fold number per leg, from a hash of its key."""
    return df.withColumn("fold", F.pmod(F.xxhash64(*LEG_KEY), F.lit(folds)).cast("int"))


def risk_pipeline(features=ENCODED_FEATURES, reg_param: float = 0.001, max_iter: int = 100) -> Pipeline:
    """Assemble the encoded features and fit a logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"te_{f}" for f in features], outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter
            ),
        ]
    )


class RiskModel:
    """Target encodings plus the fitted logistic regression."""

    def __init__(self, encoding: TargetEncoding, model: PipelineModel):
        self.encoding = encoding
        self.model = model

    def score(self, legs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """The leg key (and ``keep`` columns) with the predicted probability of
        arriving late."""
        encoded = self.encoding.transform(legs, out_of_fold=False)
        regression = self.model.stages[-1]
        # A plain expression: the plan holds numbers only, not the fitted model.
        score = F.lit(float(regression.intercept))
        for name, weight in zip(self.encoding.features, regression.coefficients.toArray()):
            score = score + F.lit(float(weight)) * F.col(f"te_{name}")
        return encoded.select(*LEG_KEY, *keep, (1 / (1 + F.exp(-score))).alias("late_probability"))


def fit_risk_model(train: DataFrame) -> RiskModel:
    encoding = TargetEncoding(train)
    encoded = encoding.transform(train, out_of_fold=True)
    return RiskModel(encoding, risk_pipeline(encoding.features).fit(encoded))


def split_by_date(features: DataFrame, cutoff: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """Training legs scheduled before ``cutoff`` and test legs from it on."""
    cut = F.lit(str(cutoff)).cast("timestamp_ntz")
    return features.where(F.col("sched_dep") < cut), features.where(F.col("sched_dep") >= cut)


def baseline_rates(train: DataFrame, test: DataFrame) -> DataFrame:
    """Reference scorer: the training late rate of each leg's (airline, hour),
    else the overall training rate."""
    overall = train.agg(F.avg("label")).first()[0]
    rates = train.groupBy("f_airline_hour").agg(F.avg("label").alias("rate"))
    return test.join(rates, "f_airline_hour", "left").select(
        "label", F.coalesce("rate", F.lit(overall)).alias("score")
    )


def auc(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> float:
    """Area under the ROC curve (ties count half), computed by Spark ML's
    distributed evaluator without down-sampling."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))))
