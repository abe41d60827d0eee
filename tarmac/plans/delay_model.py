"""A delay classifier over the feature table, trained and scored with Spark ML.

Inputs are only what is known before departure: airline, origin, destination,
calendar, route and origin weather.  ``delay_minutes`` and ``status`` reveal
the label and are never used.  Categories are indexed (unseen or NULL values
get their own slot) and one-hot encoded; numeric NULLs are imputed with the
training mean and flagged, so every row gets a probability.  The strength of
regularization is the one with the least log loss on the last month of the
training period.  The fitted pipeline, preparation included, is saved and
loaded again for scoring.

Training and evaluation are distributed: fitting is Spark ML's logistic
regression, the area under the ROC curve comes from Spark's binary evaluator
and the log loss from one aggregate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import gold
from tarmac.session import checkpointed, new_work_dir

CATEGORICAL = ["airline_code", "origin_airport", "destination_airport"]
NUMERIC = [
    "departure_hour", "departure_day_of_week", "distance_miles", "scheduled_duration_minutes",
    "temperature_f", "wind_speed_mph", "visibility_miles", "precipitation_inches", "weather_severity",
]
LABEL = "is_delayed"
VALIDATE_FROM = "2024-05-01 00:00:00"
SPLIT_AT = "2024-06-01 00:00:00"

#: Strengths of regularization to choose from, strongest first.
STRENGTHS = [0.5, 0.05, 0.005]


def _prepared(features: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in CATEGORICAL]
    nums = [F.col(c).cast("double").alias(c) for c in NUMERIC]
    flags = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC]
    return features.select(
        "event_id", "scheduled_departure_utc", F.col(LABEL).cast("double").alias("label"), F.col(LABEL),
        *cols, *nums, *flags,
    )


def pipeline(strength: float, empty: list[str]) -> Pipeline:
    """``empty`` names numeric columns without any value in the training rows; 0 stands for them."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    filled = [c for c in NUMERIC if c not in empty]
    constants = ", ".join(["*", *(f"0.0D AS {c}_imp" for c in empty)])
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=filled, outputCols=[f"{c}_imp" for c in filled], strategy="mean"),
        SQLTransformer(statement=f"SELECT {constants} FROM __THIS__"),
        VectorAssembler(inputCols=encoded + imputed + [f"{c}_missing" for c in NUMERIC], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=strength, elasticNetParam=0.0,
                           standardization=True, maxIter=100),
    ]
    return Pipeline(stages=stages)


def _probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("delay_probability", vector_to_array("probability")[1])


def log_loss() -> Column:
    """Mean negative log-likelihood of ``label`` under ``delay_probability``."""
    p = F.least(F.greatest(F.col("delay_probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))


def fit(rows: DataFrame, strength: float) -> PipelineModel:
    """The fitted pipeline; columns of ``rows`` may be NULL throughout."""
    known = rows.agg(*(F.count(c).alias(c) for c in NUMERIC)).first()
    return pipeline(strength, [c for c in NUMERIC if not known[c]]).fit(rows)


def best_strength(rows: DataFrame, validate_from: str = VALIDATE_FROM) -> float:
    """The regularization that predicts the rows from ``validate_from`` on best after training on those before.

    The strongest if either side is empty.
    """
    early = F.col("scheduled_departure_utc") < F.to_timestamp(F.lit(validate_from))
    earlier, later = rows.filter(early), rows.filter(~early)
    if earlier.isEmpty() or later.isEmpty():
        return STRENGTHS[0]
    losses = {s: _probability(fit(earlier, s).transform(later)).agg(log_loss()).first()[0] for s in STRENGTHS}
    return min(losses, key=losses.get)


def train(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame, DataFrame]:
    """Fit on departures before the split date and save; return the model's path, training and test rows."""
    features = gold.delay_features(spark, tables_dir).filter(F.col("scheduled_departure_utc").isNotNull())
    data = checkpointed(_prepared(features))
    split = F.col("scheduled_departure_utc") < F.to_timestamp(F.lit(SPLIT_AT))
    train_rows, test_rows = data.filter(split), data.filter(~split)
    path = new_work_dir(spark, "delay-model")
    fit(train_rows, best_strength(train_rows)).save(path)
    return path, train_rows, test_rows


def delay_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, and report held-out size, positive rate, ROC AUC and log loss."""
    path, train_rows, test_rows = train(spark, tables_dir)
    scored = _probability(PipelineModel.load(path).transform(test_rows))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    train_count = train_rows.agg(F.count(F.lit(1)).alias("train_rows")).withColumn("__one", F.lit(1))
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("test_positive_rate"),
        log_loss().alias("test_log_loss"),
    ).withColumn("__one", F.lit(1))
    return train_count.join(test_stats, "__one").select(
        "train_rows", "test_rows", "test_positive_rate", F.lit(float(auc)).alias("test_auc"), "test_log_loss"
    )


def delay_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a model, then score every feature row with it."""
    path, _, _ = train(spark, tables_dir)
    return score(gold.delay_features(spark, tables_dir), path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Every feature row with its delay probability under the model saved at ``model_path``."""
    scored = _probability(PipelineModel.load(model_path).transform(_prepared(features)))
    return scored.select("event_id", "scheduled_departure_utc", F.col(LABEL).cast("int").alias("is_delayed"),
                         "delay_probability")


def feature_shift_from(features: DataFrame, split_at: str = SPLIT_AT) -> DataFrame:
    """Per model input: shares of NULLs before and from ``split_at``, and how far its values moved.

    ``shift`` is 0 if every value is as frequent in both periods and 1 if they have none in
    common.  Values are counted first, so a frequent one is a single row from then on.
    """
    inputs = CATEGORICAL + NUMERIC
    # Adding zero makes one value of 0.0 and -0.0.
    text = lambda c: F.col(c) if c in CATEGORICAL else (F.col(c).cast("double") + F.lit(0.0)).cast("string")
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), text(c).alias("value")) for c in inputs)))
    early = F.col("scheduled_departure_utc") < F.to_timestamp(F.lit(split_at))
    rows = features.filter("scheduled_departure_utc IS NOT NULL").select(early.alias("early"), values.alias("v"))
    counts = checkpointed(rows.groupBy("v.feature", "v.value").agg(
        F.count_if("early").alias("training"), F.count_if(~F.col("early")).alias("later")
    ))
    totals = counts.groupBy("feature").agg(F.sum("training").alias("all_training"), F.sum("later").alias("all_later"))
    training, later = (F.try_divide(F.col(c), F.col(f"all_{c}")) for c in ("training", "later"))
    of_nulls = lambda share: F.sum(F.when(F.col("value").isNull(), share).otherwise(share * 0))
    shifts = counts.join(totals, "feature").groupBy("feature").agg(
        of_nulls(training).alias("training_null_share"),
        of_nulls(later).alias("later_null_share"),
        (F.sum(F.abs(training - later)) / 2).alias("shift"),
    )
    names = features.sparkSession.createDataFrame([(c,) for c in inputs], "feature string")
    return names.join(shifts, "feature", "left")


def delay_feature_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model's inputs have moved since the training period."""
    return feature_shift_from(gold.delay_features(spark, tables_dir))
