"""Spark ML models that predict a contract's category, duration and termination risk.

A 25% holdout set is excluded from training so it can be used to evaluate each model.
Feature hashing keeps the model size fixed without dropping any terms.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.errors import MissingInputError
from worksledger.functions.geometry import clamp
from worksledger.plans.models.features import award_terms, description_terms, is_holdout
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.scratch import materialize

TERM_BUCKETS = 2**18

# Most hash buckets are empty, so add-one smoothing would overwhelm the term counts of small categories.
CATEGORY_SMOOTHING = 0.01

# L2 penalties, expressed as an equivalent number of contracts, so rare terms get small weights at any data size.
DURATION_PRIOR, TERMINATION_PRIOR = 2.0, 8.0

# Durations outside this range, in days, come from mistyped dates.
PLAUSIBLE_DAYS = (1, 3650)


def predict_categories(contracts: DataFrame) -> DataFrame:
    """Predict each contract's category from its description alone, using naive Bayes."""
    examples, training = _prepare_datasets(
        contracts, description_terms(), F.col("category")
    )
    estimator = NaiveBayes(smoothing=CATEGORY_SMOOTHING)
    model = _fit_pipeline(
        training, StringIndexer(inputCol="outcome", outputCol="label"), estimator
    )
    hashing_tf, label_indexer, classifier = model.stages
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labels,
    )
    return (
        PipelineModel([hashing_tf, classifier, label_converter])
        .transform(examples)
        .select(
            "contract_id",
            "held_out",
            F.col("outcome").alias("category"),
            "predicted_category",
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )
    )


def predict_durations(contracts: DataFrame) -> DataFrame:
    """Predict each contract's duration in days, using ridge regression on the log duration."""
    days = F.datediff("completion_date", "start_date")
    examples, training = _prepare_datasets(
        contracts, award_terms(), F.when(days.between(*PLAUSIBLE_DAYS), days)
    )
    reg_param = DURATION_PRIOR / training.count()
    estimator = LinearRegression(
        regParam=reg_param, standardization=False, solver="l-bfgs", tol=1e-4
    )
    model = _fit_pipeline(training.withColumn("label", F.ln("outcome")), estimator)
    min_days, max_days = (F.lit(float(limit)) for limit in PLAUSIBLE_DAYS)
    return model.transform(examples).select(
        "contract_id",
        "held_out",
        F.col("outcome").alias("actual_days"),
        clamp(F.exp("prediction"), min_days, max_days).alias("predicted_days"),
    )


def predict_terminations(contracts: DataFrame) -> DataFrame:
    """Predict the probability that each contract is terminated rather than completed, using logistic regression."""
    is_finished = F.col("status").isin("Terminated", "Completed")
    examples, training = _prepare_datasets(
        contracts, award_terms(), F.when(is_finished, F.col("status") == "Terminated")
    )
    reg_param = TERMINATION_PRIOR / training.count()
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, standardization=False, tol=1e-4
    )
    model = _fit_pipeline(
        training.withColumn("label", F.col("outcome").cast("double")), estimator
    )
    return model.transform(examples).select(
        "contract_id",
        "held_out",
        F.col("outcome").alias("was_terminated"),
        vector_to_array("probability")[1].alias("risk"),
    )


def _prepare_datasets(
    contracts: DataFrame, terms: Column, outcome: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the terms and outcome for all contracts, and the labelled, non-holdout subset for training."""
    columns = [
        is_holdout().alias("held_out"),
        terms.alias("terms"),
        outcome.alias("outcome"),
    ]
    examples = materialize(contracts.select("contract_id", *columns))
    training = examples.filter("not held_out and outcome is not null")
    if training.isEmpty():
        raise MissingInputError(
            "no contract with a known outcome is there to learn from"
        )
    return examples, training


def _fit_pipeline(training: DataFrame, *estimators: Estimator) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS, binary=True
    )
    return Pipeline(stages=[hashing_tf, *estimators]).fit(training)


@job
def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contract's category from its description, to fill missing values and flag suspect ones."""
    return predict_categories(read_current_contracts(spark, data_dir))


@job
def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contract's duration from the actual durations of similar contracts."""
    return predict_durations(read_current_contracts(spark, data_dir))


@job
def termination_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each contract's termination risk with a model trained on completed and terminated contracts."""
    return predict_terminations(read_current_contracts(spark, data_dir))
