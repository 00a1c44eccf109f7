"""Models that predict the forward return from the four volume features. All jobs take a feature table."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import parse_local_date
from tickloom.operators.least_squares import (
    least_squares,
    coefficient_columns,
    compute_partial_factors,
    solve_least_squares,
)
from tickloom.operators.lookup import Lookup
from tickloom.operators.series import OrderedSeries, before_now
from tickloom.plans.prices.features import FEATURES, VOLUME_FEATURES
from tickloom.scratch import checkpoint, materialize
from tickloom.sources.store import StoredTable

PREDICTORS = list(VOLUME_FEATURES.values())
MIN_FIT_ROWS = 30


def _filter_complete_rows(features: DataFrame) -> DataFrame:
    for column in FEATURES.values():
        features = features.filter(is_finite(F.col(column)))
    return features


def _complete_rows_with_year(features: DataFrame) -> DataFrame:
    dated_rows = (
        _filter_complete_rows(features)
        .filter(F.col("bar_epoch").isNotNull())
        .drop("bar_epoch")
    )
    return dated_rows.withColumn(
        "year_no", F.year(parse_local_date(F.col("date_text")))
    )


def _linear_predictor(coefficients: Column, inputs: list[Column]) -> Column:
    return sum(
        (coefficients[i] * value for i, value in enumerate(inputs, start=1)),
        start=coefficients[0],
    )


def regress_by_ticker(features: DataFrame) -> DataFrame:
    """Regress each ticker's forward return on its volume features, using rows where all five values are finite."""
    fits = least_squares(
        _filter_complete_rows(features),
        "ticker",
        "fwd_return",
        PREDICTORS,
        MIN_FIT_ROWS,
    )
    coefficients = coefficient_columns(
        "intercept", *[f"b_{name}" for name in PREDICTORS]
    )
    return fits.select("ticker", "row_count", *coefficients, "r_squared")


def walk_forward(features: DataFrame, report_path: str) -> DataFrame:
    """Forecast each year's returns with a market-wide linear model trained on all earlier years.

    Each ticker's last row of each year is excluded from training to avoid look-ahead bias, since its forward
    return may extend into the forecast year. Each year's data is factorized once, and each model merges the matrix
    factors of its training years. The coefficients and mean squared error of each model, along with the error of a
    zero-forecast baseline, are written to ``report_path``.
    """
    samples = materialize(_complete_rows_with_year(features))
    last_rows = samples.groupBy("ticker", "year_no").agg(
        F.max(F.struct("date_text", "row_no"))["row_no"].alias("row_no")
    )
    year_end_lookup = Lookup(last_rows, "row_no")
    training_data = year_end_lookup.join(samples, "left_anti")

    year = F.col("year_no")
    last_year = F.col("last_year")
    factors_by_forecast_year = (
        compute_partial_factors(training_data, "year_no", [*PREDICTORS, "fwd_return"])
        .withColumn("last_year", year_end_lookup.table.agg(F.max("year_no")).scalar())
        .filter(year < last_year)
        .withColumn("year_no", F.explode(F.sequence(year + 1, last_year)))
    )
    fits = solve_least_squares(
        factors_by_forecast_year, "year_no", len(PREDICTORS), MIN_FIT_ROWS
    )
    models = fits.select(
        "year_no", F.col("row_count").alias("train_count"), "coefficients"
    )

    forecast = _linear_predictor(F.col("coefficients"), list(map(F.col, PREDICTORS)))
    scored = Lookup(models, "year_no").join(samples).withColumn("forecast", forecast)
    report = scored.groupBy("year_no", "train_count", "coefficients").agg(
        F.count("*").alias("row_count"),
        F.avg((F.col("forecast") - F.col("fwd_return")) ** 2).alias("model_mse"),
        F.avg(F.col("fwd_return") ** 2).alias("zero_forecast_mse"),
    )
    StoredTable(features.sparkSession, report_path).replace(report)
    return scored.select(
        "row_no", "ticker", "year_no", "train_count", "fwd_return", "forecast"
    )


class DirectionModel:
    """A persisted logistic regression model that predicts whether the forward return is positive.

    Volumes and their changes span many orders of magnitude, so the features get a signed log transform. The model
    is saved as a single row of coefficients, and scoring uses only native column expressions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def train(self, samples: DataFrame) -> None:
        """Fit on rows with the volume features and a boolean ``rose`` label, overwriting any saved model.

        If the input is empty, all coefficients are zero and every predicted probability is 0.5.
        """
        coefficients = [0.0] * (len(PREDICTORS) + 1)
        if not samples.isEmpty():
            feature_vector = array_to_vector(F.array(*self._inputs())).alias("features")
            label = F.col("rose").cast("double").alias("label")
            model = LogisticRegression(regParam=1e-4).fit(
                samples.select(feature_vector, label)
            )
            coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
        single_row = samples.sparkSession.range(1, numPartitions=1)
        self._table.replace(
            single_row.select(F.lit(coefficients).alias("coefficients"))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``rise_probability`` column predicted by the saved model."""
        coefficients = F.lit(self._table.read().first().coefficients)
        return df.withColumn(
            "rise_probability",
            1 / (1 + F.exp(-_linear_predictor(coefficients, self._inputs()))),
        )

    @staticmethod
    def _inputs() -> list[Column]:
        return [
            F.signum(name) * F.log1p(F.abs(F.col(name).cast("double")))
            for name in PREDICTORS
        ]


def area_under_roc(
    scored: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row with the exact ROC AUC and the counts of positive and negative labels.

    The AUC is the probability that a positive row scores higher than a negative one, with ties counting half. A
    distributed cumulative sum gives the number of negatives below each distinct score.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    label_counts = [
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    ]
    counts_by_score = scored.groupBy(probability_col).agg(*label_counts)
    counts_by_score = checkpoint(counts_by_score.withColumn("curve", F.lit(1)))
    score_series = OrderedSeries.measure(counts_by_score, ["curve"], [probability_col])
    cumulative_counts = score_series.accumulate(
        counts_by_score, below=before_now("sum", negatives)
    )
    u_statistic = F.sum(positives * (F.zeroifnull("below") + negatives / 2))
    return cumulative_counts.agg(
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
        F.zeroifnull(F.sum(positives)).alias("positives"),
        F.zeroifnull(F.sum(negatives)).alias("negatives"),
    )


def classify_direction(
    features: DataFrame, output_dir: str, first_test_year: int = 2005
) -> DataFrame:
    """Train a :class:`DirectionModel` on the years before ``first_test_year``, and score the remaining years.

    The model is saved to ``output_dir/model`` and its holdout ROC AUC to ``output_dir/report``.
    """
    spark = features.sparkSession
    label = (F.col("fwd_return") > 0).alias("rose")
    samples = materialize(
        _complete_rows_with_year(features).select(
            "row_no", "ticker", "year_no", *PREDICTORS, label
        )
    )
    is_holdout = F.col("year_no") >= first_test_year

    model = DirectionModel(spark, f"{output_dir}/model")
    model.train(samples.filter(~is_holdout))
    scored = model.score(samples.filter(is_holdout)).select(
        "row_no", "ticker", "rose", "rise_probability"
    )
    StoredTable(spark, f"{output_dir}/report").replace(
        area_under_roc(scored, "rise_probability", "rose")
    )
    return scored
