"""Logistic regression model of a confirmed case's risk of death, based on age band, sex and comorbidities."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from notifact.functions.ages import strict_band
from notifact.functions.dates import utc_midnight
from notifact.functions.measures import death_flag, total
from notifact.functions.text import strip_whitespace
from notifact.model import AGE_BANDS, ANSWER_FIELDS, CONFIRMED, NO, SEXES, YES
from notifact.operators.cleaning import clean_fields
from notifact.session import materialize

# Features are one-hot encoded (column, value) pairs. Any other value, such as unknown, is the reference category.
FEATURE_VALUES = {"age_band": AGE_BANDS, "sexo": SEXES} | dict.fromkeys(
    ANSWER_FIELDS, (YES, NO)
)
FEATURES = [
    (name, value) for name, values in FEATURE_VALUES.items() for value in values
]


@dataclass(frozen=True)
class RiskModel:
    """Models the log odds of death as the intercept plus the weight of each matching (column, value) feature."""

    intercept: float
    weights: dict[tuple[str, str], float]

    def risk(self) -> Column:
        """Return the probability of death for rows from `get_confirmed_cases`, as a native column expression."""
        terms = (
            expr(f"IF({name} = '{value}', {weight!r}D, 0D)")
            for (name, value), weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, start=lit(self.intercept))))


def get_confirmed_cases(records: DataFrame) -> DataFrame:
    """Return the cleaned confirmed records with `age_band` and `is_death` added."""
    cases = clean_fields(records.filter(strip_whitespace("classificacao") == CONFIRMED))
    return cases.withColumns(
        {
            "age_band": strict_band(col("idadenadatanotificacao")),
            "is_death": death_flag(col("evolucao")),
        }
    )


def fit_risk_model(cases: DataFrame) -> RiskModel:
    """Fit the model with a single scan of the cases.

    Cases are aggregated by features and outcome (fewer than 44,000 combinations), and the optimizer uses the
    counts as sample weights. L2 regularization (a standard normal prior) shrinks the weights of rare features.
    """
    levels = (
        when(col(name).isin(*values), col(name)).alias(name)
        for name, values in FEATURE_VALUES.items()
    )
    indicators = array(
        *(expr(f"DOUBLE({name} <=> '{value}')") for name, value in FEATURES)
    )
    group_counts = materialize(cases.groupBy("is_death", *levels).count())
    case_count, death_count = group_counts.agg(
        total("count"), total(col("count") * col("is_death"))
    ).first()
    if death_count in (0, case_count):
        return RiskModel(
            math.log((death_count + 0.5) / (case_count - death_count + 0.5)), {}
        )
    estimator = LogisticRegression(
        labelCol="is_death",
        weightCol="count",
        regParam=1 / case_count,
        standardization=False,
        family="binomial",
    )
    model = estimator.fit(
        group_counts.withColumn("features", array_to_vector(indicators))
    )
    return RiskModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    )


def score_cases(records: DataFrame, train_before: date) -> DataFrame:
    """Train on confirmed cases received before `train_before` (UTC), then predict `risk` for all confirmed cases."""
    cases = get_confirmed_cases(records).withColumn(
        "is_training", col("received_at") < utc_midnight(train_before)
    )
    model = fit_risk_model(cases.filter("is_training"))
    return cases.select(
        "record_id", "is_training", "is_death", model.risk().alias("risk")
    )
