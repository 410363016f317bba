"""How a person's condition changes the odds of dying in a crash, other conditions held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import died, is_alcohol_positive, is_male
from crashlens.plans.jobs import on_extracts

MAX_STEPS = 100


def fit_logistic(features: np.ndarray, rows: np.ndarray, deaths: np.ndarray) -> np.ndarray:
    """Coefficients, intercept first, of grouped rows by Newton's method with step halving.

    Minimises the negative log-likelihood plus half the sum of squared feature coefficients.
    """
    x = np.column_stack([np.ones(len(rows)), features]).astype(float)
    penalty = np.array([0.0, *[1.0] * features.shape[1]])

    def loss(beta: np.ndarray) -> float:
        margin = x @ beta
        return float(rows @ np.logaddexp(0, margin) - deaths @ margin + penalty @ beta**2 / 2)

    beta = np.zeros(x.shape[1])
    beta[0] = np.log(deaths.sum() / (rows.sum() - deaths.sum()))
    for _ in range(MAX_STEPS):
        p = 1 / (1 + np.exp(-(x @ beta)))
        slope = x.T @ (rows * p - deaths) + penalty * beta
        step = np.linalg.solve((x.T * (rows * p * (1 - p))) @ x + np.diag(penalty), slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-12:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() <= 1e-12:
            break
    return beta


def death_odds_model(person: DataFrame) -> DataFrame:
    """``(term, persons, deaths, odds_ratio)`` of a logistic regression of death on five conditions.

    Persons are first counted by their combination of conditions, 32 at most, which is all
    that the fit needs. If nobody or everybody died, the intercept's odds are 0 or infinite
    and the conditions change nothing (1); without any person the intercept's odds are NULL.
    """
    conditions = {
        "alcohol": is_alcohol_positive(),
        "male": is_male(),
        "motorcycle": F.col("PRSN_TYPE_ID") == "DRIVER OF MOTORCYCLE TYPE VEHICLE",
        "pedestrian": F.col("PRSN_TYPE_ID") == "PEDESTRIAN",
        "aged_65": F.col("PRSN_AGE") >= 65,
    }
    flags = [F.coalesce(c, F.lit(False)).cast("int").alias(name) for name, c in conditions.items()]
    counts = person.where("DEATH_CNT IS NOT NULL").groupBy(*flags).agg(F.count(F.lit(1)), F.count_if(died())).collect()
    table = np.array(counts, dtype=np.int64).reshape(-1, len(flags) + 2)
    features, rows, deaths = table[:, :-2], table[:, -2], table[:, -1]
    if 0 < deaths.sum() < rows.sum():
        ratios = [float(r) for r in np.exp(fit_logistic(features, rows, deaths))]
    else:
        ratios = [(float("inf") if deaths.sum() else 0.0) if len(rows) else None, *[1.0] * len(flags)]
    having = np.column_stack([np.ones(len(rows), dtype=np.int64), features])
    result = zip(["intercept", *conditions], (having.T @ rows).tolist(), (having.T @ deaths).tolist(), ratios, strict=True)
    return person.sparkSession.createDataFrame(
        list(result), "term string, persons long, deaths long, odds_ratio double"
    )


death_odds_model_job = on_extracts(death_odds_model, "crash_person")
