"""Price prediction models. Errors are multiplicative, so both models are fitted on a log scale.

A fixed fraction of rows is held out from training and flagged, so each model can be evaluated
directly from its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import CATEGORIES, COST_DOCUMENTS
from viatica.operators.additive_model import fit_additive_model
from viatica.operators.constraints import count_by_key
from viatica.operators.joins import skew_join
from viatica.reports.daily_cost import COST, read_daily_costs
from viatica.scratch import materialize
from viatica.sources.documents import with_prices
from viatica.sources.store import Store


def score_cost_premium(facts: DataFrame) -> DataFrame:
    """Add ``predicted_cost`` and ``premium`` to facts that have a cost, training on rows not marked ``held_out``.

    Countries are weighted equally so that the few with the most facts do not dominate the fit.
    """
    facts = facts.withColumns(
        {
            "log_cost": _safe_log(COST),
            "log_big_mac": _safe_log("precio_big_mac"),
            "log_population": _safe_log("poblacion"),
        }
    )
    facts = facts.withColumn("ageing", F.col("tasa_envejecimiento").cast("double"))
    train_df = facts.filter("NOT held_out")
    model = fit_additive_model(
        skew_join(train_df, count_by_key(train_df, "id_pais"), ["id_pais"]),
        label="log_cost",
        numbers=["log_big_mac", "log_population", "ageing"],
        categories={"continente": 10, "region": 50},
        weight="1 / n_rows",
    )
    predictions = model.predict(facts, "expected").withColumn(
        "predicted_cost", F.exp("expected")
    )
    return predictions.withColumn("premium", F.expr(f"{COST} / predicted_cost"))


def predict_lodging(documents: DataFrame) -> DataFrame:
    """Add a ``predicted`` lodging price to flattened documents, training on rows not marked ``held_out``.

    Other documents for the same location are the strongest signal. The capital identifies the location
    when the country name is foreign or misspelled, and the name is the fallback when the capital is missing.
    """
    documents = documents.withColumns(
        {f"log_{category}": _safe_log(category) for category in CATEGORIES}
    )
    model = fit_additive_model(
        documents.filter("NOT held_out"),
        label="log_hospedaje",
        numbers=["log_comida", "log_transporte", "log_entretenimiento"],
        categories={"capital": 0.3, "pais": 1},
    )
    return model.predict(documents, "expected").withColumn(
        "predicted", F.exp("expected")
    )


def expected_cost_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict daily tourist cost from local prices and demographics, and compute each fact's premium over it.

    Every fifth country is held out entirely, so the holdout error measures performance on unseen countries.
    """
    facts = read_daily_costs(spark, warehouse).filter(
        f"{COST} > 0 AND precio_big_mac > 0"
    )
    scored = score_cost_premium(facts.withColumn("held_out", F.expr("id_pais % 5 = 0")))
    return scored.select("id_hecho", "held_out", COST, "predicted_cost", "premium")


def impute_missing_lodging(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing lodging prices, which have no fallback source and would cause the document to be dropped.

    Documents whose hexadecimal ID ends in 0 or 8 (one in eight) are held out.
    """
    documents = with_prices(Store(spark, location).read(COST_DOCUMENTS))
    documents = materialize(
        documents.selectExpr(
            "doc_id",
            "pais",
            "capital",
            *CATEGORIES,
            "right(doc_id, 1) IN ('0', '8') AS held_out",
        )
    )
    return predict_lodging(documents).selectExpr(
        "doc_id",
        "held_out",
        "hospedaje",
        "predicted",
        "coalesce(hospedaje, predicted) AS filled",
    )


def _safe_log(column: str) -> Column:
    """Return the natural logarithm for positive, finite values and null otherwise."""
    return F.expr(f"nullif(ln({column}), double('inf'))")
