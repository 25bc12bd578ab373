"""A price model that can be saved, and that scores rows as they are delivered.

The model is one Spark ML pipeline.  It indexes the category as training did, derives the eight inputs, and
applies a regressor: the least-squares fit as a SQL expression, or any fitted one that reads ``features``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.calendar import with_calendar_parts
from pricecast.functions.columns import is_number, normalized_category
from pricecast.operators.linear import fit_groups
from pricecast.schema import MODEL_FEATURES, SALES_COLUMNS

_INDEX = "__category_index"


def least_squares(rows: DataFrame, label: str = "price") -> Transformer:
    """Least-squares fit with intercept over all rows; it predicts NULL if there is no unique one."""
    fit = fit_groups(rows, [], MODEL_FEATURES, label).first()
    if fit is None:
        sum_of_terms = "CAST(NULL AS DOUBLE)"
    else:
        terms = [f"{weight!r}D * `{name}`" for weight, name in zip(fit["coef"], MODEL_FEATURES, strict=True)]
        sum_of_terms = " + ".join([f"{fit['intercept']!r}D", *terms])
    return SQLTransformer(statement=f"SELECT *, {sum_of_terms} AS prediction FROM __THIS__")


def price_model(rows: DataFrame, regressor: Transformer | None = None) -> PipelineModel:
    """The pipeline for deliveries, with the categories of the model table ``rows`` that it was trained on.

    ``regressor`` is any fitted model that reads ``features`` and adds ``prediction``; without one, least squares are fitted on ``rows``.
    """
    counts = rows.groupBy("category").agg(F.max("indicator").alias("top")).collect()  # one row per category
    top = [row["category"] for row in counts if row["top"] == 1.0]
    # The first label is the category of the indicator; no delivered category equals an empty one.
    labels = [*(top or [""]), *sorted(row["category"] for row in counts if row["top"] != 1.0)]
    index = StringIndexerModel.from_labels(labels, inputCol="category", outputCol=_INDEX, handleInvalid="keep")
    indicator = SQLTransformer(statement=f"SELECT *, IF({_INDEX} = 0, 1.0D, 0.0D) AS indicator, {_INDEX} < {len(labels)} AS known FROM __THIS__")
    stages = [least_squares(rows)] if regressor is None else [VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), regressor]
    return PipelineModel([index, indicator, *stages])


def predict_prices(observations: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``prediction`` to observations with a date, sales and type.

    It is NULL if a sales value is missing or NaN, or if the category is empty or unknown to the model.
    """
    columns = observations.columns
    complete = F.lit(True)
    for name in SALES_COLUMNS:
        complete = complete & is_number(name)
    category = F.coalesce(normalized_category("type"), F.lit(""))
    rows = observations.select(F.struct(*columns).alias("__row"), "obs_date", category.alias("category"), complete.alias("__complete"), *SALES_COLUMNS)
    # Regressors refuse rows without numbers, so these get zeros and lose their prediction again.
    rows = with_calendar_parts(rows.withColumns({name: F.when(F.col("__complete"), F.col(name)).otherwise(0.0) for name in SALES_COLUMNS}))
    scored = model.transform(rows)
    usable = F.col("__complete") & F.col("known") & (F.col("category") != "")
    return scored.select("__row.*", F.when(usable, F.col("prediction")).alias("prediction"))
