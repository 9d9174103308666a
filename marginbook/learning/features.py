"""Date-based train/test split and feature encoding shared by the order models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from marginbook.functions.lineage import cached
from marginbook.schemas import SEGMENT

TRAINING_CUTOFF = date(2025, 10, 1)

# Hash buckets per categorical column. Hashing bounds the model size without dropping any category.
LABEL_BUCKETS = 1024


def placed_before(cutoff: date) -> Column:
    """Return a training filter that is true for orders before ``cutoff`` and false otherwise, including null dates."""
    return coalesce(col("order_date") < lit(cutoff), lit(False))


@contextmanager
def encoded(
    training: DataFrame, amounts: Sequence[str], label: str
) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """Yield a fitted feature encoder and a cached DataFrame of ``features`` and ``label``.

    The encoder covers channel, country and the SQL expressions in ``amounts``. Prepend it to a model to
    score raw order rows. A null channel or country is its own category, and null amounts are imputed as 0.
    """
    category_sql = ", ".join(
        f"concat('{name}=', pmod(xxhash64({name}), {LABEL_BUCKETS}))"
        for name in SEGMENT
    )
    numeric_exprs = {
        f"_amount_{index}": f"coalesce(double({amount}), 0)"
        for index, amount in enumerate(amounts)
    }
    numeric_sql = ", ".join(f"{expr} AS {name}" for name, expr in numeric_exprs.items())
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array({category_sql}) AS _labels, {numeric_sql} FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="_labels",
            outputCol="_categories",
            vocabSize=LABEL_BUCKETS * len(SEGMENT),
        ),
        VectorAssembler(
            inputCols=["_categories", *numeric_exprs], outputCol="features"
        ),
    ]
    encoder = Pipeline(stages=stages).fit(training)
    with cached(
        encoder.transform(training).selectExpr("features", f"double({label}) AS label")
    ) as examples:
        yield encoder, examples
