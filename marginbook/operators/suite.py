"""Data test definitions and a runner that evaluates any list of tests against the models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marginbook.functions.frames import (
    run_concurrently,
    union_by_name,
    create_summary_df,
)
from marginbook.functions.lineage import cached, checkpoint
from marginbook.operators import checks, revenue
from marginbook.schemas import (
    FEEDS,
    FULFILLMENT,
    ORDER_STATUSES,
    ORDER_VIEW,
    ORDERS,
    REFUNDS,
    REVENUE_MART,
    SEGMENT_DAY,
    AGGREGATED_ORDER_VIEW,
    TAX_MART,
    TAX_TYPES,
    TAXES,
    Feeds,
)

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class DataTest:
    """A data test for one model. ``find`` takes the model's rows and all models, and returns the violations.

    A row-level test provides a predicate for its candidate violations in ``suspects``, so that all such
    tests of a model can share one scan. For the order view, ``shows_in_sums`` means that an order's aggregated
    row matches the predicate whenever one of its detail rows does, so other orders need not be expanded.
    """

    model: str
    test_name: str
    column_name: str | None
    find: Callable[[DataFrame, Mapping[str, DataFrame]], DataFrame]
    suspects: Callable[[], Column] | None = None
    severity: str | None = None
    shows_in_sums: bool = False

    @property
    def label(self) -> str:
        return ".".join(filter(None, (self.model, self.test_name, self.column_name)))


class DataTestResult(NamedTuple):
    """``failures`` and ``violations`` are None if the test could not be evaluated."""

    test: DataTest
    status: str
    failures: int | None
    violations: DataFrame | None


def not_null(model: str, column: str) -> DataTest:
    return DataTest(
        model,
        "not_null",
        column,
        find=lambda rows, _: checks.check_not_null(rows, column),
        suspects=lambda: col(column).isNull(),
    )


def unique(model: str, column: str) -> DataTest:
    return DataTest(
        model, "unique", column, lambda rows, _: checks.check_unique(rows, column)
    )


def unique_combination(model: str, columns: Sequence[str]) -> DataTest:
    return DataTest(
        model,
        "unique_combination",
        None,
        lambda rows, _: checks.check_unique_combination(rows, columns),
    )


def accepted_values(model: str, column: str, values: Sequence) -> DataTest:
    return DataTest(
        model,
        "accepted_values",
        column,
        find=lambda rows, _: checks.check_accepted_values(rows, column, values),
        suspects=lambda: checks.is_unlisted(column, values),
    )


def accepted_range(model: str, column: str, **bounds) -> DataTest:
    return DataTest(
        model,
        "accepted_range",
        column,
        find=lambda rows, _: checks.check_accepted_range(rows, column, **bounds),
        suspects=lambda: checks.is_out_of_range(column, **bounds),
    )


def relationships(
    model: str, column: str, parent_model: str, parent_column: str
) -> DataTest:
    return DataTest(
        model,
        "relationships",
        column,
        find=lambda rows, models: checks.check_relationships(
            rows, column, models[parent_model], parent_column
        ),
    )


def sql_test(model: str, name: str, query: str) -> DataTest:
    """Create a custom test from a query that returns violations. Use ``{model_name}`` to reference any model."""

    def find_violations(rows: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
        return rows.sparkSession.sql(
            query,
            **{
                model_name: models[model_name]
                for model_name in models
                if f"{{{model_name}}}" in query
            },
        )

    return DataTest(model, name, None, find_violations)


def _find_order_view_duplicates(
    rows: DataFrame, models: Mapping[str, DataFrame]
) -> DataFrame:
    if AGGREGATED_ORDER_VIEW not in models:
        return checks.check_unique(rows, "order_id")
    return (
        models[AGGREGATED_ORDER_VIEW]
        .groupBy("order_id")
        .agg(F.sum("revenue_rows").alias("row_count"))
        .filter("row_count > 1")
    )


# The order view tests are the slowest, so they are started first.
DECLARED_TESTS = (
    DataTest(ORDER_VIEW, "unique", "order_id", _find_order_view_duplicates),
    *(
        replace(not_null(ORDER_VIEW, column), shows_in_sums=True)
        for column in ("order_id", "net_revenue")
    ),
    DataTest(
        ORDER_VIEW,
        "order_reconciliation",
        None,
        find=lambda rows, _: checks.check_order_reconciliation(rows),
        suspects=checks.is_unreconciled,
        shows_in_sums=True,
    ),
    *(
        make_test(feed.staged_as, feed.id_column)
        for feed in FEEDS
        for make_test in (unique, not_null)
    ),
    *(not_null(feed.staged_as, "order_id") for feed in (TAXES, FULFILLMENT, REFUNDS)),
    *(
        relationships(feed.staged_as, "order_id", ORDERS.staged_as, "order_id")
        for feed in (TAXES, FULFILLMENT)
    ),
    not_null(ORDERS.staged_as, "order_date"),
    not_null(ORDERS.staged_as, "gross_sale_amount"),
    accepted_range(ORDERS.staged_as, "gross_sale_amount", min_value=0),
    accepted_values(ORDERS.staged_as, "order_status", ORDER_STATUSES),
    not_null(TAXES.staged_as, "tax_amount"),
    accepted_range(TAXES.staged_as, "tax_amount", min_value=0),
    accepted_values(TAXES.staged_as, "tax_type", TAX_TYPES),
    unique_combination(REVENUE_MART, SEGMENT_DAY),
    not_null(REVENUE_MART, "total_orders"),
    accepted_range(REVENUE_MART, "total_orders", min_value=0),
    not_null(REVENUE_MART, "total_net_revenue"),
    not_null(TAX_MART, "tax_month"),
    not_null(TAX_MART, "total_tax_collected"),
    accepted_range(TAX_MART, "total_tax_collected", min_value=0),
)


def run_checks(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    tests: Sequence[DataTest] = DECLARED_TESTS,
    severity: str = WARN,
    store_violations: Callable[[DataFrame, str], DataFrame] | None = None,
) -> list[DataTestResult]:
    """Run the tests concurrently. A test that finds violations or raises does not stop the others.

    ``store_violations`` takes each test's violations and label, writes them and returns the stored rows.
    """
    if len({test.label for test in tests}) < len(tests):
        raise ValueError("Two tests have the same model, name and column.")

    def evaluate(test: DataTest) -> tuple[DataFrame | None, int | None]:
        try:
            violations = test.find(candidate_cache.rows_for(test), models)
            return (
                (store_violations(violations, test.label), None)
                if store_violations
                else (violations, violations.count())
            )
        except Exception:
            log.exception("The test %s could not be evaluated.", test.label)
            return None, None

    with _CandidateRowCache(models, tests) as candidate_cache:
        evaluations = run_concurrently(spark, evaluate, tests)
    counts = (
        _count_rows([rows for rows, _ in evaluations])
        if store_violations
        else [count for _, count in evaluations]
    )
    return [
        DataTestResult(
            test,
            ERROR if count is None else (test.severity or severity) if count else PASS,
            count,
            rows,
        )
        for test, (rows, _), count in zip(tests, evaluations, counts)
    ]


def require_all_evaluated(results: list[DataTestResult]) -> list[DataTestResult]:
    """Return the results, or raise if any test could not be evaluated so that it is not mistaken for a completed one."""
    if unevaluated_labels := [
        result.test.label for result in results if result.failures is None
    ]:
        raise RuntimeError(
            f"These tests could not be evaluated: {', '.join(unevaluated_labels)}."
        )
    return results


def summarize_results(
    spark: SparkSession, results: Sequence[DataTestResult]
) -> DataFrame:
    """Return one row per test with its violation count and status."""
    return create_summary_df(
        spark,
        [
            (test.model, test.test_name, test.column_name, failures, status)
            for test, status, failures, _ in results
        ],
        "model string, test_name string, column_name string, failures bigint, status string",
    )


def _count_rows(tables: Sequence[DataFrame | None]) -> list[int | None]:
    """Count the rows of each table in a single job, returning None for missing tables."""
    indexed = [
        rows.selectExpr(f"{index} AS number")
        for index, rows in enumerate(tables)
        if rows is not None
    ]
    counts = (
        dict(union_by_name(indexed).groupBy("number").count().collect())
        if indexed
        else {}
    )
    return [
        None if rows is None else counts.get(index, 0)
        for index, rows in enumerate(tables)
    ]


class _CandidateRowCache(ExitStack):
    """A lazy per-model cache of the rows that could violate any of the model's row-level tests."""

    def __init__(self, models: Mapping[str, DataFrame], tests: Sequence[DataTest]):
        super().__init__()
        self._models = models
        self._tests = [test for test in tests if test.suspects]
        self._locks = {test.model: Lock() for test in tests}
        self._screened: dict[str, DataFrame] = {}

    def rows_for(self, test: DataTest) -> DataFrame:
        if not test.suspects:
            return self._models[test.model]
        with self._locks[test.model]:
            if test.model not in self._screened:
                self._screened[test.model] = self._screen(test.model)
        return self._screened[test.model]

    def _screen(self, model: str) -> DataFrame:
        rows = self._models[model]
        tests = [test for test in self._tests if test.model == model]
        try:
            is_candidate = reduce(or_, (test.suspects() for test in tests))
            if (
                model == ORDER_VIEW
                and AGGREGATED_ORDER_VIEW in self._models
                and all(test.shows_in_sums for test in tests)
            ):
                orders = checkpoint(
                    self._models[AGGREGATED_ORDER_VIEW]
                    .filter(is_candidate)
                    .select("order_row.*")
                )
                rows = revenue.order_revenue(
                    Feeds(orders, *(self._models[feed.staged_as] for feed in FEEDS[1:]))
                )
            return (
                self.enter_context(cached(rows.filter(is_candidate)))
                if len(tests) > 1
                else rows
            )
        except Exception:
            log.warning(
                "The tests of %s cannot share a pass and will run separately.", model
            )
            return rows
