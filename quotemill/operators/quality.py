"""Data quality tests, declared per table and column.

Tests count failures instead of raising, so a failing test never stops the rest of the suite. Tests on the same
column share one table scan, and ``not_null`` tests can share any scan of their table.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.history_audit import audit_history
from quotemill.scratch import fits_broadcast, materialize

Models = Mapping[str, DataFrame]


class Check(StrEnum):
    """The constraint checked on a column. The last three apply to the ticker of a company dimension."""

    NOT_NULL = "not_null"
    UNIQUE = "unique"
    RELATIONSHIPS = "relationships"
    AT_MOST_ONE_CURRENT = "one_current"
    EXACTLY_ONE_CURRENT = "exactly_one_current"
    NO_OVERLAP = "no_overlap"


@dataclass(frozen=True)
class DataTest:
    """A data quality test on a single column.

    For ``RELATIONSHIPS``, ``parent`` is the referenced model. For ``EXACTLY_ONE_CURRENT``, only values present in
    ``parent`` must have a current version, since the others may have been deleted.
    """

    model: str
    column: str
    check: Check
    parent: str | None = None


DECLARED_TESTS = (
    DataTest("raw_prices", "date", Check.NOT_NULL),
    DataTest("raw_prices", "ticker", Check.NOT_NULL),
    DataTest("raw_prices", "close", Check.NOT_NULL),
    DataTest("dim_company", "company_key", Check.NOT_NULL),
    DataTest("dim_company", "company_key", Check.UNIQUE),
    DataTest("dim_company", "ticker", Check.NOT_NULL),
    DataTest("dim_company", "ticker", Check.UNIQUE),
    DataTest("dim_company", "ticker", Check.AT_MOST_ONE_CURRENT),
    DataTest("dim_date", "date_key", Check.NOT_NULL),
    DataTest("dim_date", "date_key", Check.UNIQUE),
    DataTest("fct_daily_prices", "price_key", Check.NOT_NULL),
    DataTest("fct_daily_prices", "price_key", Check.UNIQUE),
    DataTest("fct_daily_prices", "ticker", Check.NOT_NULL),
    DataTest("fct_daily_prices", "ticker", Check.RELATIONSHIPS, parent="dim_company"),
    DataTest("fct_daily_prices", "price_date", Check.NOT_NULL),
    DataTest("fct_daily_prices", "close_price", Check.NOT_NULL),
)

# SCD Type 2 integrity tests. The declared suite fails any ticker that ever changed sector, yet
# misses priced tickers without a current version, overlapping versions and prices without a company.
HISTORY_TESTS = (
    DataTest("dim_company", "company_key", Check.UNIQUE),
    DataTest(
        "dim_company", "ticker", Check.EXACTLY_ONE_CURRENT, parent="fct_daily_prices"
    ),
    DataTest("dim_company", "ticker", Check.NO_OVERLAP),
    DataTest("fct_daily_prices", "company_key", Check.NOT_NULL),
    DataTest(
        "fct_daily_prices", "company_key", Check.RELATIONSHIPS, parent="dim_company"
    ),
)

# Null violations have no value to report, so they are reported by these lineage columns.
_NULL_SOURCE_COLUMNS = {"raw_prices": "source_file"}


def _group_tests_by_scan(
    tests: Sequence[DataTest], origins: Mapping[str, str]
) -> dict[tuple[str, str | None], dict[int, DataTest]]:
    """Group tests, keyed by test number, by the model they scan and their grouping column, if any."""
    group_column_by_model = {
        **{test.model: test.column for test in tests if test.check != Check.NOT_NULL},
        **origins,
    }
    scans = {}
    for test_no, test in enumerate(tests):
        column = (
            group_column_by_model.get(test.model)
            if test.check == Check.NOT_NULL
            else test.column
        )
        scans.setdefault((test.model, column), {})[test_no] = test
    return scans


def _prefilter_rows(df: DataFrame, tests: Collection[DataTest]) -> DataFrame:
    """Return a superset of the rows that can fail any of the ``tests`` in a scan.

    With only ``not_null`` tests, Parquet statistics let the scan skip row groups without nulls. For uniqueness tests
    on a large model, string keys are first counted by hash, so only keys with a duplicate hash are shuffled and
    compared in full.
    """
    null_conditions = [
        F.isnull(test.column) for test in tests if test.check == Check.NOT_NULL
    ]
    has_null = reduce(operator.or_, null_conditions, F.lit(False))
    key_tests = [test for test in tests if test.check != Check.NOT_NULL]
    if not key_tests:
        return df.filter(has_null)
    key = key_tests[0].column
    can_prefilter_by_hash = (
        all(test.check == Check.UNIQUE for test in key_tests)
        and (key, "string") in df.dtypes
    )
    if not can_prefilter_by_hash or fits_broadcast(df):
        return df
    hashed = df.withColumn("_key_hash", F.xxhash64(key))
    counts = hashed.groupBy("_key_hash").agg(F.count("*").alias("_sharing"))
    duplicate_hashes = materialize(
        counts.filter(F.col("_sharing") > 1), "repeated-hashes"
    )
    candidates = hashed.join(duplicate_hashes, "_key_hash", "left").filter(
        has_null | F.col("_sharing").isNotNull()
    )
    return candidates.select(*df.columns)


def _count_relevant_rows(test: DataTest) -> Column:
    """Return an aggregate expression that counts the rows in a group relevant to ``test``."""
    if test.check == Check.NOT_NULL:
        return F.count_if(F.isnull(test.column))
    if test.check in (Check.AT_MOST_ONE_CURRENT, Check.EXACTLY_ONE_CURRENT):
        return F.count_if("is_current")
    return F.count(test.column)


def _look_up_in_parent(groups: DataFrame, test: DataTest, models: Models) -> DataFrame:
    parent_keys = models[test.parent or test.model].select(
        F.col(test.column).alias("offender"), F.lit(True).alias("found")
    )
    return groups.join(parent_keys.distinct(), "offender", "left")


def _apply_check(
    groups: DataFrame, count_col: str, test: DataTest, models: Models
) -> DataFrame:
    """Set ``count_col`` to the test's count for groups that fail, and to null for groups that pass."""
    row_count = F.col(count_col)
    match Check(test.check):
        case Check.NOT_NULL:
            is_violation = row_count > 0
        case Check.UNIQUE | Check.AT_MOST_ONE_CURRENT:
            is_violation = row_count > 1
        case Check.EXACTLY_ONE_CURRENT:
            groups = _look_up_in_parent(groups, test, models)
            is_violation = (row_count > 1) | ((row_count == 0) & F.col("found"))
        case Check.RELATIONSHIPS:
            groups = _look_up_in_parent(groups, test, models)
            is_violation = (row_count > 0) & F.isnull("found")
        case Check.NO_OVERLAP:
            overlaps = (
                audit_history(models[test.model])
                .select("ticker", "overlap_count")
                .toDF("offender", "found")
            )
            groups = groups.join(overlaps, "offender", "left")
            row_count = F.col("found")
            is_violation = row_count > 0
    return groups.withColumn(count_col, F.when(is_violation, row_count)).drop("found")


def _find_violations(
    models: Models, tests: Sequence[DataTest], origins: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``test_no`` and failing value (``offender``), with its ``row_count``."""
    scan_results = []
    for (model, column), scan_tests in _group_tests_by_scan(tests, origins).items():
        group_key = F.lit(None).cast("string") if column is None else F.col(column)
        counts = [
            _count_relevant_rows(test).alias(f"test_{test_no}")
            for test_no, test in scan_tests.items()
        ]
        groups = (
            _prefilter_rows(models[model], scan_tests.values())
            .groupBy(group_key.alias("offender"))
            .agg(*counts)
        )
        for test_no, test in scan_tests.items():
            groups = _apply_check(groups, f"test_{test_no}", test, models)
        counts_by_test = F.map_from_arrays(
            F.lit(list(scan_tests)),
            F.array(*[f"test_{test_no}" for test_no in scan_tests]),
        )
        scan_results.append(
            groups.select(
                F.col("offender").cast("string"),
                F.explode(counts_by_test).alias("test_no", "row_count"),
            )
        )
    return reduce(DataFrame.union, scan_results).filter(F.col("row_count").isNotNull())


def _test_label_columns(tests: Sequence[DataTest]) -> list[Column]:
    """Return columns that map ``test_no`` to its model, column and test name."""
    labels = {
        "model_name": [test.model for test in tests],
        "column_name": [test.column for test in tests],
        "test_name": [str(test.check) for test in tests],
    }
    return [
        F.get(F.lit(values), "test_no").alias(label) for label, values in labels.items()
    ]


def run_tests(models: Models, tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """Return one row per test with its number of ``failures`` and whether it ``passed``.

    ``not_null`` and ``relationships`` count failing rows; the other tests count distinct failing values.
    """
    row_level_test_nos = [
        test_no
        for test_no, test in enumerate(tests)
        if test.check in (Check.NOT_NULL, Check.RELATIONSHIPS)
    ]
    failure_count = F.when(
        F.col("test_no").isin(row_level_test_nos), F.col("row_count")
    ).otherwise(1)
    violations = _find_violations(models, tests, origins={}).select(
        "test_no", failure_count.alias("failures")
    )
    zero_counts = violations.sparkSession.range(0, len(tests), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    return (
        violations.union(zero_counts)
        .groupBy("test_no")
        .agg(F.sum("failures").alias("failures"))
        .select(
            *_test_label_columns(tests),
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
    )


def list_violations(
    models: Models, tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataFrame:
    """List each test's failing values with their ``row_count``. Nulls in the raw table are listed by source file."""
    return _find_violations(models, tests, _NULL_SOURCE_COLUMNS).select(
        *_test_label_columns(tests), "offender", "row_count"
    )
