"""Tests for operators that distribute large groups across tasks, checked against brute-force results."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.operators.components import find_component_roots
from quotemill.operators.ranking import number_rows
from tests.rows import values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("keys", [["team"], []])
def test_distributed_row_numbering_matches_window_function(spark, keys):
    df = spark.range(3_000).withColumns(
        {
            "team": F.greatest(F.col("id") % 30, F.lit(20)),
            "score": F.nullif(F.hash("id") % 5, F.lit(0)),
        }
    )
    order_by = [F.desc_nulls_first("score"), "id"]
    window = Window.partitionBy(*keys)
    expected_df = df.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    numbered_df = number_rows(df, keys, order_by)
    assert sorted(numbered_df.collect()) == sorted(expected_df.collect())
    assert len([file for file in numbered_df.inputFiles() if "/ranked-" in file]) == 8


def test_finds_connected_components_of_chain_star_and_cycle(spark):
    nodes = Random(3).sample(range(1_000), 500)
    chain = nodes[:200]
    star = nodes[200:490]
    cycle = nodes[490:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    roots_df = find_component_roots(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node > min(component)
    ]
    assert values(roots_df) == sorted(expected)
