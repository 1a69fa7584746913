"""Tests for broadcast and shuffle-join catalogue matching against a brute-force reference."""

import itertools
from math import inf, nan

import numpy as np
import pytest

from riskdesk.operators.advice import (
    MAX_BROADCAST_PRODUCTS,
    Catalogue,
    make_catalogue_loader,
)
from riskdesk.plans.advice import count_recommendations
from riskdesk.session import session_settings
from riskdesk.workspace import create_small_dataframe
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.datasets import (
    PRODUCTS,
    make_dataframe,
    make_product,
    make_record,
    write_tables,
)

FLAG_VALUES = [None, 0, 1, 2, -1, 7]
RISKS = [None, nan, -inf, -0.0, 0.1, 0.25, 0.3419999, 0.342, 0.55, 1.0, inf]
RECORDS = [
    (record_id, *profile)
    for record_id, profile in enumerate(
        2 * list(itertools.product(FLAG_VALUES, FLAG_VALUES, RISKS))
    )
]

LONG_CATALOGUE = [
    make_product(n, n % 2, n % 3 or None, n % 1000 / 1000 or -0.0) for n in range(1500)
]

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_PRODUCTS, 0], ids=["broadcast", "joined"]
)


@pytest.fixture
def records(spark):
    schema = "id long, income_investment int, accumulation_investment int, risk_propensity float"
    return create_small_dataframe(spark, RECORDS, schema)


def get_suitable_product_ids(products, income, accumulation, risk):
    def flags_match(record_flag, product_flag):
        return record_flag is not None and record_flag == product_flag

    return [
        product["product_id"]
        for product in products
        if (
            flags_match(income, product["income"])
            or flags_match(accumulation, product["accumulation"])
        )
        and None not in (risk, product["risk"])
        and np.float32(product["risk"]) <= np.float32(risk)
    ]


def expected_advice(products):
    matches = [
        (record_id, get_suitable_product_ids(products, *profile))
        for record_id, *profile in RECORDS
    ]
    return [(record_id, len(ids), ids) for record_id, ids in matches]


@parametrize_join_strategy
def test_each_suitable_product_is_matched_once(spark, records, limit):
    pairs_df = Catalogue(make_dataframe(spark, "products", PRODUCTS), limit).matches(
        records
    )
    expected = [
        (record_id, product_id)
        for record_id, _, ids in expected_advice(PRODUCTS)
        for product_id in ids
    ]
    assert collect_sorted_rows(pairs_df, "id", "product.product_id") == expected


@parametrize_join_strategy
def test_advice_keeps_unmatched_records(spark, records, limit):
    advice_df = Catalogue(make_dataframe(spark, "products", PRODUCTS), limit).advise(
        records
    )
    assert collect_sorted_rows(
        advice_df, "id", "product_count", "product_ids"
    ) == expected_advice(PRODUCTS)


@parametrize_join_strategy
@pytest.mark.parametrize(
    "products", [PRODUCTS, LONG_CATALOGUE, []], ids=["odd", "long", "none"]
)
def test_products_are_counted_without_materializing_pairs(
    spark, records, products, limit
):
    counts_df = Catalogue(
        make_dataframe(spark, "products", products), limit
    ).with_count(records)
    assert collect_sorted_rows(counts_df, "id", "product_count") == [
        row[:2] for row in expected_advice(products)
    ]
    assert "product_id" not in get_query_plan(counts_df)


def test_large_catalogue_is_counted_in_one_pass_without_shuffle(spark, tmp_path):
    data_dir = write_tables(tmp_path, needs=[make_record(1)], products=LONG_CATALOGUE)
    plan_tree = get_query_plan(count_recommendations(spark, data_dir)).partition(
        "\n\n"
    )[0]
    assert plan_tree.count("ArrowEvalPython") == 1 and " Exchange" not in plan_tree


@pytest.mark.parametrize(
    "products",
    [
        [],
        [make_product(1, None, 1, 0.2)],
        [make_product(n, n - 2, 9 - n, n / 40) for n in range(40)],
    ],
    ids=["none", "one flag only", "too many flag values to broadcast"],
)
def test_advice_handles_edge_case_catalogues(spark, records, products):
    advice_df = Catalogue(make_dataframe(spark, "products", products)).advise(records)
    assert collect_sorted_rows(
        advice_df, "id", "product_count", "product_ids"
    ) == expected_advice(products)


def test_only_small_catalogues_are_broadcast(spark, records):
    products_df = make_dataframe(spark, "products", PRODUCTS)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_plan = get_query_plan(Catalogue(products_df).matches(records))
        shuffle_plan = get_query_plan(
            Catalogue(products_df, broadcast_limit=5).matches(records)
        )
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    assert "Broadcast" not in shuffle_plan and "CartesianProduct" not in shuffle_plan


def test_loader_rebuilds_catalogue_only_when_products_change(spark):
    products = [make_product(1, 1, 1, 0.5)]
    load_catalogue = make_catalogue_loader(
        lambda: make_dataframe(spark, "products", products)
    )
    initial_catalogue = load_catalogue()
    assert load_catalogue() is initial_catalogue
    products.append(make_product(2, 1, 1, 0.5))
    assert load_catalogue() is not initial_catalogue
