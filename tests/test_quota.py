"""Test quota admission against a sequential reference implementation."""

import random
from collections import Counter

import pytest

from riskdesk.operators import quota, skew
from riskdesk.operators.quota import (
    apply_quota,
    aggregate_client_demand,
    number_admitted_requests,
    filter_admitted,
)
from riskdesk.workspace import create_small_dataframe
from tests.comparison import collect_sorted_rows

QUOTA = 20
USAGE_BY_CLIENT = {1: 5, 2: QUOTA, 3: QUOTA + 9, 4: QUOTA - 1, None: 2, 99: 4}


def make_requests():
    """Build requests for a hot key, a null client ID, and clients just below, at and over the quota."""
    request_counts = {
        1: 400,
        None: 60,
        2: 3,
        3: 3,
        4: 3,
        5: QUOTA - 1,
        6: QUOTA,
        7: QUOTA + 1,
    }
    clients = [client for client, count in request_counts.items() for _ in range(count)]
    offsets = random.Random(0).sample(range(-(10**15), 10**15), len(clients))
    return list(zip(offsets, clients))


REQUESTS = make_requests()


@pytest.fixture
def requests(spark):
    return create_small_dataframe(spark, REQUESTS, "msg_offset long, client_id long")


@pytest.fixture
def demand(spark, requests):
    usage_df = create_small_dataframe(
        spark, list(USAGE_BY_CLIENT.items()), "client_id long, used long"
    )
    return aggregate_client_demand(requests, usage_df)


def expected_running_counts(prior_usage):
    """Yield each request's offset and its client's running count, including that request."""
    counts = Counter(prior_usage)
    for offset, client in sorted(REQUESTS):
        counts[client] += 1
        yield offset, counts[client]


def expected_decisions(limit, prior_usage=()):
    return [
        (offset, count <= limit)
        for offset, count in expected_running_counts(prior_usage)
    ]


@pytest.mark.parametrize("limit", [0, 1, QUOTA, 1000])
def test_admits_earliest_requests_per_client(requests, limit):
    assert collect_sorted_rows(
        apply_quota(requests, limit), "msg_offset", "admitted"
    ) == expected_decisions(limit)


def test_prior_usage_counts_towards_quota(requests, demand):
    decisions = apply_quota(requests, QUOTA, demand)
    assert collect_sorted_rows(
        decisions, "msg_offset", "admitted"
    ) == expected_decisions(QUOTA, USAGE_BY_CLIENT)


def test_request_numbering_continues_from_prior_usage(requests, demand):
    numbered = number_admitted_requests(
        filter_admitted(apply_quota(requests, QUOTA, demand)), demand
    )
    expected = [
        (offset, count)
        for offset, count in expected_running_counts(USAGE_BY_CLIENT)
        if count <= QUOTA
    ]
    assert collect_sorted_rows(numbered, "msg_offset", "request_no") == expected


@pytest.mark.parametrize("broadcast_rows", [2, 100], ids=["joined", "broadcast"])
def test_large_input_plan_produces_same_decisions(
    requests, demand, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(quota, "_REQUESTS_PER_TASK", 50)
    monkeypatch.setattr(quota, "_LANES_PER_MERGE", 3)
    decisions = apply_quota(requests, QUOTA, demand)
    assert collect_sorted_rows(
        decisions, "msg_offset", "admitted"
    ) == expected_decisions(QUOTA, USAGE_BY_CLIENT)


def test_rejects_negative_quota(requests):
    with pytest.raises(ValueError, match="negative"):
        apply_quota(requests, -1)
