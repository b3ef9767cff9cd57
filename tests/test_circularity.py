import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.helpers import to_multiset, run_sql
from tradeloom.operators.kernels import solve_max_circulation
from tradeloom.queries import product_loops


def is_balanced(flows):
    balances = Counter()
    for origin, destination, flow in flows:
        balances.update({origin: flow, destination: -flow})
    return not any(balances.values())


def has_augmenting_cycle(routes):
    """Return whether the residual graph (unused capacity forward, circular flow backward) has a positive-gain cycle."""
    residual_arcs = [(row.origin, row.destination, 1) for row in routes if row.net]
    residual_arcs += [
        (row.destination, row.origin, -1) for row in routes if row.circular
    ]
    gains = Counter()
    for _ in range(2 * len(routes) + 1):
        previous_gains = dict(gains)
        for tail, head, gain in residual_arcs:
            gains[head] = max(gains[head], gains[tail] + gain)
        if previous_gains == dict(gains):
            return False
    return True


@pytest.mark.parametrize("seed", range(20))
def test_max_circulation_matches_brute_force(seed):
    rng = random.Random(seed)
    pairs = rng.sample(
        [pair for pair in product("ABCD", repeat=2) if pair[0] != pair[1]], 7
    )
    routes = [(*pair, rng.randint(1, 3)) for pair in pairs]
    candidate_flows = product(*(range(capacity + 1) for _, _, capacity in routes))
    feasible_flows = {
        flows
        for flows in candidate_flows
        if is_balanced((*pair, flow) for pair, flow in zip(pairs, flows))
    }
    solution = tuple(solve_max_circulation(routes))
    assert solution in feasible_flows and sum(solution) == max(map(sum, feasible_flows))


@pytest.mark.parametrize("data", ["tiny_data", "awkward_data"])
def test_netting_preserves_balances_and_leaves_no_augmenting_cycle(
    request, spark, data
):
    data = request.getfixturevalue(data)
    rows = product_loops.net_circular_trade(spark, data).collect()
    routes_by_category = defaultdict(list)
    gross_sql = """SELECT product_category, origin, destination, sum(price) FROM (SELECT DISTINCT * FROM trades)
               WHERE product_category IS NOT NULL AND price > 0 AND origin <> destination GROUP BY ALL"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(run_sql(data, gross_sql))
    assert any(row.circular for row in rows)
    for row in rows:
        assert 0 <= row.circular == row.gross - row.net <= row.gross
        routes_by_category[row.product_category].append(row)
    for routes in routes_by_category.values():
        assert is_balanced(
            (row.origin, row.destination, row.circular) for row in routes
        )
        assert {row.category_circular for row in routes} == {
            sum(row.circular for row in routes)
        }
        assert not has_augmenting_cycle(routes)
