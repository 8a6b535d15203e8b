"""Compare renewal lineage with a reference traversal of each policy's prior-policy chain."""

import random

from lagbook.operators.renewals import CYCLE_SENTINEL, renewal_lineage
from tests.support import assert_same_rows


def traverse_renewal_chain(prior_ids, policy_id):
    path = []
    while policy_id not in path:
        path.append(policy_id)
        if prior_ids[policy_id] not in prior_ids:
            return policy_id, len(path) - 1
        policy_id = prior_ids[policy_id]
    return min(path[path.index(policy_id) :]), CYCLE_SENTINEL


def test_lineage_handles_long_chains_cycles_and_high_fan_out(make_book):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    prior_ids = dict(zip(chain, [None, *chain]))
    # A 37-node cycle, entered from a chain of lower IDs that decrease with distance from the cycle.
    prior_ids |= {policy_id: policy_id + 1 for policy_id in range(1, 100)} | {100: 64}
    prior_ids |= dict.fromkeys(range(2000, 2400), chain[150])
    prior_ids |= {
        policy_id: rng.randrange(3000, 3210) for policy_id in range(3000, 3200)
    }
    prior_ids |= {
        policy_id: rng.randrange(4000, 4200) for policy_id in range(4000, 4200)
    }
    book = make_book(
        policies=[
            (policy_id, None, None, None, prior_ids[policy_id])
            for policy_id in prior_ids
        ]
    )
    expected = [
        (policy_id, *traverse_renewal_chain(prior_ids, policy_id))
        for policy_id in prior_ids
    ]
    assert_same_rows(renewal_lineage(book["policies"]).collect(), expected)
