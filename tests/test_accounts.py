import datetime
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, count, islice, pairwise
from random import Random

import pytest

from fillflow import joins
from fillflow.operators import mirrors
from fillflow.operators.graph import connected_components
from fillflow.operators.lineage import lineage_pnl
from fillflow.schemas import INPUT_TABLE_SCHEMAS
from fillflow.sources.scratch import materialize
from tests.builders import make_timestamp, make_fill, create_fills_df, create_dataframe
from tests.compare import assert_rows_equal


def create_marked_fills_df(spark, marks_by_account):
    rows = [
        make_fill(
            make_timestamp("10:00")
            + datetime.timedelta(seconds=mark, microseconds=account),
            "Buy",
            1,
            account=account,
        )
        for account, marks in marks_by_account.items()
        for mark in marks
    ]
    return create_fills_df(spark, rows)


@pytest.mark.parametrize(
    "rule", [mirrors.DEFAULT_RULE, mirrors.LinkRule(2, Fraction(3, 5))]
)
def test_mirrored_pairs_match_brute_force(spark, monkeypatch, rule):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(mirrors, "_REACHES_PER_BLOCK", 1)
    rng = Random(4)
    marks = {
        account: set(rng.sample(range(45), rng.randint(1, 30))) for account in range(80)
    }
    marks |= {80 + i: marks[i % 4] | {100 + i} for i in range(14)}
    expected = []
    for a, b in combinations(marks, 2):
        shared_count = len(marks[a] & marks[b])
        union_count = len(marks[a] | marks[b])
        if (
            shared_count >= rule.min_shared
            and Fraction(shared_count, union_count) >= rule.min_similarity
        ):
            expected.append(
                (
                    a,
                    b,
                    shared_count,
                    len(marks[a]),
                    len(marks[b]),
                    1,
                    shared_count / union_count,
                )
            )
    assert_rows_equal(
        mirrors.find_mirrored_pairs(create_marked_fills_df(spark, marks), rule),
        expected,
    )


def test_finds_pairs_at_threshold_regardless_of_shared_mark_position(spark):
    """Single-mark filler accounts control each mark's frequency and thus its sort position."""
    rng = Random(8)
    marks = defaultdict(set)
    expected = []
    mark_ids = count()
    filler_account_ids = count(10_000)
    for a in range(0, 120, 2):
        shared_count = rng.choice([5, 6, 11])
        accounts_per_mark = [{a, a + 1}] * shared_count
        # Insert unshared marks in runs just long enough to prevent a signature match.
        for start in range(0, 2 * shared_count, 11):
            unshared_run = [
                {a + rng.choice([0, a % 4 // 2])}
                for _ in range(min(11, 2 * shared_count - start))
            ]
            position = rng.choice([0, start + start // 11 + 1])
            accounts_per_mark[position:position] = unshared_run
        for position, accounts in enumerate(accounts_per_mark):
            mark = next(mark_ids)
            for account in [
                *accounts,
                *islice(filler_account_ids, position + 2 - len(accounts)),
            ]:
                marks[account].add(mark)
        expected.append((a, a + 1, shared_count, 1 / 3))
    pairs_df = mirrors.find_mirrored_pairs(create_marked_fills_df(spark, marks))
    assert_rows_equal(
        pairs_df.select("account_a", "account_b", "shared_marks", "similarity"),
        expected,
    )


@pytest.mark.parametrize("accounts", [250, 500])
def test_dense_fills_without_mirroring_yield_few_candidate_pairs(
    spark, monkeypatch, accounts
):
    rng = Random(9)
    join_candidates = mirrors._meetings
    candidate_counts = []

    def join_and_count_candidates(*args):
        pairs_df = materialize(join_candidates(*args))
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(mirrors, "_meetings", join_and_count_candidates)
    marks = {account: rng.sample(range(1000), 100) for account in range(accounts)}
    assert mirrors.find_mirrored_pairs(create_marked_fills_df(spark, marks)).isEmpty()
    assert candidate_counts[0] <= 10 * accounts


def test_groups_many_identical_accounts_without_pairwise_join(spark):
    num_identical = 20_000
    marks = {account: range(6) for account in range(num_identical)} | {
        num_identical: range(1, 9)
    }
    groups_df = mirrors.find_mirrored_groups(create_marked_fills_df(spark, marks))
    expected = [(0, num_identical + 1, num_identical, num_identical + 1)]
    assert_rows_equal(
        groups_df.groupBy("group_id", "group_size", "link_count").count(), expected
    )


def test_connected_components_handles_long_chain_cycle_and_self_loop(spark):
    chain = Random(5).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *pairwise([403, 401, 402, 400, 403]),
        (401, 403),
        (500, 500),
    ]
    result_df = connected_components(
        create_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges), "a", "b"
    )
    assert_rows_equal(
        result_df,
        [*((n, 0) for n in chain), *((n, 400) for n in range(400, 404)), (500, 500)],
    )


def test_lineage_resolves_long_chain_and_returns_null_for_cycles(spark):
    predecessors = {account_id: account_id - 1 for account_id in range(150)} | {
        200: 201,
        201: 202,
        202: 200,
        203: 202,
    }
    accounts = [
        (account_id, None, None, None, None, predecessor_id)
        for account_id, predecessor_id in predecessors.items()
    ]
    fills_df = create_fills_df(
        spark,
        [make_fill("10:00", "Buy", 1, pnl=3, fees=1, account=n) for n in predecessors],
    )
    assert_rows_equal(
        lineage_pnl(
            create_dataframe(spark, INPUT_TABLE_SCHEMAS["accounts"], accounts), fills_df
        ),
        [
            (n, 0, n, 2, 2 * n + 2) if n < 150 else (n, None, None, 2, None)
            for n in predecessors
        ],
    )
