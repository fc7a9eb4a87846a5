import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_random_words
from tests.support import collect_as_dict
from touchline.llm import mixing
from touchline.llm.corpus import document_key

LEAVES = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 200),
    ("web", "de", "c", 1000),
    ("books", "en", "d", 1000),
]


@pytest.mark.parametrize(
    ("settings", "budgets"),
    [
        ({"total_tokens": 400}, {"a": 10, "b": 90, "c": 100, "d": 200}),
        ({"total_tokens": 1000}, {"a": 10, "b": 200, "c": 290, "d": 500}),
        (
            {"total_tokens": 1500, "domain_weights": {"web": 9}},
            {"a": 10, "b": 200, "c": 1000, "d": 290},
        ),
        (
            {"total_tokens": 10**9, "max_epochs": 3, "source_weights": {"c": 0}},
            {"a": 30, "b": 600, "c": 0, "d": 3000},
        ),
        ({"total_tokens": 7}, {"a": 1, "b": 0, "c": 2, "d": 4}),
    ],
    ids=[
        "sibling source",
        "sibling language",
        "sibling domain",
        "too little in all",
        "whole tokens",
    ],
)
def test_shortfall_is_reallocated_to_nearest_branch_with_capacity(
    spark, settings, budgets
):
    leaves_df = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, leaf_tokens long"
    )
    recipe = replace(mixing.MixtureRecipe(max_epochs=1), **settings)

    assert (
        collect_as_dict(mixing.allocate_budgets(leaves_df, recipe), "source", "budget")
        == budgets
    )


def compute_expected_budgets(budget, capacities, weights):
    """Allocate a budget by weighted water-filling in exact fractions, then round by largest remainder."""
    shares, pending = {}, sorted(name for name in capacities if capacities[name])
    while pending:
        rate = Fraction(budget - sum(shares.values())) / sum(
            Fraction(weights[name]) for name in pending
        )
        saturated = [
            name
            for name in pending
            if capacities[name] <= rate * Fraction(weights[name])
        ]
        shares |= {
            name: min(capacities[name], rate * Fraction(weights[name]))
            for name in saturated or pending
        }
        pending = [name for name in pending if name not in shares]
    rounded_up = sorted(shares, key=lambda name: (-(shares[name] % 1), name))[
        : budget - sum(map(int, shares.values()))
    ]
    return {
        name: int(shares.get(name, 0)) + (name in rounded_up) for name in capacities
    }


@pytest.mark.parametrize("seed", range(4))
def test_random_tree_budgets_match_hierarchical_water_filling(spark, seed):
    rng = random.Random(seed)
    weights = [
        {name: rng.uniform(0.1, 9) for name in names}
        for names in ("ABC", "defg", "hijkl")
    ]
    weights[seed % 3][min(weights[seed % 3])] = 0.0
    token_counts = {
        leaf: int(10 ** rng.uniform(0, 5))
        for leaf in product(*weights)
        if rng.random() < 0.6
    }
    leaf_capacities = {
        leaf: 2 * token_counts[leaf] * all(map(dict.get, weights, leaf))
        for leaf in token_counts
    }
    total_tokens = int(sum(leaf_capacities.values()) * [0.01, 0.3, 0.7, 0.98][seed])

    budgets = {(): total_tokens}
    for depth, level_weights in enumerate(weights):
        children = defaultdict(Counter)
        for leaf in token_counts:
            children[leaf[:depth]][leaf[depth]] += leaf_capacities[leaf]
        budgets = {
            (*parent, name): share
            for parent, capacities in children.items()
            for name, share in compute_expected_budgets(
                budgets[parent], capacities, level_weights
            ).items()
        }

    leaves_df = spark.createDataFrame(
        [(*leaf, count) for leaf, count in token_counts.items()],
        [*mixing.LEAF_KEY, "leaf_tokens"],
    )
    recipe = mixing.MixtureRecipe({}, *weights, total_tokens=total_tokens, max_epochs=2)
    assert (
        collect_as_dict(
            mixing.allocate_budgets(leaves_df, recipe), mixing.LEAF_KEY, "budget"
        )
        == budgets
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mixing.mix_documents(
            create_documents_df(spark, [], ", lang string, source string")
        ).collect()
        == []
    )


def test_each_leaf_selects_prefix_of_seeded_epoch_order(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            " ".join(generate_random_words(rng, rng.randint(1, 30))),
            rng.choice(["en", "en", "de", None]),
            source,
        )
        for doc_id, source in enumerate(
            rng.choices(["crawl", "blogs", "novels", None], [30, 2, 2, 1], k=700)
        )
    ]
    rows += [(*row, "en", "blogs") for row in EDGE_CASE_ROWS] + [
        (-1, "long " * 200_000, "fr", "novels")
    ]
    documents_df = create_documents_df(spark, rows, ", lang string, source string")
    domains = {"web": ["crawl", "blogs"]}
    recipe = mixing.MixtureRecipe(
        domains, {"web": 3}, {"en": 2.5}, total_tokens=9000, max_epochs=3, seed=5
    )
    selected = (
        mixing.select_mixture(documents_df, recipe).drop("key", "domain").collect()
    )

    assert sum(row.tokens_used for row in selected) == 9000
    assert (
        sum(row.tokens_used for row in selected if row.source in ("crawl", "blogs"))
        == 6750
    )
    assert {row.epoch for row in selected} == {0, 1, 2}

    budgets = Counter()
    offsets = defaultdict(int)
    expected = Counter()
    for row in selected:
        budgets[row.lang, row.source] += row.tokens_used
    epochs_df = documents_df.withColumn("epoch", F.explode(F.lit([0, 1, 2]))).fillna(
        "unknown", ["lang", "source"]
    )
    for row in epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(5), "epoch", document_key())
    ).collect():
        leaf = (row.lang, row.source)
        n_tokens = len((row.text or "").encode().split())
        if n_tokens and offsets[leaf] < budgets[leaf]:
            tokens_used = min(n_tokens, budgets[leaf] - offsets[leaf])
            expected[
                row.doc_id, *leaf, row.epoch, offsets[leaf], n_tokens, tokens_used
            ] += 1
        offsets[leaf] += n_tokens
    assert Counter(map(tuple, selected)) == expected


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        mixing.MixtureRecipe(language_weights={"en": -1})
