import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from deedflow.llm import documents, jobs, mixing
from deedflow.llm.mixing import LEVELS, Recipe
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def collect_budgets(
    spark, leaf_tokens: dict[tuple, int], recipe: Recipe
) -> dict[tuple, int]:
    rows = [(*leaf, tokens) for leaf, tokens in leaf_tokens.items()]
    leaves = spark.createDataFrame(
        rows, "domain string, lang string, source string, tokens bigint"
    )
    allocated = mixing.allocate_budgets(leaves, recipe)
    return {tuple(row[:3]): row.budget for row in allocated.collect()}


def reference_budgets(
    leaf_tokens: dict[tuple, int], budget: Fraction, recipe: Recipe, depth: int = 0
) -> dict:
    if depth == len(LEVELS):
        return dict.fromkeys(leaf_tokens, budget)
    children = defaultdict(dict)
    for leaf, tokens in leaf_tokens.items():
        children[leaf[depth]][leaf] = tokens
    weights = {
        name: Fraction(recipe.weights.get(LEVELS[depth], {}).get(name, 1))
        for name in children
    }
    capacity = {
        name: recipe.max_epochs * sum(subtree.values())
        for name, subtree in children.items()
    }
    allocated = dict.fromkeys(children, Fraction(0))
    while (remaining := budget - sum(allocated.values())) and (
        unsaturated := [name for name in allocated if allocated[name] < capacity[name]]
    ):
        per_weight = remaining / sum(map(weights.get, unsaturated))
        allocated |= {
            name: min(capacity[name], allocated[name] + per_weight * weights[name])
            for name in unsaturated
        }
    subtree_budgets = (
        reference_budgets(children[name], allocated[name], recipe, depth + 1)
        for name in children
    )
    return {
        leaf: leaf_budget
        for subtree in subtree_budgets
        for leaf, leaf_budget in subtree.items()
    }


def test_unused_budget_is_reallocated_to_siblings_before_ancestors(spark):
    leaf_tokens = {
        ("web", "en", "small"): 10,
        ("web", "en", "large"): 1_000,
        ("web", "de", "large"): 1_000,
        ("news", "en", "tiny"): 20,
        ("news", "de", "paper"): 1_000,
        ("books", "en", "shelf"): 100,
        ("books", "en", "banned"): 1_000,
    }
    recipe = Recipe(weights={"source": {"banned": 0}}, tokens=900, max_epochs=1)
    assert collect_budgets(spark, leaf_tokens, recipe) == dict(
        zip(leaf_tokens, [10, 190, 200, 20, 380, 100, 0])
    )


@pytest.mark.parametrize("share", [0.3, 1.7, 5])
def test_budgets_match_reference_and_preserve_token_total(spark, share):
    rng = random.Random(share)
    paths = (
        (rng.choice("abc"), rng.choice(["en", "de", None]), rng.choice("vwxyz"))
        for _ in range(40)
    )
    leaf_tokens = {path: rng.choice([1, 7, 300, 10**9]) for path in paths}
    leaf_tokens |= {("a", "en", f"host {n}"): rng.randint(1, 10**7) for n in range(500)}
    recipe = Recipe(
        weights={
            "domain": {"a": 5},
            "lang": {"en": 0.1},
            "source": {"x": 30, "y": 0.3},
        },
        share=share,
    )
    total = sum(leaf_tokens.values())
    actual = collect_budgets(spark, leaf_tokens, recipe)
    expected = reference_budgets(leaf_tokens, Fraction(round(share * total)), recipe)
    assert sum(actual.values()) == round(min(share, recipe.max_epochs) * total)
    assert all(
        abs(actual[leaf] - expected[leaf]) <= len(LEVELS) for leaf in leaf_tokens
    )


def test_each_leaf_fills_its_budget_in_seeded_order_per_epoch(spark, large_tables):
    rows = [
        (n, make_prose(n, 1 + n % 17), "en", "hot" if n % 10 else "rare")
        for n in range(600)
    ]
    docs = make_documents_df(spark, rows)
    recipe = Recipe(domains={"rare": "books"}, tokens=2_801, max_epochs=3, seed=5)
    sort_keys = docs.select(documents.document_key()).select(
        "document.doc_id", *(mixing.draw(5, lit(n)) for n in range(3))
    )
    sort_keys = {doc_id: by_epoch for doc_id, *by_epoch in sort_keys.collect()}

    plan = mixing.plan_mixture(docs, recipe)
    tokens_by_source = dict(plan.groupBy("source").sum("tokens_taken").collect())
    assert sorted(tokens_by_source.values()) == [1_400, 1_401]
    expected = Counter()
    for source, remaining in tokens_by_source.items():
        for epoch in range(3):
            for doc_id, text, *_ in sorted(
                (r for r in rows if r[3] == source),
                key=lambda r: sort_keys[r[0]][epoch],
            ):
                expected[doc_id, epoch, min(remaining, len(text.split()))] += (
                    remaining > 0
                )
                remaining -= len(text.split())
    assert row_multiset(plan, "document.doc_id", "epoch", "tokens_taken") == +expected
    assert row_multiset(
        mixing.plan_mixture(docs, replace(recipe, seed=6)), "document"
    ) != row_multiset(plan, "document")


def test_single_document_hosts_are_truncated_to_their_budgets(spark):
    texts = {n: f"\n {make_prose(n, 1_000)} " for n in range(50)}
    mixed = mixing.mix_documents(
        make_documents_df(
            spark, ((n, text, "en", f"host {n}") for n, text in texts.items())
        ),
        Recipe(tokens=5_000),
    )
    truncated = {n: "\n " + " ".join(text.split()[:100]) for n, text in texts.items()}
    assert row_multiset(mixed, "doc_id", "text", "n_chars") == Counter(
        (n, text, len(text)) for n, text in truncated.items()
    )


def test_job_fills_default_recipe_budgets(spark, extract):
    recipe = jobs.DEFAULT_RECIPE
    leaf_tokens = Counter()
    for row in documents.read_table(spark, extract, "documents").collect():
        leaf_tokens[recipe.domains.get(row.source, "web"), row.lang, row.source] += len(
            row.text.split()
        )
    expected = reference_budgets(
        leaf_tokens, Fraction(round(recipe.share * leaf_tokens.total())), recipe
    )
    actual = (
        jobs.mix_sources(spark, extract).groupBy(*LEVELS).sum("tokens_taken").collect()
    )
    assert sum(row[-1] for row in actual) == sum(expected.values())
    assert all(abs(row[-1] - expected[row[:-1]]) <= len(LEVELS) for row in actual)


def test_non_empty_edge_case_rows_are_sampled_once_per_epoch(spark):
    docs = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    non_empty_rows = row_multiset(
        docs.where("doc_id IS NULL OR doc_id NOT IN (9001, 9002, 9003)")
    )
    assert (
        row_multiset(mixing.mix_documents(docs, Recipe(share=10, max_epochs=2)))
        == non_empty_rows + non_empty_rows
    )


def test_empty_input_or_zero_budget(spark):
    assert mixing.mix_documents(make_documents_df(spark, []), Recipe()).collect() == []
    assert (
        mixing.plan_mixture(
            make_documents_df(spark, [(1, "a word")]), Recipe(tokens=0)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "fields",
    [{"weights": {"host": {}}}, {"weights": {"lang": {"en": -1}}}, {"share": -1}],
)
def test_rejects_invalid_recipe(fields):
    with pytest.raises(ValueError):
        Recipe(**fields)
