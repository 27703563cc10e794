"""Sample a corpus to match target mixture weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its budget among its children by weight. Budget beyond a
child's capacity is redistributed to its siblings, and to the parent's siblings only once those are all saturated. Each
leaf then samples documents epoch by epoch, in a separate seeded order per epoch, until it has exactly met its budget.

A null domain, language or source is a regular node with the default weight. Documents with no tokens are never sampled.
Duplicate rows count as separate documents and are adjacent in every epoch; other ties are broken by id. Long texts are
counted in full, other columns are preserved, and an empty corpus or a budget of 0 produces no rows.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    floor,
    format_string,
    least,
    length,
    lit,
    regexp_substr,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from deedflow.llm import documents
from deedflow.scaling import running
from deedflow.scaling.joins import lookup, salted_lookup
from deedflow.sources.scratch import materialize, materialize_and_count
from deedflow.tables import union_all

LEVELS = ("domain", "lang", "source")

# Decimal weights sum exactly, regardless of summation order or the number of tasks.
_WEIGHT_TYPE = "decimal(24, 12)"


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration. ``weights`` holds each level's node weights relative to their siblings (default 1).

    ``domains`` maps a source to its domain. The budget is ``tokens`` if set, otherwise ``share`` times the corpus token
    count. No document is sampled more than ``max_epochs`` times, so a larger budget is capped at the available tokens.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown_levels := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"weights are given by {LEVELS}, not by {sorted(unknown_levels)}"
            )
        weights = (
            weight for level in self.weights.values() for weight in level.values()
        )
        if not all(
            0 <= value < math.inf
            for value in (self.tokens or 0, self.share, self.max_epochs, *weights)
        ):
            raise ValueError(
                "weights, budget and epochs must be finite and not negative"
            )


def allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add an integer token ``budget`` to each ``(domain, lang, source, tokens)`` leaf."""
    weights = {f"{level}_weight": _weight(level, recipe) for level in LEVELS}
    has_positive_weights = least(*weights) > 0
    capacity = when(has_positive_weights, col("tokens") * recipe.max_epochs)
    leaves = materialize(leaves.withColumns(weights).withColumn("capacity", capacity))
    nodes = _nodes(leaves.where("capacity > 0"))

    total_budget = (
        bround(F.sum("tokens") * recipe.share)
        if recipe.tokens is None
        else lit(recipe.tokens)
    )
    budgets = leaves.agg(_path(0), total_budget.cast("bigint"))
    for _ in LEVELS:
        budgets = materialize(
            _split_budget(
                lookup(
                    nodes, budgets.toDF("parent", "parent_budget"), "parent", "inner"
                )
            )
        )
    budgeted = leaves.withColumn("node", _path(len(LEVELS))).join(
        budgets, "node", "left"
    )
    return budgeted.select(
        *LEVELS, "tokens", coalesce("budget", lit(0)).alias("budget")
    )


def plan_mixture(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return ``(document, domain, lang, source, epoch, n_tokens, tokens_taken)`` for each time a document is sampled.

    ``n_tokens`` is the token count expression and defaults to the word count. ``tokens_taken`` is smaller only for a
    leaf's last document, which is truncated to fit the budget. Epochs are numbered from 0.
    """
    return _plan_epochs(_with_token_counts(docs, recipe, n_tokens), recipe)


def first_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` after its first ``count`` words."""
    return regexp_substr(
        text, format_string(rf"\A(?:[\x20\x09-\x0D]*+{documents.WORD}+){{%d}}+", count)
    )


def mix_documents(
    docs: DataFrame,
    recipe: Recipe,
    n_tokens: Column | None = None,
    truncate: Callable[[Column, Column], Column] = first_words,
) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled, so that every leaf meets its budget exactly.

    A document that overruns its leaf's budget is shortened by ``truncate``, which takes the text and a token count in
    the same units as ``n_tokens``. Rows with the same id, text, language and source are represented by an arbitrary one.
    """

    def build_join_key(document: Column | str) -> Column:
        return struct(
            document, *(xxhash64(col(level).cast("string")) for level in LEVELS[1:])
        ).alias("key")

    token_counts = _with_token_counts(docs, recipe, n_tokens)
    tokens_taken = col("tokens_taken")
    sample_counts = union_all(_plan_epochs(token_counts, recipe), token_counts).groupBy(
        build_join_key("document")
    )
    sample_counts = sample_counts.agg(
        F.count("epoch").alias("times"),
        F.min(when(tokens_taken < col("n_tokens"), tokens_taken)).alias("cut_to"),
        (count_if(col("epoch").isNull()) > 1).alias("repeated"),
    )
    sampled_keys, n_duplicate_keys = materialize_and_count(
        sample_counts.where("times > 0"), col("repeated")
    )

    keyed_rows = docs.select(
        build_join_key(documents.document_key()), struct("*").alias("row")
    )
    selected_rows = keyed_rows.join(
        sampled_keys.where("NOT repeated").hint("shuffle_hash"), "key"
    )
    if n_duplicate_keys:
        duplicate_rows = keyed_rows.join(
            documents.broadcast_if_small(sampled_keys.where("repeated")), "key"
        )
        selected_rows = selected_rows.union(duplicate_rows.dropDuplicates(["key"]))
    samples = selected_rows.withColumn("reading", explode(sequence(lit(1), "times")))
    text_to_truncate = when(
        (col("reading") == col("times")) & col("cut_to").isNotNull(),
        documents.text("row.text"),
    )
    return documents.unpack_rows(
        samples, coalesce(truncate(text_to_truncate, col("cut_to")), "row.text")
    )


def with_training_order(mixed: DataFrame, seed: int) -> tuple[DataFrame, list[Column]]:
    """Add ``epoch`` to the output of ``mix_documents`` and return it with the sort keys for training.

    Assumes the mixture was built from distinct documents. Epochs are consecutive and shuffled independently, which
    spaces out repeated samples of a document.
    """
    doc_window = Window.partitionBy(coalesce("doc_id", xxhash64("text"))).orderBy(
        desc(length("text")), "text"
    )
    with_epoch = mixed.withColumn("epoch", row_number().over(doc_window) - 1)
    return with_epoch, [
        col("epoch"),
        draw(seed, col("epoch"), documents.document_key()),
    ]


def _with_token_counts(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None
) -> DataFrame:
    n_tokens = size(documents.words(documents.text())) if n_tokens is None else n_tokens
    domain = _map_lookup(recipe.domains, "source", recipe.default_domain)
    leaf_cols = [
        domain.alias("domain"),
        *(col(level).cast("string").alias(level) for level in LEVELS[1:]),
    ]
    token_counts = docs.select(
        documents.document_key(), *leaf_cols, n_tokens.cast("bigint").alias("n_tokens")
    )
    return materialize(token_counts).where("n_tokens > 0")


def _plan_epochs(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    budgets = allocate_budgets(
        token_counts.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), recipe
    )
    budgets = budgets.where("budget > 0").select(
        _path(len(LEVELS)).alias("leaf"),
        expr("budget div tokens").cast("int").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("rest"),
    )
    token_counts = token_counts.withColumn("leaf", _path(len(LEVELS)))
    budgeted = salted_lookup(
        token_counts, materialize(budgets), "leaf", "inner", "document"
    )

    # Full epochs include every document, so only the final partial epoch needs sorting.
    sort_keys = [
        draw(recipe.seed, col("full_epochs")),
        coalesce("document.doc_id", lit(0)),
        "document.text_hash",
    ]
    with_offsets = running.running(
        budgeted, ["leaf"], sort_keys, end=running.total(col("n_tokens"))
    )
    last_epoch_tokens = least("n_tokens", col("rest") - col("end") + col("n_tokens"))
    tokens_taken = when(col("epoch") < col("full_epochs"), col("n_tokens")).otherwise(
        last_epoch_tokens
    )
    samples = with_offsets.withColumn("epoch", explode(sequence(lit(0), "full_epochs")))
    samples = samples.select(
        "document", *LEVELS, "epoch", "n_tokens", tokens_taken.alias("tokens_taken")
    )
    return samples.where("tokens_taken > 0")


def draw(seed: int, epoch: Column, document: Column | str = "document") -> Column:
    """Return a document's seeded pseudorandom sort key within an epoch."""
    return xxhash64(lit(seed), epoch, document)


def _map_lookup(mapping: Mapping[str, object], column: str, default: object) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(map_col[col(column).cast("string")], lit(default))


def _weight(level: str, recipe: Recipe) -> Column:
    weights = {
        name: float(weight) for name, weight in recipe.weights.get(level, {}).items()
    }
    return _map_lookup(weights, level, 1.0).cast(_WEIGHT_TYPE)


def _path(depth: int) -> Column:
    """Return the path that identifies a leaf's ancestor at ``depth``; the root has depth 0."""
    return (
        to_json(struct(*LEVELS[:depth]), {"ignoreNullFields": "false"})
        if depth
        else lit("")
    )


def _nodes(leaves: DataFrame) -> DataFrame:
    """Return all non-root nodes, each with the cumulative capacity and weight of the siblings that saturate before it.

    Fan-out is unbounded (e.g. one child per web host), so siblings are not placed in a single window partition.
    """
    capacity = col("capacity")
    weight = col("weight")
    nodes_by_level = (
        leaves.groupBy(
            _path(depth).alias("parent"), _path(depth + 1).alias("node")
        ).agg(
            F.sum(capacity).alias("capacity"), F.max(f"{level}_weight").alias("weight")
        )
        for depth, level in enumerate(LEVELS)
    )
    nodes = materialize(union_all(*nodes_by_level))
    prefix_sums = {
        f"{name}_before": running.total(col(name)).before()
        for name in ("capacity", "weight")
    }
    with_prefix_sums = running.running(
        nodes,
        ["parent"],
        [capacity / weight.cast("double"), xxhash64("node")],
        **prefix_sums,
    )
    weight_totals = nodes.groupBy("parent").agg(F.sum(weight).alias("family_weight"))
    return materialize(
        lookup(with_prefix_sums.fillna(0, list(prefix_sums)), weight_totals, "parent")
    )


def _split_budget(nodes: DataFrame) -> DataFrame:
    """Allocate each node's ``budget`` by water-filling: its weighted share of the parent's, capped at its capacity.

    In saturation order, a node is saturated if its share of the budget left by earlier siblings reaches its capacity.
    Unsaturated nodes split the remainder, with rounding applied to cumulative allocations so that no tokens are lost.
    """
    weight = col("weight")
    capacity = col("capacity")
    weight_before = col("weight_before")
    remaining_budget = col("parent_budget") - col("capacity_before")

    def weight_fraction(partial_weight: Column, excluded_weight: Column) -> Column:
        return partial_weight.cast("double") / (
            col("family_weight") - excluded_weight
        ).cast("double")

    def cumulative_allocation(running_weight: Column) -> Column:
        saturated_weight = col("full_weight")
        return floor(
            col("rest")
            * weight_fraction(running_weight - saturated_weight, saturated_weight)
            + 0.5
        )

    unsaturated = nodes.where(
        remaining_budget * weight_fraction(weight, weight_before) < capacity
    )
    remainders = unsaturated.groupBy("parent").agg(
        F.max(remaining_budget).alias("rest"), F.min(weight_before).alias("full_weight")
    )
    share = when(
        weight_before >= col("full_weight"),
        cumulative_allocation(weight_before + weight)
        - cumulative_allocation(weight_before),
    )
    return lookup(nodes, remainders, "parent").select(
        "node", least(share, capacity).alias("budget")
    )
