"""Data mixing: sample sources to target weights over a domain > language > source hierarchy.

The token budget is allocated top-down by weight. A branch's capacity is its token count times the
maximum number of epochs. Any shortfall is redistributed to its siblings, and to its parent's
siblings only once those are exhausted, so an undersized source is compensated for within its own
language before that language's share is reduced. Each leaf then samples its documents in a new
seeded order every epoch until it reaches its budget.

Tokens are whitespace-delimited words. No Python runs on the executors.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.skew import salted_join
from touchline.llm.corpus import DOCUMENTS_SCHEMA, WORD_PATTERN, document_key
from touchline.sources.folders import checkpoint_and_clean_shuffle

LEAF_KEY = ["domain", "lang", "source"]

# Fallback branch name for a null language or source, and for the domain of unlisted sources.
UNKNOWN = "unknown"

# Approximate maximum number of documents per slice when computing an epoch's cumulative token count.
SLICE_DOCUMENTS = 50_000
MIN_SLICES = 256


@dataclass(frozen=True)
class MixtureRecipe:
    """Data mixture configuration. Weights are relative among siblings and default to 1; 0 excludes a branch.

    If ``total_tokens`` is None, the budget is the corpus's total token count.
    """

    domain_sources: dict[str, list[str]] = field(default_factory=dict)
    domain_weights: dict[str, float] = field(default_factory=dict)
    language_weights: dict[str, float] = field(default_factory=dict)
    source_weights: dict[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            *self.domain_weights.values(),
            *self.language_weights.values(),
            *self.source_weights.values(),
        ]
        if (
            min(weights, default=0) < 0
            or self.max_epochs < 1
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "Weights and total_tokens must not be negative, and max_epochs must be at least 1."
            )


PRETRAINING_RECIPE = MixtureRecipe(
    domain_sources={
        "web": [f"src{source_id}" for source_id in range(0, 10)],
        "books": [f"src{source_id}" for source_id in range(10, 16)],
        "news": [f"src{source_id}" for source_id in range(16, 20)],
    },
    domain_weights={"web": 5, "books": 3, "news": 2},
    language_weights={"en": 2, "de": 1, "es": 1, "fr": 1},
)


def mix_sources(
    spark: SparkSession, data_dir: str, recipe: MixtureRecipe = PRETRAINING_RECIPE
) -> DataFrame:
    """List the documents sampled for the mixture, with their epoch and the number of tokens used."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    return select_mixture(documents, recipe).drop("key")


def mix_documents(
    documents: DataFrame, recipe: MixtureRecipe = PRETRAINING_RECIPE
) -> DataFrame:
    """Join the full ``text`` onto the ``select_mixture`` rows; consumers should truncate to ``tokens_used``.

    Other document columns are dropped.
    """
    texts = documents.select(document_key().alias("key"), "text").distinct()
    selected = checkpoint_and_clean_shuffle(select_mixture(documents, recipe))
    return salted_join(selected, texts, ["key"], "token_offset").drop("key")


def select_mixture(documents: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Return one row for each time a document is sampled.

    ``token_offset`` is the document's start in its leaf's token stream across epochs. ``tokens_used``
    equals ``n_tokens``, except for the one document truncated by a leaf's budget. Documents with no
    tokens are skipped. Duplicate rows count as separate documents and are sampled consecutively;
    other ordering ties within an epoch are broken by ID. Empty input gives empty output.
    """
    source_to_domain = {
        source: domain
        for domain, sources in recipe.domain_sources.items()
        for source in sources
    }
    token_counts = checkpoint_and_clean_shuffle(
        documents.select(
            document_key().alias("key"),
            _map_with_default(source_to_domain, "source", UNKNOWN).alias("domain"),
            "lang",
            "source",
            F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
            .cast("long")
            .alias("n_tokens"),
        )
        .fillna(UNKNOWN, LEAF_KEY)
        .groupBy("key", *LEAF_KEY, "n_tokens")
        .agg(F.count("*").alias("copies"), F.sum("n_tokens").alias("tokens"))
    ).filter(F.col("tokens") > 0)
    leaves = token_counts.groupBy(*LEAF_KEY).agg(
        F.sum("tokens").alias("leaf_tokens"), F.count("*").alias("leaf_documents")
    )
    budgets = allocate_budgets(leaves, recipe).filter(F.col("budget") > 0).checkpoint()

    # "draw" is a document's seeded sort key within the epoch. Slices are ranges of that key, so a large
    # leaf's cumulative token count is the slice's start offset plus the cumulative count within the slice.
    last_epoch = F.floor((F.col("budget") - 1) / F.col("leaf_tokens")).cast("int")
    n_slices = F.greatest(
        F.ceil(F.col("leaf_documents") / SLICE_DOCUMENTS), F.lit(MIN_SLICES)
    )
    epoch_documents = (
        salted_join(token_counts, budgets, LEAF_KEY, "key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(recipe.seed), "epoch", "key"))
        .withColumn("slice", F.floor(F.col("draw") / 2.0**64 * n_slices))
        .checkpoint()
    )
    slice_key = [*LEAF_KEY, "epoch", "slice"]
    tokens = F.col("tokens")
    slice_start = (
        F.sum(tokens).over(Window.partitionBy(*LEAF_KEY).orderBy("epoch", "slice"))
        - tokens
    )
    slice_offsets = (
        epoch_documents.groupBy(*slice_key)
        .agg(F.sum(tokens).alias("tokens"))
        .select(*slice_key, slice_start.alias("start"))
    )
    start_offset = (
        F.col("start")
        + F.sum(tokens).over(Window.partitionBy(*slice_key).orderBy("draw", "key"))
        - tokens
    )
    max_offset = F.least(F.col("start") + tokens, F.col("budget")) - 1
    return (
        epoch_documents.join(slice_offsets, slice_key)
        .withColumn("start", start_offset)
        .filter(F.col("start") < F.col("budget"))
        .withColumn(
            "token_offset", F.explode(F.sequence("start", max_offset, "n_tokens"))
        )
        .withColumn(
            "tokens_used", F.least("n_tokens", F.col("budget") - F.col("token_offset"))
        )
        .select(
            "key.doc_id",
            "key",
            *LEAF_KEY,
            "epoch",
            "token_offset",
            "n_tokens",
            "tokens_used",
        )
    )


def allocate_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add an integer token ``budget`` to each leaf, given one row per leaf with its ``leaf_tokens``.

    Budgets sum to the recipe's total, capped at the tree's total capacity.
    Rounding ties between siblings are broken by name.
    """
    weights = {
        "domain": _map_with_default(recipe.domain_weights, "domain", 1.0),
        "lang": _map_with_default(recipe.language_weights, "lang", 1.0),
        "source": _map_with_default(recipe.source_weights, "source", 1.0),
    }
    capacity = F.col("capacity")
    weight = F.col("weight")
    budget = F.col("budget")
    is_included = F.least(*weights.values()) > 0
    tree = checkpoint_and_clean_shuffle(
        leaves.withColumns(
            {
                "root": F.lit(0),
                "capacity": F.when(
                    is_included, F.col("leaf_tokens") * recipe.max_epochs
                ).otherwise(0),
            }
        )
    )
    target_tokens = (
        F.sum("leaf_tokens")
        if recipe.total_tokens is None
        else F.lit(recipe.total_tokens)
    )
    budgets = tree.groupBy("root").agg(
        F.least(target_tokens, F.sum(capacity)).alias("budget")
    )

    for depth, level in enumerate(LEAF_KEY):
        parent_key = ["root", *LEAF_KEY[:depth]]
        sibling_window = Window.partitionBy(*parent_key)
        saturation_window = sibling_window.orderBy(capacity / weight, level)
        reverse_saturation_window = sibling_window.orderBy(
            F.desc(capacity / weight), F.desc(level)
        )
        # Water-filling: if the siblings that saturate earlier use their full capacity, the rest split the
        # remaining budget at this many tokens per unit of weight. The actual rate is the maximum of these.
        remaining_budget = budget - (F.sum(capacity).over(saturation_window) - capacity)
        rate = remaining_budget / F.sum(weight).over(reverse_saturation_window)
        share = F.least(capacity, F.max("rate").over(sibling_window) * weight)
        # Distribute the tokens lost to rounding down using the largest remainder method.
        floored_share = F.floor("share")
        remainder_rank = F.row_number().over(
            sibling_window.orderBy(
                floored_share >= capacity, floored_share - F.col("share"), level
            )
        )
        rounds_up = remainder_rank <= budget - F.sum(floored_share).over(sibling_window)
        budgets = (
            tree.filter(capacity > 0)
            .groupBy(*parent_key, level)
            .agg(F.sum(capacity).alias("capacity"))
            .join(budgets, parent_key)
            .withColumn("weight", weights[level])
            .withColumn("rate", rate)
            .withColumn("share", share)
            .select(
                *parent_key,
                level,
                (floored_share + rounds_up.cast("long")).alias("budget"),
            )
        )
    return tree.join(budgets, ["root", *LEAF_KEY], "left").select(
        *leaves.columns, F.zeroifnull(budget).alias("budget")
    )


def _map_with_default(mapping: dict, col_name: str, default: str | float) -> Column:
    """Look up a column's value in ``mapping``, falling back to ``default``."""
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*(F.lit(part) for pair in mapping.items() for part in pair))
    return F.coalesce(F.try_element_at(lookup, F.col(col_name)), F.lit(default))
