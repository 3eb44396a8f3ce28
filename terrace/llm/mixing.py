"""Mix sources according to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per allowed epoch. An entry's virtual
finish time is the source's cumulative word count, including that entry, divided by the source's
target. All entries are range-sorted by finish time and truncated at the budget, so any contiguous
segment of the mix has approximately the overall source proportions.

Only keys and sizes are sorted. Running totals are computed over range partitions and the join with
the targets is salted, so no source has to fit in one task and the number of sources can be large.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote_all
from terrace.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    deduplicate_by_key,
    unique_column_name,
    text_or_empty,
    word_count,
)
from terrace.llm.workspace import Store, workspace
from terrace.operators.ordered import RANGE_BUCKET, with_running_totals
from terrace.operators.skew import salted_join
from terrace.sources.scratch import materialize


@dataclass(frozen=True)
class MixPlan:
    """The document selection and ordering for a source mix.

    ``members`` contains every input row with its ``size`` and its source's ``source_size`` and
    ``target``. ``queue`` contains each occurrence of a row in the mix, with its ``epoch`` and its
    ``position``, the word offset from the start of the mix.
    """

    members: DataFrame
    queue: DataFrame

    def accounts(self) -> DataFrame:
        """Return each input row's ``doc_id``, sizes, target, words used (``taken``) and source."""
        occurrence_counts = self.queue.groupBy("row").count()
        words_used = (F.coalesce("count", F.lit(0)) * F.col("size")).alias("taken")
        return self.members.join(occurrence_counts, "row", "left").select(
            f"{DOCUMENT_KEY_COLUMN}.page.doc_id",
            "size",
            "source_size",
            "target",
            words_used,
            "flow.source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return a row of ``docs`` per planned occurrence. Sort by ``position`` for the mix order.

        ``epoch`` and ``position`` overwrite existing columns with those names. Rows with the same
        id, text and source are all represented by one of those rows.
        """
        join_key = unique_column_name(docs, DOCUMENT_KEY_COLUMN)
        occurrences = self.queue.select(
            F.col(DOCUMENT_KEY_COLUMN).alias(join_key), "epoch", "position"
        )
        # Nest the caller's columns in a struct to avoid name collisions in the join.
        input_row = F.struct(*quote_all(docs.columns)).alias("row")
        unique_docs = deduplicate_by_key(
            docs, _member_key(), occurrences, join_key
        ).select(join_key, input_row)
        output_row = F.col("row")
        for name in ("epoch", "position"):
            output_row = output_row.withField(name, F.col(name))
        return (
            salted_join(occurrences, unique_docs, [join_key], "inner")
            .select(output_row.alias("row"))
            .select("row.*")
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling over ``weights`` in source order, nulls last."""
    sources = docs.select("source", F.lit(1).alias("one")).distinct()
    with workspace(docs.sparkSession, "weights") as store:
        ranked = _with_running_totals(
            sources, [F.isnull("source"), F.col("source")], {"one": []}, store
        )
        weight = F.array(*map(F.lit, weights))[
            (F.col("one_before") % len(weights)).cast("int")
        ]
        return materialize(ranked.select("source", weight.alias("weight")), "weights")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs`` using ``weights`` (source, weight).

    Each document is used at most ``max_epochs`` times. Any resulting shortfall in a source is
    redistributed to the others by weight. Documents are never truncated and the budget is never
    exceeded. The result is deterministic for a given input and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute no documents,
    and a source listed more than once uses its maximum weight. Null and empty texts have size 0
    and are never selected. Duplicate rows count as separate documents.
    """
    source_key = F.struct(F.col("source").alias("source")).alias("flow")
    with workspace(docs.sparkSession, "mix") as store:
        doc_sizes = docs.select(
            _member_key().alias(DOCUMENT_KEY_COLUMN),
            source_key,
            word_count(text_or_empty()).alias("size"),
        )
        doc_sizes = store(doc_sizes.withColumn("row", F.monotonically_increasing_id()))
        word_budget = budget * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
        max_weight = F.max(F.col("weight").cast("double")).alias("weight")
        sources = doc_sizes.groupBy("flow").agg(F.sum("size").alias("source_size"))
        sources = store(
            sources.join(weights.groupBy(source_key).agg(max_weight), "flow", "left")
        )
        targets = _allocate_targets(sources, word_budget, max_epochs, store)
        members = materialize(
            salted_join(doc_sizes, targets, ["flow"], "inner"), "mix-members"
        )
        return MixPlan(
            members,
            materialize(
                _build_queue(members, word_budget, max_epochs, seed, store), "mix"
            ),
        )


def _member_key() -> Column:
    return F.struct(document_key().alias("page"), F.col("source").alias("source"))


def _allocate_targets(
    sources: DataFrame, word_budget: float, max_epochs: int, store: Store
) -> DataFrame:
    """Allocate ``word_budget`` by weight, capping each source at its supply (water-filling).

    As the fill level (words per unit of weight) rises, sources are exhausted in order of
    supply / weight. Each position in that order gives a candidate level, assuming all earlier
    sources are exhausted. The actual level is the maximum candidate.
    """
    supply = max_epochs * F.col("source_size")
    weight = F.col("weight")
    weighted_sources = sources.filter(weight > 0).withColumn("supply", supply)
    exhaustion_order = [supply / weight, F.col("flow")]
    ranked = _with_running_totals(
        weighted_sources, exhaustion_order, {"supply": [], "weight": []}, store
    )
    candidate_level = F.try_divide(
        word_budget - F.col("supply_before"), F.expr("weight_total - weight_before")
    )
    fill_level = ranked.agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.when(
        weight > 0, F.least(supply.cast("double"), fill_level * weight)
    ).otherwise(0.0)
    return sources.select("flow", "source_size", target.alias("target"))


def _build_queue(
    members: DataFrame, word_budget: float, max_epochs: int, seed: int, store: Store
) -> DataFrame:
    columns = [DOCUMENT_KEY_COLUMN, "row", "size", "epoch"]
    entries = members.filter("size > 0 AND target > 0")
    entries = entries.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    )
    shuffled_order = [
        F.col("flow"),
        F.col("epoch"),
        F.xxhash64(F.lit(seed), "epoch", DOCUMENT_KEY_COLUMN),
        F.col("row"),
    ]
    source_queues = _with_running_totals(
        entries, shuffled_order, {"size": ["flow"]}, store
    )
    finish_time = F.col("size_so_far") / F.col("target")
    scheduled_entries = store(
        source_queues.select(*columns, "flow", finish_time.alias("finish"))
    )
    merged_queue = _with_running_totals(
        scheduled_entries, [F.col("finish"), F.col("flow")], {"size": []}, store
    )
    within_budget = merged_queue.filter(F.col("size_so_far") <= word_budget)
    return within_budget.select(
        *columns, "finish", F.col("size_before").alias("position")
    )


def _with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_specs: dict[str, list[str]],
    store: Store,
) -> DataFrame:
    """Add running totals. Range partitions are materialized because their bounds are sampled."""
    keyed_df = df.withColumn(
        "order", F.struct(*[c.alias(f"by{n}") for n, c in enumerate(order_by)])
    )
    partitioned_df = store(
        keyed_df.repartitionByRange("order").withColumn(
            RANGE_BUCKET, F.spark_partition_id()
        )
    )
    return with_running_totals(partitioned_df, "order", sum_specs)
