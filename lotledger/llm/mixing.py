"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, repeated up to the epoch limit, and split into
blocks. Blocks are apportioned one shard at a time, which gives each shard an integer quota per source.
A seeded permutation then assigns each source's blocks to those quotas.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.execution import bisect_right_column, let, pack_row, materialize
from lotledger.operators.keyed import aggregate
from lotledger.operators.ordered import with_running_aggregates
from lotledger.sources.folder import create_local_dataframe

# Upper bound on sources * shards, which limits the quota table that is built in memory and broadcast.
MAX_QUOTAS = 2**22
MAX_BLOCK_WORDS = 2048

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Documents within a source are sorted by this hash, then by id.
_SAMPLING_HASH_SQL = "xxhash64(seed, id)"


def compute_capped_targets(
    weights: Sequence[float], caps: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a cap until no cap is exceeded."""
    targets = [Fraction(0)] * len(weights)
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), budget * positive_weights[source] / remaining_weight
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def allocate_sainte_lague(
    weights: Sequence[Fraction], total: int, caps: Sequence[int]
) -> list[int]:
    """Allocate each of ``total`` units to the source below its cap with the highest weight / (2 * allocated + 1).

    Ties go to the lowest index. Increasing ``total`` never reduces an allocation. All but the last few units are
    allocated in bulk: those whose quotients exceed a known upper bound on the divisor.
    """
    initial_scale = Fraction(max(total - len(weights), 0)) / (sum(weights) or 1)
    allocated = [
        min(cap, math.ceil(weight * initial_scale - Fraction(1, 2)))
        for weight, cap in zip(weights, caps)
    ]
    quotients = [
        (-Fraction(weight) / (2 * allocated[source] + 1), source)
        for source, weight in enumerate(weights)
        if weight
    ]
    heapq.heapify(quotients)
    remaining = total - sum(allocated)
    while remaining and quotients:
        _, source = heapq.heappop(quotients)
        if allocated[source] < caps[source]:
            allocated[source], remaining = allocated[source] + 1, remaining - 1
            heapq.heappush(
                quotients,
                (-Fraction(weights[source]) / (2 * allocated[source] + 1), source),
            )
    return allocated


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 40,
    block_words: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Plan a mix of ``share`` times the total word count, using each source for at most ``max_epochs`` epochs.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a list that is cycled over the
    sources in code point order, nulls last. Returns one row per input row with its id and source, ``size`` in words,
    ``source_size``, the source's ``target``, ``taken`` (its word count in the mix, including repeats), its
    ``first_shard``, ``pieces`` (the (shard, block, first_word, words) spans that make up ``taken``) and ``seed``.
    Each source's total is within about one block of its target. The default block size is derived from the smallest
    target and capped at MAX_BLOCK_WORDS. Smaller blocks only increase the cost of computing ``pieces``.

    Null or blank text has size 0 and no pieces; long text spans multiple blocks. Null is treated as a regular
    source, and rows with null or duplicate ids count as separate documents. Other columns are ignored.
    The result is deterministic.
    """
    if (
        share < 0
        or min(max_epochs, shards, 1 if block_words is None else block_words) < 1
        or not weights
    ):
        raise ValueError(
            "need weights, a share of 0 or more, and positive epochs, shards and block size"
        )
    columns = [
        *_document_key_columns(id_column, source_column),
        F.coalesce(F.regexp_count(text_column, F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        F.monotonically_increasing_id().alias("row_no"),
    ]
    document_sizes = materialize(documents.select(*columns)).withColumn(
        "seed", F.lit(int(seed))
    )
    plan = _plan_sources(
        document_sizes, weights, share, max_epochs, shards, block_words, seed
    )

    # JSON encoding gives the null source a non-null key. The row number only breaks ties between identical rows.
    hashed = document_sizes.selectExpr(
        "*", "to_json(array(source)) AS stream", f"{_SAMPLING_HASH_SQL} AS draw"
    )
    document_offsets = with_running_aggregates(
        hashed, ["stream"], ["draw", "id", "size", "row_no"], sums={"start": "size"}
    )
    planned = document_offsets.join(
        F.broadcast(plan), F.expr("source <=> planned_source")
    )
    return planned.select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        sum(
            F.greatest(_document_end_offset(start) - start, F.lit(0))
            for start in map(_document_start_offset, range(max_epochs))
        ).alias("taken"),
        F.col("source").alias(source_column),
        F.when(
            _document_start_offset(0) < _document_end_offset(_document_start_offset(0)),
            _shard_for_block(F.expr("start DIV block_words"), shards),
        ).alias("first_shard"),
        _document_block_overlaps(max_epochs, shards).alias("pieces"),
        "seed",
    )


def sample_documents(
    documents: DataFrame,
    mix: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate the ``documents`` used to plan ``mix`` as many times as it specifies, rounded to whole copies.

    A source's last epoch ends at a cutoff document in its seeded order. Rounding affects only that document, and all
    later ones get one fewer copy. One row per source is broadcast (bounded by MAX_QUOTAS), so no text is shuffled.

    Rows with null or blank text are dropped because they have no words. Rows with a null id are dropped because they
    have no unique sort position. Rows with the same source and id get the same number of copies.
    """
    planned = mix.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("of_source"),
        "seed",
        "size",
        "taken",
    )
    copies_sql = "int(round(sum(taken) / sum(size))) AS copies"
    copy_counts = aggregate(
        planned.filter("size > 0 AND id IS NOT NULL"),
        ["of_source", "seed", "id"],
        copies_sql,
    )
    sort_key_sql = f"struct({_SAMPLING_HASH_SQL} AS draw, id)"
    cutoffs = materialize(
        aggregate(
            copy_counts,
            ["of_source", "seed"],
            f"max(struct(copies, {sort_key_sql} AS place)) AS last_pass",
        )
    )

    non_blank = documents.filter(F.col(text_column).rlike(_WORD_PATTERN))
    rows = non_blank.select(
        *_document_key_columns(id_column, source_column), pack_row()
    ).filter("id IS NOT NULL")
    copies = F.expr(f"last_pass.copies - int({sort_key_sql} > last_pass.place)")
    return rows.join(F.broadcast(cutoffs), F.expr("source <=> of_source")).select(
        F.inline(F.array_repeat("row", copies))
    )


def _document_key_columns(id_column: str, source_column: str) -> list[Column]:
    return [
        F.col(id_column).cast("bigint").alias("id"),
        F.col(source_column).cast("string").alias("source"),
    ]


def _plan_sources(
    document_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float,
    max_epochs: int,
    shards: int,
    block_words: int | None,
    seed: int,
) -> DataFrame:
    """Build the plan with one row per source. ``quota_ends`` holds its cumulative block count through each shard."""
    max_sources = MAX_QUOTAS // shards
    sizes = dict(
        document_sizes.groupBy("source").agg(F.sum("size")).take(max_sources + 1)
    )
    if len(sizes) > max_sources:
        raise ValueError(
            f"{shards} shards allow {max_sources} sources at most; group the sources or use fewer shards"
        )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sources, cycle(weights)))
    )
    word_caps = [max_epochs * sizes[source] for source in sources]
    budget = Fraction(share) * sum(sizes.values())
    targets = compute_capped_targets(
        [source_weights.get(source, 0) for source in sources], word_caps, budget
    )

    block_size = block_words or _choose_block_size(targets)
    total_blocks = round(sum(targets) / block_size)
    block_caps = [-(-word_cap // block_size) for word_cap in word_caps]
    cumulative_quotas = [
        allocate_sainte_lague(targets, total_blocks * (shard + 1) // shards, block_caps)
        for shard in range(shards)
    ]
    permutations = [
        _choose_affine_permutation(count, random.Random(f"{seed}/{source!r}"))
        for source, count in zip(sources, cumulative_quotas[-1])
    ]
    return create_local_dataframe(
        document_sizes.sparkSession,
        """planned_source string, source_size bigint, target double, block_words bigint, blocks bigint,
           quota_ends array<bigint>, stride bigint, shift bigint""",
        planned_source=sources,
        source_size=[sizes[source] for source in sources],
        target=[float(target) for target in targets],
        block_words=[block_size] * len(sources),
        blocks=cumulative_quotas[-1],
        quota_ends=list(zip(*cumulative_quotas)),
        stride=[stride for stride, _ in permutations],
        shift=[shift for _, shift in permutations],
    )


def _choose_block_size(targets: Sequence[Fraction]) -> int:
    """Choose a block size of 1/256 of the smallest nonzero target, clamped to [1, MAX_BLOCK_WORDS]."""
    min_target = min((target for target in targets if target), default=0)
    return min(max(1, min_target // 256), MAX_BLOCK_WORDS)


def _choose_affine_permutation(count: int, rng: random.Random) -> tuple[int, int]:
    """Return a stride and shift such that (stride * n + shift) mod ``count`` permutes ``range(count)``."""
    # The product of the stride and a block index must fit in 63 bits.
    stride = rng.randrange(1, min(2**20, 2**61 // (count + 1)))
    while math.gcd(stride, max(count, 1)) > 1:
        stride += 1
    return stride, rng.randrange(max(count, 1))


def _document_start_offset(epoch: Column | int) -> Column:
    """Return the document's starting word offset within its source for the given epoch."""
    return F.col("start") + epoch * F.col("source_size")


def _document_end_offset(start: Column) -> Column:
    """Return the document's end offset, capped at the end of the source's last block."""
    return F.least(start + F.col("size"), F.col("blocks") * F.col("block_words"))


def _permute_block_index(block_index: Column) -> Column:
    return (block_index * F.col("stride") + F.col("shift")) % F.col("blocks")


def _shard_for_block(block_index: Column, shards: int) -> Column:
    """Return the shard assigned to the source block at ``block_index``."""
    return bisect_right_column(
        F.col("quota_ends"), _permute_block_index(block_index), shards
    )


def _document_block_overlaps(max_epochs: int, shards: int) -> Column:
    """Return the spans where a document overlaps its source's blocks, across all epochs."""
    block_words = F.col("block_words")

    def build_epoch_overlaps(start: Column) -> Column:
        end = _document_end_offset(start)

        def build_block_overlap(block_index: Column) -> Column:
            span_start = F.greatest(start, block_index * block_words)
            span_end = F.least(end, (block_index + 1) * block_words)
            return F.struct(
                _shard_for_block(block_index, shards).alias("shard"),
                _permute_block_index(block_index).alias("block"),
                (span_start - start).alias("first_word"),
                (span_end - span_start).alias("words"),
            )

        first_block, last_block = (
            F.call_function("div", offset, block_words) for offset in (start, end - 1)
        )
        return F.when(
            start < end,
            F.transform(F.sequence(first_block, last_block), build_block_overlap),
        ).otherwise(F.array())

    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    return F.flatten(
        F.transform(
            epochs,
            lambda epoch: let(_document_start_offset(epoch), build_epoch_overlaps),
        )
    )
