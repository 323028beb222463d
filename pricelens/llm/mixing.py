"""Mix sources to target weights by Poisson replication, with built-in functions only.

A source's repetition rate is the size that it should have over the size that it has. Each of its
documents is repeated a Poisson number of times with that mean. The number comes from a hash of the
document's ID, so no task needs to know about any other, and a retried task draws the same.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.corpus import text_or_empty
from pricelens.llm.steps import GROUP_ROWS, skew_join_groups, save, aggregate_groups
from pricelens.session import get_shuffle_partitions

# A double holds this many random bits.
_MANTISSA_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Per ``source``: its ``group_rows`` and ``size``, its ``target_weight`` and its ``rate``.

    ``weights`` are relative, and a source that they don't name gets none. Without them, a source
    weighs its size to the power ``1 / temperature``, which evens out large and small sources. The
    mix is to be ``epochs`` times the size of the corpus. ``size`` measures a document: by default
    its bytes and one for its end, ``lit(1)`` to mix by documents, or a column of token counts.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights not negative"
        )
    size = F.octet_length(text_or_empty()) + 1 if size is None else size
    total_size = F.sum(F.greatest(size, F.lit(0))).cast("double").alias("size")
    sources = save(aggregate_groups(docs, ["source"], total_size))

    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight = F.when(F.lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    weight = F.coalesce(F.when(F.col("size") > 0, weight), F.lit(0.0))
    all_weight, all_size = sources.agg(F.sum(weight), F.sum("size")).first()
    target = weight / (all_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(target * epochs * (all_size or 0.0), "size"), F.lit(0.0)
    )
    return sources.withColumns({"target_weight": target, "rate": rate})


def poisson_quantile(chance: Column, mean: Column) -> Column:
    """The smallest count whose cumulative probability exceeds ``chance``.

    Terms are kept as logarithms, since ``exp(-mean)`` is 0 for a large mean. The sum runs to where
    the rest of the distribution is below the precision of a double.
    """

    def state(log_term: Column, cumulative: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), cumulative.alias("sum"), count.alias("count")
        )

    def add_term(before: Column, count: Column) -> Column:
        log_term = before["log_term"] + F.log(mean / count)
        after = state(log_term, before["sum"] + F.exp(log_term), count)
        return F.when(before["sum"] > chance, before).otherwise(after)

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12))
    start = state(-mean, F.exp(-mean), F.lit(0).cast("bigint"))
    return F.aggregate(counts, start, add_term)["count"]


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """One row per drawn copy, in one random order over all partitions, given ``source_rates``.

    Returns the whole input row as the struct ``document``, so that no column can clash, and
    ``copy_no`` (from 1), ``n_copies``, ``target_weight``, ``rate`` and ``shuffle_key``, by which
    the rows ascend. The copies of a document are scattered independently.

    A null source is a source of its own. Null, empty and long texts are drawn like any other.
    Rows that share an ID get the same draws, and a row without an ID draws by its text. Such rows
    tie in ``shuffle_key``, and then ascend by their columns written as JSON, so the order never
    depends on how the input is partitioned. An empty table gives no rows.
    """
    identity = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    # A struct equals itself even if its field is null.
    source_key = F.struct("source").alias("source_key")
    rows = docs.select(
        F.struct("*").alias("document"), source_key, identity.alias("identity")
    )
    rates = rates.select(source_key, GROUP_ROWS, "target_weight", "rate")

    n_copies = poisson_quantile(_hash_to_uniform(F.col("identity")), F.col("rate"))
    shuffle_key = _hash_to_uniform(F.xxhash64("identity", "copy_index"))
    copies = (
        skew_join_groups(rows, rates, ["source_key"], "identity")
        .withColumn("n_copies", n_copies)
        .select(
            "*", F.posexplode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
        )
        .withColumnRenamed("pos", "copy_index")
        .select(
            "document",
            (F.col("copy_index") + 1).alias("copy_no"),
            "n_copies",
            "target_weight",
            "rate",
            shuffle_key.alias("shuffle_key"),
        )
    )
    # The keys are uniform, so equal ranges are equal shares and no pass is needed to sample them.
    partitions = get_shuffle_partitions(docs.sparkSession)
    partition = F.floor(F.col("shuffle_key") * partitions).cast("int")
    dealt = copies.repartitionById(partitions, partition)
    return dealt.sortWithinPartitions("shuffle_key", F.to_json("document"))


def mix_sources(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The shuffled mix with the columns of ``docs``. For ``targets``, see ``source_rates``."""
    return replicate(docs, compute_sampling_rates(docs, **targets), seed).select(
        "document.*"
    )


def _hash_to_uniform(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 up to, but not including, 1."""
    return F.shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )
