"""Mix sources to target weights using hash-threshold sampling.

A source's target consists of zero or more full passes plus a partial pass. The partial pass samples the documents whose
id hashes below a threshold. To find the threshold, sizes are summed by source and hash bucket, and only the bucket in
which the cumulative sum crosses the target is subdivided. Documents are never sorted, and applying the mix is just a
filter. Because all budgets use the same hash, the mixes are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.llm.corpus import word_count
from logstrata.llm.expressions import nested_literal
from logstrata.operators.lookup import lookup_join
from logstrata.operators.ordering import with_global_row_number
from logstrata.operators.relational import union_all
from logstrata.sources.scratch import Scratch, materialize

# A function that adds a ``weight`` column to a DataFrame of sources.
Weighting = Callable[[DataFrame], DataFrame]

_HASH_BITS, _BUCKET_BITS = 60, 10
_PLAN_KEY = ["source_key", "budget"]
_PLAN = [*_PLAN_KEY, "source_size", "target", "passes"]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")

    def with_weight(sources: DataFrame) -> DataFrame:
        configured_weight = nested_literal(dict(weights), "map<string, double>")[
            F.col("source")
        ]
        return sources.withColumn(
            "weight", F.coalesce(configured_weight, F.lit(float(default)))
        )

    return with_weight


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""
    if min(weights) < 0:
        raise ValueError("weights cannot be negative")

    def with_weight(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "place")
        return ranked.withColumn(
            "weight",
            nested_literal(list(weights), "array<double>")[
                (F.col("place") - 1) % len(weights)
            ],
        )

    return with_weight


class SourceMixer:
    """Compute the hash thresholds that sample documents (``doc_id``, ``source``, ``text``) to per-source targets.

    Each of ``budgets`` is a multiple of the corpus size and is allocated by weight. Targets are capped at ``max_passes``
    times the source size; the excess is redistributed to the other sources by weight. ``size`` defaults to the word
    count. Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as a separate source. A null or empty text has size 0 and is sampled by hash as usual; a
    source with only such texts is excluded. Rows with the same id each count toward the size and are sampled together;
    a row with a null id is hashed by its text. Other columns are ignored, and empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 2,
        size: Column | None = None,
        seed: int = 0,
    ):
        if not budgets or min(budgets) < 0 or max_passes < 1:
            raise ValueError(
                "a mix needs a budget that is not negative, and at least one pass"
            )
        self._docs = docs
        self._budgets = sorted({float(budget) for budget in budgets})
        doc_key = F.col("doc_id").cast("long"), F.when(
            F.isnull("doc_id"), F.col("text")
        )
        sampling_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *doc_key), 64 - _HASH_BITS
        )
        # Null-safe join key, so the null source matches like any other.
        source_key = F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        )
        self._identity = [source_key.alias("source_key"), sampling_hash.alias("hash")]
        size = (
            F.coalesce(word_count() if size is None else size, F.lit(0))
            .cast("long")
            .alias("size")
        )
        self._sizes = materialize(
            docs.select("doc_id", "source", size, *self._identity)
        )

        with Scratch(docs.sparkSession) as scratch:
            sources = self._sizes.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
            sources = weighting(scratch.store(sources))
            targets = union_all(
                *[_targets(sources, budget, max_passes) for budget in self._budgets]
            )
            self.thresholds = materialize(self._find_thresholds(scratch, targets))

    def report(self) -> DataFrame:
        """Return ``size``, the source's size and ``target``, ``taken`` and ``copies`` for each row and ``budget``."""
        joined = lookup_join(
            self._per_budget(self._sizes), self.thresholds, _PLAN_KEY
        ).withColumn("copies", _copy_count())
        sampled_size = (F.col("copies") * F.col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "source",
            "budget",
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the mix for a planned budget (default: the largest), with one unchanged row per sampled copy."""
        budget = self._budgets[-1] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(f"the mix was not planned for a budget of {budget}")
        rows = self._docs.select(F.struct("*").alias("row"), *self._identity)
        joined = lookup_join(
            rows,
            self.thresholds.filter(F.col("budget") == budget),
            ["source_key"],
            spread_by=["hash"],
        )
        return joined.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copy_count()))
        ).select("row.*")

    def _per_budget(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "budget", F.explode(nested_literal(self._budgets, "array<double>"))
        )

    def _find_thresholds(self, scratch: Scratch, targets: DataFrame) -> DataFrame:
        """Iteratively narrow the hash range that starts at ``threshold`` and must supply the ``missing`` size."""
        remaining = F.col("missing")
        bucket_size = F.col("mass")
        plan = targets.withColumns(
            {"threshold": F.lit(0).cast("long"), "open": remaining > 0}
        )
        resolved = []
        for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            plan, metrics = scratch.store_measured(
                plan, F.count_if("open").alias("open")
            )
            if not metrics["open"]:
                break
            resolved.append(plan.filter("NOT open"))
            rows_in_range = lookup_join(
                self._per_budget(self._sizes), plan.filter("open"), _PLAN_KEY
            ).filter(
                F.shiftright("hash", shift + _BUCKET_BITS)
                == F.shiftright("threshold", shift + _BUCKET_BITS)
            )
            bucket = F.shiftleft(F.shiftright("hash", shift), shift).alias("bucket")
            histogram = rows_in_range.groupBy(*_PLAN, "missing", bucket).agg(
                F.sum("size").alias("mass"),
                (F.min("hash") < F.max("hash")).alias("open"),
            )
            preceding_size = (
                F.sum(bucket_size).over(
                    Window.partitionBy(*_PLAN_KEY).orderBy("bucket")
                )
                - bucket_size
            )
            boundary = histogram.withColumn(
                "missing", remaining - preceding_size
            ).filter((remaining > 0) & (remaining <= bucket_size))
            # Include a single-document bucket if that brings the total closer to the target.
            offset = F.when(
                ~F.col("open") & (2 * remaining >= bucket_size), 1 << shift
            ).otherwise(0)
            plan = boundary.select(
                *_PLAN, "missing", "open", (F.col("bucket") + offset).alias("threshold")
            )
        return union_all(plan, *resolved).select(*_PLAN, "threshold")


def _targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Compute targets by water-filling: raise the size per unit weight until uncapped sources use the remaining budget."""
    size = F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_passes * size
        remaining_budget = budget * F.sum(size) - F.sum(
            F.when(is_capped, max_passes * size).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(weight * scale, (max_passes * size).cast("double"))
    passes = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    plan_columns = {
        "budget": F.lit(budget),
        "target": target,
        "passes": passes,
        "missing": target - passes * size,
    }
    return sources.withColumns(plan_columns).select(*_PLAN, "missing")


def _copy_count() -> Column:
    return (F.col("passes") + (F.col("hash") < F.col("threshold")).cast("int")).cast(
        "int"
    )
