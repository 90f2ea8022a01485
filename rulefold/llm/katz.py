"""Score texts under a Katz backoff n-gram model with Good-Turing discounts.

    P(w | h) = d(c) * c / total(h)     if the n-gram ``h w`` was seen c > 0 times
             = backoff(h) * P(w | h')  otherwise, where h' is h without its first word

No n-grams are pruned, and each context's probabilities sum to exactly one. Texts are tokenized on
ASCII whitespace, with A to Z lowercased and one end-of-text token appended. Words and n-grams are
identified by 63-bit and 64-bit hashes, respectively.

N-grams are hash-partitioned by their last two words into shards of roughly equal size, so a single
shuffle co-locates a token with everything its backoff recursion needs. To handle skew, a frequent
word's successors are split across shards, and a shard with a hot n-gram is replicated for scoring.
Only a bounded list of frequent words is broadcast; other words are joined, with the same result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.folder import Folder
from rulefold.llm import katz_tasks as tasks
from rulefold.llm.corpus import select_id_and_text, materialize_step
from rulefold.llm.katz_tasks import END, START, ModelShape
from rulefold.llm.tally import PartitionedTallies, shuffle_tallies
from rulefold.operators.relational import join_totals, union_all
from rulefold.session import release

_NULL_ID = -(1 << 63)
_PARTS_PER_SHARD = 8
_SHARDS_PER_FILE = 4
_MAX_COPIED_SHARDS = 1 << 16
_DOCS_PER_PART = 20_000

_SHARD_SCHEMA = (
    "shard bigint, tokens bigint, ngrams array<binary>, low_counts array<array<bigint>>"
)
_CONTEXT_SCHEMA = """shard bigint, context bigint, parent bigint, seen double, freed double,
    lower double, rare_words array<bigint>"""
_SUMS_SCHEMA = """doc_id bigint, word bigint, tokens double, lacking double, score double,
    base_score double"""


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model.

    Attributes:
        shape: Model dimensions and discount factors.
        words: The count of each word.
        shards: One row per shard, with its n-gram counts and context backoff weights.
        shared_contexts: Backoff weights that any shard may need: those of words whose successors
            are split across shards (always frequent words) and those of start-of-text contexts.
    """

    shape: ModelShape
    words: DataFrame
    shards: DataFrame
    shared_contexts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with its log10 probability ``score`` and ``perplexity``.

        ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``base_score`` is
        the log10 probability under a baseline unigram model with add-0.5 smoothing.

        A null or empty text consists of the end-of-text token only. Rows with the same id,
        including null, are aggregated into one document. Other columns are ignored, and empty
        input produces empty output.
        """
        shape = self.shape
        sc = docs.sparkSession.sparkContext
        texts = select_id_and_text(docs).withColumn(
            "doc_id", F.coalesce("doc_id", F.lit(_NULL_ID))
        )
        frequent_words = _broadcast_frequent_words(self.words, shape)
        shared_backoffs = sc.broadcast(
            _collect_as_series(self.shared_contexts, "context", "backoff")
        )
        num_doc_partitions = docs.count() // _DOCS_PER_PART + 1

        # At most _MAX_COPIED_SHARDS shards can reach this replication threshold.
        tokens_per_replica = (
            max(2 * shape.tokens // shape.shards, shape.tokens // _MAX_COPIED_SHARDS)
            + 1
        )
        shards = self.shards.withColumn(
            "copies", F.expr(f"tokens div {tokens_per_replica} + 1")
        )
        replica_counts = sc.broadcast(
            _collect_as_series(shards.where("copies > 1"), "shard", "copies")
        )
        partitions_expr = (
            f"transform(sequence(0, copies - 1), copy -> shard + {shape.shards} * copy)"
        )
        replicas = shards.selectExpr(
            f"explode({partitions_expr}) AS part", "ngrams", "contexts"
        )

        def route_tokens(batches: Iterator[pa.RecordBatch]) -> PartitionedTallies:
            return tasks.route_tokens_to_shards(
                batches, shape, frequent_words.value, replica_counts.value
            )

        def score_tokens(batches: Iterator[pa.RecordBatch]) -> PartitionedTallies:
            return tasks.score_tokens(
                batches,
                shape,
                frequent_words.value,
                shared_backoffs.value,
                num_doc_partitions,
            )

        colocated = union_all(
            [replicas, shuffle_tallies(texts, route_tokens, shape.shards)]
        ).repartition("part")
        colocated = colocated.sortWithinPartitions("part", F.col("cell").isNotNull())
        scores = shuffle_tallies(colocated, score_tokens, num_doc_partitions).groupBy(
            "part"
        )
        partial_scores = materialize_step(
            scores.applyInArrow(tasks.sum_scores, _SUMS_SCHEMA)
        )
        frequent_scores = partial_scores.where("word = 0").withColumn(
            "known", F.col("tokens")
        )
        return (
            union_all(
                [
                    frequent_scores,
                    self._with_rare_words(partial_scores.where("word != 0")),
                ]
            )
            .groupBy(F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"))
            .agg(
                F.sum("tokens").cast("bigint").alias("n_tokens"),
                F.sum("known").cast("bigint").alias("n_known"),
                F.sum("base_score").alias("base_score"),
                F.sum("score").alias("score"),
            )
            .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory, writing ``shape.json`` last as the success marker."""
        self.words.write.parquet(f"{path}/words")
        self.shards.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(
            f"{path}/shards"
        )
        self.shared_contexts.write.parquet(f"{path}/shared_contexts")
        folder = Folder(self.words.sparkSession, path)
        folder.publish_text("shape.json", json.dumps(asdict(self.shape)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        shape = ModelShape(**json.loads(Folder(spark, path).read_text("shape.json")))
        table_names = ("words", "shards", "shared_contexts")
        return cls(
            shape, *(spark.read.parquet(f"{path}/{name}") for name in table_names)
        )

    def _with_rare_words(self, partial_scores: DataFrame) -> DataFrame:
        """Join word counts to complete the scores of tokens whose word was not broadcast."""
        shape = self.shape
        count = F.col("count")
        tokens = F.col("tokens")
        known_probability = _discounted_count(shape) / shape.unigram_total
        probability = F.coalesce(known_probability, F.lit(shape.unknown_probability))
        smoothed_probability = (
            F.coalesce(count, F.lit(0)) + 0.5
        ) / shape.smoothed_total
        return partial_scores.join(self.words, "word", "left").select(
            "doc_id",
            "tokens",
            F.when(count > 0, tokens).otherwise(0).alias("known"),
            (F.col("score") + F.col("lacking") * F.log10(probability)).alias("score"),
            (tokens * F.log10(smoothed_probability)).alias("base_score"),
        )


def train(
    docs: DataFrame,
    order: int = 2,
    max_discounted: int = 5,
    unseen_words: int = 1,
    shard_tokens: int = 1_500_000,
    max_frequent_words: int = 1 << 20,
) -> KatzModel:
    """Count the n-grams in ``docs``, including duplicate rows, and compute the backoff weights.

    Empty input gives an empty vocabulary, with all probability mass assigned to unseen words.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns. Null text is treated as empty.
        order: Maximum n-gram length, at least 2.
        max_discounted: Counts above this threshold are not discounted.
        unseen_words: Number of out-of-vocabulary words that share the reserved probability mass.
            1 gives the usual single unknown token; higher values penalize gibberish.
        shard_tokens: Training tokens per shard, which bounds task memory. Does not affect scores.
        max_frequent_words: Maximum number of words to broadcast. Does not affect scores.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of 2 or more")
    texts = select_id_and_text(docs).select("text")
    word_counts = materialize_step(
        texts.mapInArrow(tasks.count_words, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    base_shape = _compute_model_shape(
        word_counts,
        order,
        max_discounted,
        unseen_words,
        shard_tokens,
        max_frequent_words,
    )
    frequent_words = _broadcast_frequent_words(word_counts, base_shape)

    def merge_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield tasks.merge_ngrams(key[0].as_py(), batches, max_discounted + 1)

    ngrams = materialize_step(
        shuffle_tallies(
            texts,
            lambda batches: tasks.count_ngrams(
                batches, base_shape, frequent_words.value
            ),
            base_shape.shards,
        )
        .groupBy("part")
        .applyInArrow(merge_shard, _SHARD_SCHEMA),
        maxRecordsPerFile=_SHARDS_PER_FILE,
    )
    counts_of_counts = [
        F.array(
            *[
                F.sum(F.col("low_counts")[n][count])
                for count in range(max_discounted + 2)
            ]
        )
        for n in range(order - 1)
    ]
    discounts = [
        compute_katz_discounts([n or 0 for n in histogram])
        for histogram in ngrams.agg(*counts_of_counts).first()
    ]
    shape = replace(base_shape, discounts=[*base_shape.discounts, *discounts])

    context_sums = materialize_step(
        ngrams.select("shard", "ngrams").mapInArrow(
            lambda batches: tasks.sum_contexts(batches, shape, frequent_words.value),
            _CONTEXT_SCHEMA,
        )
    )
    weights = materialize_step(
        _compute_backoff_weights(context_sums, word_counts, shape)
    )
    is_shared = F.expr(f"parent IS NULL AND seen >= {shape.part_tokens}")
    is_shared |= F.col("context").isin(
        tasks.get_initial_contexts(order, frequent_words.value)
    )
    shared_contexts = materialize_step(
        weights.where(is_shared).select("context", "backoff")
    )
    contexts = (
        context_sums.select("shard", "context")
        .join(weights, "context")
        .withColumn("backoff", F.when(is_shared, 0.0).otherwise(F.col("backoff")))
        .groupBy("shard")
        .agg(F.collect_list(F.struct("context", "total", "backoff")).alias("contexts"))
    )
    shards = materialize_step(
        ngrams.drop("low_counts").join(contexts.hint("merge"), "shard"),
        maxRecordsPerFile=_SHARDS_PER_FILE,
    )
    release(ngrams, context_sums, weights)
    frequent_words.destroy()
    return KatzModel(shape, word_counts, shards, shared_contexts)


def compute_katz_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Compute the Katz discount factor for each count from 0 to k + 1, given counts of counts.

    A count stays undiscounted where the Good-Turing estimate gives no factor between 0 and 1, as
    happens in tiny or heavily duplicated corpora.
    """
    min_undiscounted = len(counts_of_counts) - 1
    factors = [1.0] * len(counts_of_counts)
    if counts_of_counts[1] > min_undiscounted * counts_of_counts[min_undiscounted]:
        correction = (
            min_undiscounted * counts_of_counts[min_undiscounted] / counts_of_counts[1]
        )
        for count in range(1, min_undiscounted):
            ratio = (
                (count + 1)
                * counts_of_counts[count + 1]
                / (count * counts_of_counts[count] or math.inf)
            )
            if correction < ratio < 1:
                factors[count] = (ratio - correction) / (1 - correction)
    return factors


def _compute_model_shape(
    word_counts: DataFrame,
    order: int,
    max_discounted: int,
    unseen_words: int,
    shard_tokens: int,
    max_frequent_words: int,
) -> ModelShape:
    """Derive the model shape from word counts, collected as a histogram of under 100 buckets."""
    min_undiscounted = max_discounted + 1
    power_of_two = "shiftleft(1L, length(bin(count)) - 1)"
    bucket_expr = f"if(count <= {min_undiscounted}, count, greatest({min_undiscounted + 1}, {power_of_two})) AS lowest"
    buckets = (
        word_counts.groupBy(F.expr(bucket_expr))
        .agg(
            F.count("*").alias("words"),
            F.sum("count").alias("tokens"),
            F.expr(f"sum(if(word = {END}, count, 0)) AS texts"),
        )
        .collect()
    )
    histogram = {bucket.lowest: bucket.words for bucket in buckets}
    num_tokens = sum(bucket.tokens for bucket in buckets)
    valid_thresholds = [
        a
        for a in histogram
        if sum(histogram[b] for b in histogram if b >= a) <= max_frequent_words
    ]
    frequent_count = min(valid_thresholds, default=num_tokens + 1)
    discounts = compute_katz_discounts(
        [histogram.get(count, 0) for count in range(min_undiscounted + 1)]
    )
    reserved_mass = sum(
        count * histogram.get(count, 0) * (1 - d) for count, d in enumerate(discounts)
    )
    total = num_tokens if reserved_mass else num_tokens + 1
    return ModelShape(
        order=order,
        shards=num_tokens // shard_tokens + 1,
        part_tokens=max(shard_tokens // _PARTS_PER_SHARD, frequent_count),
        frequent_count=frequent_count,
        texts=sum(bucket.texts for bucket in buckets),
        tokens=num_tokens,
        distinct_tokens=sum(histogram.values()),
        discounts=[discounts],
        unigram_total=total,
        unknown_probability=(reserved_mass or 1) / total / unseen_words,
    )


def _compute_backoff_weights(
    context_sums: DataFrame, word_counts: DataFrame, shape: ModelShape
) -> DataFrame:
    """Return each ``context`` with its ``total`` and its log10 ``backoff`` weight.

    The weight is the probability mass reserved for unseen successors, divided by their mass at the
    next lower order. If discounting reserves no mass, a pseudocount of one is reserved instead.
    """
    rare_successors = context_sums.select(
        "context", F.explode("rare_words").alias("word")
    ).join(word_counts, "word")
    rare_successors = rare_successors.select(
        "context", _discounted_count(shape).alias("lower")
    )
    contexts = (
        union_all([context_sums.drop("shard", "rare_words"), rare_successors])
        .groupBy("context")
        .agg(
            F.max("parent").alias("parent"),
            F.sum("seen").alias("seen"),
            F.expr("sum(seen) + if(sum(freed) = 0, 1, 0) AS total"),
            F.expr("if(sum(freed) = 0, 1, sum(freed)) AS kept"),
            F.sum("lower").alias("lower"),
        )
        .where("seen > 0")
    )
    with_parent_totals = contexts.where("parent IS NULL").withColumn(
        "below", F.lit(shape.unigram_total)
    )
    if shape.order > 2:
        parent_totals = contexts.selectExpr("context AS parent", "total AS below")
        higher_order = join_totals(
            contexts.where("parent IS NOT NULL"), parent_totals, ["parent"]
        )
        with_parent_totals = with_parent_totals.unionByName(higher_order)
    backoff_expr = "log10(kept / total * below / (below - lower)) AS backoff"
    return with_parent_totals.selectExpr(
        "context", "parent", "seen", "total", backoff_expr
    )


def _discounted_count(shape: ModelShape) -> Column:
    factors = shape.discounts[0]
    index = F.least("count", F.lit(len(factors) - 1)).cast("int")
    return F.col("count") * F.get(F.lit(factors), index)


def _broadcast_frequent_words(word_counts: DataFrame, shape: ModelShape) -> Broadcast:
    """Broadcast the counts of the start token and frequent words by key, most frequent first."""
    counts = _collect_as_series(
        word_counts.where(F.col("count") >= shape.frequent_count), "word", "count"
    )
    counts = pd.concat([pd.Series({START: shape.texts}), counts]).sort_index()
    ranked = counts.sort_values(ascending=False, kind="stable")
    return word_counts.sparkSession.sparkContext.broadcast(ranked)


def _collect_as_series(df: DataFrame, key_col: str, value_col: str) -> pd.Series:
    table = df.select(key_col, value_col).toArrow()
    return pd.Series(table[value_col].to_numpy(), table[key_col].to_numpy())
