"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token appended per document. Start tokens pad
the context of the first words. The model is not pruned: it holds every n-gram in the training documents.

Counting takes one shuffle per order, from highest to lowest. Each task merges and writes one shard of n-grams, then
emits the suffix and context statistics needed by the next lower order. Shards are partitioned by the full n-gram and
all statistics are additive, so frequent words or contexts do not cause skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr

from pitchmart.llm import hash_arrays
from pitchmart.llm.arrays import lengths_to_offsets, ranges, segment_sums
from pitchmart.llm.ngrams import NGrams, ngram_keys
from pitchmart.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    apply_text_udf,
)
from pitchmart.llm.texts import Texts
from pitchmart.operators.ordering import number_rows
from pitchmart.sources import files
from pitchmart.sources.scratch import materialize_with_metrics, create_scratch_folder

# Sentinel word hashes for the start and end tokens.
START = np.uint64(1 << 32)
END = np.uint64(2 << 32)
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Below the highest order, each n-gram stores its continuation count and four context statistics over its successors'
# counts: their sum, the sum of those above 1, the number equal to 2, and the number above 2.
CONTEXT_WIDTH = 5
MANIFEST = "model.json"
BATCH_BYTES = 6 << 20


@dataclass(frozen=True)
class KneserNeyModel:
    """Metadata needed to read the hash arrays in ``folder``. Its size does not depend on the corpus.

    ``tag`` makes table names unique per model. ``discounts`` holds three values per order, and ``unigrams`` holds the
    four context statistics of the empty context.
    """

    folder: str
    tag: str
    shards: int
    train_tokens: int
    vocabulary_size: int
    discounts: Sequence[list[float]] = ()
    unigrams: Sequence[int] = ()

    def table(self, order: int) -> str:
        """Return the table path for an n-gram order. Order 0 is the vocabulary, with each word's count and rank."""
        return f"{self.folder}/order{order}-{self.tag}"

    def look_up_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count and 1-based rank. The start token has rank 0; unknown words share the last rank."""
        counts, ranks = hash_arrays.look_up(
            self.table(0), self.shards, ngram_keys([hashes]), 2
        )
        ranks[(counts == 0) & (hashes != START)] = self.vocabulary_size + 1
        return counts, hash_arrays.downcast(ranks.astype(np.uint64))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load a model saved by :func:`train_language_model`."""
        manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))
        return cls(**{**manifest, "folder": files.qualify_path(spark, folder)})


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_tokens: int = 750_000,
) -> KneserNeyModel:
    """Count all n-grams and save the model to a new, shared ``folder`` (default: an application-scoped scratch folder).

    A null or empty text contributes only its end token, and duplicate rows are all counted. With empty input, every
    token is out of vocabulary. ``shard_tokens`` bounds the data held per task and does not affect the scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = files.qualify_path(spark, folder or create_scratch_folder(spark, "model"))
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")

    word_counts = map_texts(texts, _count_words, "word long, count long", BATCH_BYTES)
    vocabulary, metrics = materialize_with_metrics(
        word_counts.groupBy("word").agg(F.sum("count").alias("count")),
        size="count(1)",
        tokens="coalesce(sum(count), 0)",
    )
    shards = max(
        metrics["tokens"] // shard_tokens + 1, spark.sparkContext.defaultParallelism
    )
    model = KneserNeyModel(
        folder, uuid4().hex, shards, metrics["tokens"], metrics["size"]
    )
    # Placeholder rows ensure that every shard gets a file, so a missing file is an error rather than a zero count.
    shard_placeholders = spark.range(shards).selectExpr("int(id) AS shard")

    def write_table(blocks: DataFrame, n: int, width: int) -> DataFrame:
        merge = partial(
            _merge_and_write_shard,
            folder=model.table(n),
            order=max(n, 1),
            width=width,
            shards=shards,
        )
        all_shards = blocks.unionByName(shard_placeholders, allowMissingColumns=True)
        return map_groups(
            all_shards,
            "shard",
            merge,
            "shard int, block binary, order int, figures array<long>",
        )

    ranked_words = number_rows(vocabulary, [desc("count"), "word"], "rank")
    word_blocks = map_batches(
        ranked_words, partial(_word_blocks, shards=shards), "shard int, block binary"
    )
    write_table(word_blocks, 0, 2).write.format("noop").mode("append").save()
    hash_arrays.distribute_shards(spark, model.table(0))

    blocks = map_texts(
        texts,
        partial(_ngram_blocks, order=order, model=model),
        "shard int, block binary",
        BATCH_BYTES,
    )
    for n in range(order, 0, -1):
        blocks = write_table(blocks, n, 1 if n == order else CONTEXT_WIDTH)
    stats_df = blocks.groupBy("order").agg(
        array(*[F.sum(col("figures")[i]) for i in range(6)])
    )
    stats_by_order = dict(stats_df.collect())

    total, n1, n2, *n3_plus_bins = stats_by_order[1]
    discounts = [
        estimate_discounts(*stats_by_order[n][1:5]) for n in range(1, order + 1)
    ]
    model = replace(
        model, discounts=discounts, unigrams=[total, total - n1, n2, sum(n3_plus_bins)]
    )
    files.create_text_file(spark, folder, MANIFEST, json.dumps(asdict(model)))
    return model


def score_documents(
    documents: DataFrame, model: KneserNeyModel, pseudo_count: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the whole text, with all unknown words mapped to one vocabulary
    entry. ``unigram_score`` is a unigram baseline with additive smoothing by ``pseudo_count``. A null or empty text has
    one token. Rows are scored independently, so null and duplicate IDs pass through. Other columns are ignored,
    regardless of name, and empty input returns no rows.
    """
    spark = documents.sparkSession
    for order in range(len(model.discounts) + 1):
        hash_arrays.distribute_shards(spark, model.table(order))
    score_fn = partial(_score_batch, model=model, pseudo_count=pseudo_count)
    scores = apply_text_udf(
        spark,
        score_fn,
        "n_tokens long, n_known long, unigram_score double, score double",
        4 << 20,
    )
    scored = documents.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    count_of_counts = [n1, n2, n3, n4]
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = [
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _Tokens:
    """A tokenized batch of texts, encoded as indices into its ``distinct`` word hashes and start/end tokens."""

    def __init__(self, texts: list[bytes], order: int):
        words = Texts(texts, lower=True).words()
        self.offsets = lengths_to_offsets(words.counts + 1)
        doc_starts = lengths_to_offsets(words.counts + order)[:-1] + order - 1
        self.places = ranges(doc_starts, words.counts + 1)
        padded_hashes = np.full(self.places[-1] + 1, START)
        padded_hashes[self.places] = np.insert(words.hashes, words.offsets[1:], END)
        self.numbers, self.distinct = pd.factorize(padded_hashes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        tokens = _Tokens(batch["text"].to_pylist(), order=1)
        yield {
            "word": tokens.distinct.view(np.int64),
            "count": np.bincount(tokens.numbers),
        }


def _word_blocks(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[Columns]:
    for batch in batches:
        word, count, rank = (
            batch[name].to_numpy() for name in ("word", "count", "rank")
        )
        yield NGrams([word.view(np.uint64)], [count, rank]).blocks(shards)


def _ngram_blocks(
    batches: Iterator[pa.RecordBatch], order: int, model: KneserNeyModel
) -> Iterator[Columns]:
    for batch in batches:
        tokens = _Tokens(batch["text"].to_pylist(), order)
        token_ranks = model.look_up_words(tokens.distinct)[1][tokens.numbers]
        words = [token_ranks[tokens.places - lag] for lag in reversed(range(order))]
        yield NGrams(words, [np.ones(len(tokens.places), np.uint8)]).blocks(
            model.shards
        )


def _merge_and_write_shard(
    group: pa.Table, folder: str, order: int, width: int, shards: int
) -> Columns:
    """Merge and write one shard. Return blocks for the next lower order and statistics for this and all higher orders.

    The statistics are the total count and the number of n-grams with counts of 1, 2, 3, 4 and 5+.
    """
    rows = group.to_pylist()
    keys, ngrams = NGrams.from_blocks(
        [row["block"] for row in rows if row["block"]], order, width
    ).merged()
    hash_arrays.write_shard(folder, rows[0]["shard"], keys, ngrams.counts)
    counts = ngrams.counts[0]
    stats = [
        int(counts.sum()),
        *np.bincount(np.minimum(counts, 5).astype(np.uint8), minlength=6)[1:].tolist(),
    ]
    output_rows = [{"shard": rows[0]["shard"], "order": order, "figures": stats}]
    output_rows += [row for row in rows if row.get("figures")]
    if order > 1:
        blocks = _next_order(ngrams).blocks(shards)
        output_rows += [
            {"shard": shard, "block": block}
            for shard, block in zip(blocks["shard"], blocks["block"])
        ]
    return {
        name: [row.get(name) for row in output_rows]
        for name in ("shard", "block", "order", "figures")
    }


def _next_order(ngrams: NGrams) -> NGrams:
    """Compute each n-gram's contribution to the statistics of its suffix and its context.

    The suffix of one n-gram is the context of the next, so context totals can be carried on the suffix records. Only
    the few n-grams that repeat or start a document need a separate context record.
    """
    words, (counts, *context_stats) = ngrams.words, ngrams.counts
    if context_stats:
        total, repeated_total, n2, n3_plus = context_stats
        suffix_totals = total - repeated_total + n2 + n3_plus
        is_doc_start = np.zeros(len(counts), bool)
    else:
        suffix_totals = counts
        is_doc_start = words[-2] == 0
    context_rows = np.flatnonzero((counts > 1) | is_doc_start)
    suffix_deltas = [counts > 0, suffix_totals, *[np.zeros(len(counts), np.uint8)] * 3]
    context_deltas = [
        0 * counts,
        counts * is_doc_start,
        counts * (counts > 1),
        counts == 2,
        counts > 2,
    ]
    return NGrams(
        [
            np.concatenate([suffix, context[context_rows]])
            for suffix, context in zip(words[1:], words)
        ],
        [
            np.concatenate([suffix, context[context_rows]])
            for suffix, context in zip(suffix_deltas, context_deltas)
        ],
    )


def _score_batch(
    texts: list[bytes], model: KneserNeyModel, pseudo_count: float
) -> Columns:
    order = len(model.discounts)
    vocab_size_with_unk = model.vocabulary_size + 1
    tokens = _Tokens(texts, order)
    (counts, ranks), word_ids = (
        model.look_up_words(tokens.distinct),
        tokens.numbers[tokens.places],
    )

    def lookup_stats(columns: list[np.ndarray]) -> np.ndarray:
        width = 1 if len(columns) == order else CONTEXT_WIDTH
        return hash_arrays.look_up(
            model.table(len(columns)), model.shards, ngram_keys(columns), width
        )

    # ``stats`` indexes one order's n-grams by first token; ``contexts`` has their totals and backoff mass for the next.
    stats = lookup_stats([ranks])
    empty_context = _context_totals_and_backoff_mass(
        np.array(model.unigrams, float)[:, None], model.discounts[0]
    )
    probability = _interpolate(
        stats[0], empty_context, model.discounts[0], 1 / vocab_size_with_unk
    )[word_ids]
    token_ranks = ranks[tokens.numbers]
    for n, discounts in enumerate(model.discounts[1:], 2):
        starts = tokens.places - n + 1
        contexts = _context_totals_and_backoff_mass(stats[1:], discounts).take(
            tokens.numbers[starts] if n == 2 else starts, axis=1
        )
        stats = lookup_stats(
            [token_ranks[i : len(token_ranks) - n + 1 + i] for i in range(n)]
        )
        probability = _interpolate(stats[0][starts], contexts, discounts, probability)

    unigram_log_probs = np.log10(
        (counts + pseudo_count)
        / (model.train_tokens + pseudo_count * vocab_size_with_unk)
    )
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": segment_sums((counts > 0)[word_ids], tokens.offsets),
        "unigram_score": segment_sums(
            unigram_log_probs[word_ids], tokens.offsets, np.float64
        ),
        "score": segment_sums(np.log10(probability), tokens.offsets, np.float64),
    }


def _context_totals_and_backoff_mass(
    context_stats: np.ndarray, discounts: list[float]
) -> np.ndarray:
    """Return each context's total successor count and the mass that discounting reserves for backoff."""
    total, repeated_total, n2, n3_plus = context_stats
    return np.stack(
        [
            total,
            discounts[0] * (total - repeated_total)
            + discounts[1] * n2
            + discounts[2] * n3_plus,
        ]
    )


def _interpolate(
    counts: np.ndarray, contexts: np.ndarray, discounts: list[float], lower_order_prob
) -> np.ndarray:
    """Interpolate discounted counts with the lower-order probability. Unseen contexts use only the lower order."""
    total, backoff_mass = contexts
    discounted = (
        counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.intp)]
    )
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_order_prob) / np.maximum(total, 1),
        lower_order_prob,
    )
