"""Detect benchmark items in training documents using suffix arrays, and remove the contaminated documents.

Each task splits its documents into shards, builds a suffix array per shard and searches it for every suffix of the
benchmark. The documents are never shuffled. Words are runs of letters, digits and non-ASCII characters, with A to Z
lower-cased, so matching ignores ASCII case, whitespace and punctuation.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pitchmart.llm.arrays import to_struct_list_array
from pitchmart.llm.suffix_array import SuffixArray
from pitchmart.llm.tasks import ROW_BYTES, Columns, text_bytes, apply_text_udf
from pitchmart.llm.texts import ALPHANUMERIC, Texts
from pitchmart.sources.scratch import materialize

WINDOW = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 32 << 20


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    threshold_pct: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``n_hit`` and ``contaminated`` for each input row.

    ``matches`` lists every maximal exact match with a benchmark item that spans at least ``window`` words, or all of a
    shorter item. Each match has ``word``, ``length``, ``start`` and ``end`` (both in code points), ``item_id`` and
    ``item_word``. ``n_hit`` counts the words covered by any match. A row is contaminated when matches cover at least
    ``threshold_pct`` percent of its words.

    Rows are evaluated independently and never split, so null and duplicate ids pass through, and a text longer than
    ``shard_bytes`` gets its own shard. Null and empty texts in either input have no words and never match. Benchmark
    items are deduplicated, and items with a null id match normally. The benchmark's size is computed so that it can be
    broadcast in blocks of about ``block_bytes``, with one pass over the documents per block. Other columns are ignored
    regardless of name, and empty input produces no rows.
    """
    matches_df = _search(
        documents.select("doc_id", "text"), benchmark, window, shard_bytes, block_bytes
    )
    overlaps_df = matches_df.select(
        "document.doc_id", "n_words", "matches", _count_matched_words().alias("n_hit")
    )
    return overlaps_df.withColumn(
        "contaminated", _is_contaminated(col("n_hit"), threshold_pct)
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    threshold_pct: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_overlaps` flags as contaminated, preserving all columns."""
    matches_df = _search(documents, benchmark, window, shard_bytes, block_bytes)
    return matches_df.filter(
        ~_is_contaminated(_count_matched_words(), threshold_pct)
    ).select("document.*")


def longest_matches(overlaps: DataFrame) -> DataFrame:
    """Return each leaked item's ``n_matches`` and longest match, breaking ties by lowest ``doc_id``, then ``start``."""
    matches_df = overlaps.selectExpr("doc_id", "inline(matches)")
    longest = expr(
        "min_by(struct(length, doc_id, start, end), struct(-length, doc_id, start)) AS longest"
    )
    per_item_df = matches_df.groupBy("item_id").agg(
        count("*").alias("n_matches"), longest
    )
    return per_item_df.select("item_id", "n_matches", "longest.*")


def _search(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    spark = documents.sparkSession
    items_df = benchmark.select("item_id", text_bytes().alias("text")).distinct()
    num_blocks = (
        items_df.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0] or 0
    ) // block_bytes + 1
    id_type = items_df.schema["item_id"].dataType.simpleString()
    matches_type = f"array<struct<word: int, length: int, start: int, end: int, item_id: {id_type}, item_word: int>>"

    result_df = documents.select(
        struct("*").alias("document"), array().cast(matches_type).alias("matches")
    )
    for block_id in range(num_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        words = Texts(block["text"].to_pylist(), lower=True).words(ALPHANUMERIC)
        broadcast_block = spark.sparkContext.broadcast(
            (block["item_id"].combine_chunks(), words.hashes, words.offsets)
        )
        search_fn = partial(_search_shard, block=broadcast_block, window=window)
        search_result = apply_text_udf(
            spark, search_fn, f"n_words long, matches {matches_type}", shard_bytes
        )
        result_df = (
            (materialize(result_df) if block_id else result_df)
            .select("document", "document.text", "matches")
            .select("document", "matches", search_result.alias("found"))
            .selectExpr(
                "document",
                "found.n_words",
                "sort_array(concat(matches, found.matches)) AS matches",
            )
        )
    return result_df


def _search_shard(texts: list[bytes], block: Broadcast, window: int) -> Columns:
    item_ids, item_hashes, item_offsets = block.value
    words = Texts(texts, lower=True).words(ALPHANUMERIC)
    text, word, item, item_word, length = (
        SuffixArray(words).maximal_matches(item_hashes, item_offsets, window).T
    )
    first_idx = words.offsets[text] + word
    start, end = words.texts.code_points(
        np.stack([words.starts[first_idx], words.ends[first_idx + length - 1]]), text
    )
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    matches = to_struct_list_array(
        offsets,
        word=word,
        length=length,
        start=start,
        end=end,
        item_id=item_ids.take(item),
        item_word=item_word,
    )
    return {"n_words": words.counts, "matches": matches}


def _count_matched_words() -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by starting word."""
    return expr("""aggregate(
            matches,
            named_struct('hit', 0L, 'reached', 0),
            (so_far, it) -> named_struct(
                'hit', so_far.hit + greatest(0, it.word + it.length - greatest(it.word, so_far.reached)),
                'reached', greatest(so_far.reached, it.word + it.length)
            )
        ).hit""")


def _is_contaminated(n_hit: Column, threshold_pct: int) -> Column:
    return 100 * n_hit >= greatest(threshold_pct * col("n_words"), lit(1))
