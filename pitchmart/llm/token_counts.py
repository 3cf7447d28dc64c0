"""Counts the tokens in each document without materializing token ids.

The BPE pieces of each distinct pre-token are counted once for the whole corpus. A document's token count is then the
sum of frequency times piece count over its distinct pre-tokens. The join between documents and vocabulary is split by
frequency to avoid skew: the most common pre-tokens, which would be hot keys, use a map-side broadcast lookup, and the
rest use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pitchmart.llm.arrays import segment_ids, segment_sums, to_struct_list_array
from pitchmart.llm.tasks import Columns, map_batches, map_texts, apply_text_udf
from pitchmart.llm.tokenization import broadcast_tokenizer, load_tokenizer
from pitchmart.sources.scratch import materialize, materialize_with_metrics

# Together, these two limits cap the broadcast side of the join at 8 MiB of text.
COMMON_PRE_TOKENS = 1 << 18
COMMON_BYTES = 32
BATCH_BYTES = 4 << 20


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    common: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, with no inserted tokens, truncation or padding.

    A special token in the text counts as one token. Null and empty texts have zero tokens, and rows with null or
    duplicate ids are counted separately. At most ``common`` pre-tokens are broadcast; this does not affect the result.
    Other columns are ignored regardless of their names, and an empty input returns no rows.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    filters = {
        f"from_{bit}": f"occurrences >= {1 << bit} AND length(pre_token) <= {COMMON_BYTES}"
        for bit in range(63)
    }
    vocabulary, sizes = materialize_with_metrics(
        pre_token_vocabulary(documents, tokenizer),
        **{name: f"count_if({predicate})" for name, predicate in filters.items()},
    )
    broadcast_filter = next(
        predicate for name, predicate in filters.items() if sizes[name] <= common
    )
    common_vocabulary = vocabulary.filter(broadcast_filter).select(
        "pre_token", "pieces"
    )

    frequencies = apply_text_udf(
        spark,
        partial(
            _count_pre_tokens,
            tokenizer=tokenizer,
            common=spark.sparkContext.broadcast(common_vocabulary.toArrow()),
        ),
        "n_bytes long, common_tokens long, rare array<struct<pre_token: binary, frequency: int>>",
        BATCH_BYTES,
    )
    counted = documents.select("doc_id", frequencies.alias("counted"))
    partial_counts = materialize(
        counted.selectExpr(
            "monotonically_increasing_id() AS row", "doc_id", "counted.*"
        )
    )
    rare_counts = (
        partial_counts.selectExpr("row", "inline(rare)")
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(expr("sum(frequency * pieces) AS rare_tokens"))
    )
    return partial_counts.join(rare_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def pre_token_vocabulary(documents: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus, with its number of ``occurrences`` and of BPE ``pieces``."""

    def count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pre_tokens, _ = load_tokenizer(tokenizer.value).pre_tokens(
                batch["text"].to_pylist()
            )
            yield {
                "pre_token": pre_tokens.dictionary,
                "occurrences": np.bincount(pre_tokens.indices.to_numpy()),
            }

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pieces = load_tokenizer(tokenizer.value).piece_counts(batch["pre_token"])
            yield {
                "pre_token": batch["pre_token"],
                "occurrences": batch["occurrences"],
                "pieces": pieces,
            }

    batch_counts = map_texts(
        documents.select("text"),
        count_occurrences,
        "pre_token binary, occurrences long",
        BATCH_BYTES,
    )
    total_counts = batch_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        total_counts, count_pieces, "pre_token binary, occurrences long, pieces long"
    )


def _count_pre_tokens(
    texts: list[bytes], tokenizer: Broadcast, common: Broadcast
) -> Columns:
    """For each text, sum the token counts of its common pre-tokens and list the rare ones with their frequencies."""
    pre_tokens, offsets = load_tokenizer(tokenizer.value).pre_tokens(texts)
    pairs, frequency = np.unique(
        segment_ids(offsets) << 32 | pre_tokens.indices.to_numpy(), return_counts=True
    )
    text_idx = pairs >> 32
    dictionary_idx = pairs & 0xFFFFFFFF
    common_idx = pc.index_in(
        pre_tokens.dictionary, common.value["pre_token"].cast(pa.large_binary())
    )
    pieces = (
        common.value["pieces"].take(common_idx).fill_null(0).to_numpy()[dictionary_idx]
    )
    is_rare = pieces == 0
    text_range = np.arange(len(texts) + 1)
    return {
        "n_bytes": [len(text) for text in texts],
        "common_tokens": segment_sums(
            frequency * pieces, np.searchsorted(text_idx, text_range)
        ),
        "rare": to_struct_list_array(
            np.searchsorted(text_idx[is_rare], text_range),
            pre_token=pre_tokens.dictionary.take(dictionary_idx[is_rare]),
            frequency=frequency[is_rare],
        ),
    }
