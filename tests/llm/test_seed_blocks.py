"""Test the block-based seed shuffle against an in-memory inverted index."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from pitchmart.llm.seed_blocks import find_shared_seeds
from tests.llm.support import COLUMNS
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("buckets", [1, 300])
def test_shared_seed_occurrences_map_to_first_document_and_position(
    spark, many_partitions, buckets
):
    def parse_seeds(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.array(
                    [int(word) for word in row["text"].split()], np.uint64
                )
                yield hashes, np.full(len(hashes), row["doc_id"]), np.arange(
                    len(hashes)
                )

    rng = Random(1)
    occurrences_by_seed = defaultdict(list)
    seeds_by_doc = {
        doc_id: [*rng.choices(range(900), k=20), 2**64 - 1] * 2
        for doc_id in (2**63 - 1, *range(80), -(2**63))
    }
    for doc_id, seeds in seeds_by_doc.items():
        for position, seed in enumerate(seeds):
            occurrences_by_seed[seed].append((doc_id, position))
    expected = [
        (*occurrence, *min(occurrences))
        for occurrences in occurrences_by_seed.values()
        for occurrence in occurrences
        if min(occurrences)[0] < max(occurrences)[0]
    ]
    documents_df = create_df(
        spark,
        COLUMNS,
        [
            (100, ""),
            *[
                (doc_id, " ".join(map(str, seeds)))
                for doc_id, seeds in seeds_by_doc.items()
            ],
        ],
    )
    assert collect_sorted_rows(
        find_shared_seeds(documents_df.repartition(3), parse_seeds, buckets)
    ) == sorted(expected)
    assert (
        collect_sorted_rows(
            find_shared_seeds(documents_df.filter("doc_id = 100"), parse_seeds, buckets)
        )
        == []
    )
