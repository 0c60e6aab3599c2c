"""Tests for filtering postings, including hot keys that are rare in each batch but frequent overall."""

import numpy as np

from lotledger.llm import blocking


def test_hot_key_spread_across_batches_is_never_fully_buffered(monkeypatch):
    monkeypatch.setattr(blocking, "BUCKET_POSTINGS", 100)
    buffer_sizes, is_shared = [], blocking._is_shared
    monkeypatch.setattr(
        blocking,
        "_is_shared",
        lambda postings: buffer_sizes.append(len(postings)) or is_shared(postings),
    )
    # Key 1 has one item, 2 is shared by all, 3 is probed by all and indexed by the last, and 4 is in the first and last batches.
    batches = [
        [(1, 0, 1), (2, item, 1), (3, item, item // 3000)] for item in range(3001)
    ]
    batches[0] += [(4, 1, 1), (5, 1, 1), (6, 1, 0)]
    batches[-1] += [(4, 2, 0), (6, 2, 0)]
    filtered = blocking._filter_shared_postings(
        blocking._pack_postings(*np.array(batch).T.copy(), buckets=1)
        for batch in batches
    )
    expected = {
        posting for batch in batches for posting in batch if posting[0] in (2, 3, 4)
    }
    assert {
        tuple(row.values()) for batch in filtered for row in batch.to_pylist()
    } == expected
    assert max(buffer_sizes) < 250
