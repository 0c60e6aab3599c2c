"""Fixtures that make small inputs exercise the same code paths as large ones."""

import pytest

from lotledger.llm import blocking, embeddings, jaccard, lines


@pytest.fixture(autouse=True)
def few_buckets(monkeypatch, interpreted):
    monkeypatch.setattr(blocking, "MIN_BUCKETS", 8)


@pytest.fixture
def tiny_tiles(monkeypatch, set_conf):
    """Lower the size limits so groups span many tiles, tiles span Arrow batches, and grids have many cells."""
    for module in (jaccard, embeddings, lines):
        monkeypatch.setattr(module, "BLOCK_ROWS", 12)
    monkeypatch.setattr(embeddings, "CELL_ROWS", 8)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the input row count of each ``map_tiles`` call."""
    row_counts = []

    def map_tiles_spy(df, *args):
        row_counts.append(df.count())
        return blocking.map_tiles(df, *args)

    for module in (jaccard, embeddings, lines):
        monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    return row_counts
