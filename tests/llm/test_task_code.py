"""Test that task code can be unpickled on executors that do not have this library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from lotledger.llm import (
    blocking,
    bpe,
    embeddings,
    fingerprints,
    jaccard,
    lines,
    neighbours,
    shingles,
    text_cnn,
)
from lotledger.llm.centroids import forest_sums
from lotledger.llm.repair import EditCosts, block_paths


def test_task_code_is_pickled_by_value():
    join_tasks = [
        blocking._filter_shared_postings,
        jaccard._compare_tiles,
        embeddings._compare_tile,
        lines._iter_candidate_pairs,
    ]
    text_tasks = [
        shingles.ordered_sets,
        lines._hash_line_batches,
        fingerprints.digests,
        bpe.Tokenizer,
        text_cnn,
    ]
    other_tasks = [
        neighbours._search_shard,
        neighbours.build_graph,
        forest_sums,
        block_paths,
        EditCosts(),
    ]
    loader = "import pickle, sys; sys.modules['lotledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader],
        input=cloudpickle.dumps(join_tasks + text_tasks + other_tasks),
        check=True,
    )
