import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyleaf.llm import jobs
from tallyleaf.llm.dedup import near
from tallyleaf.llm.dedup.bags import Bags, minhash_signatures, weighted_jaccard
from tallyleaf.llm.dedup.near import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyleaf.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    prose,
    collect_sorted_tuples,
)


def brute_force_clusters(rows):
    """Pair each ID with its cluster's minimum ID by comparing all texts that share a shingle."""
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = (text or "").lower().split()
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    cluster_ids = {doc_id: doc_id for doc_id in bags}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for ids in posting_lists for pair in itertools.combinations(ids, 2)
    }:
        if cluster_ids[a] == cluster_ids[b]:
            continue
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            roots = cluster_ids[a], cluster_ids[b]
            cluster_ids = {
                key: min(roots) if root in roots else root
                for key, root in cluster_ids.items()
            }
    return sort_rows(cluster_ids.items())


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ("a b c d", "a b c e", 3 / 5),
        ("a " * 3, "a " * 7, 3 / 7),
        ("a " * 700 + "b " * 5, "a " * 600 + "b " * 90 + "c", 605 / 791),
        (prose(1, 300, 10**9), prose(1, 240, 10**9), 0.8),
    ],
    ids=["sets", "counts", "large counts", "long"],
)
def test_minhash_approximates_weighted_jaccard(first, second, expected):
    bags = [Bags.of(pa.array([text]), 1) for text in (first, second)]
    assert weighted_jaccard(*bags) == pytest.approx([expected])
    hash_matches = np.equal(*[minhash_signatures(bag, 20_000) for bag in bags])
    assert hash_matches.mean() == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = pa.array([prose(1, 400), "", "a " * 999, prose(2, 7)])
    unbatched = [
        minhash_signatures(Bags.of(texts[n : n + 1], 5), 160)[0] for n in range(4)
    ]
    assert np.array_equal(minhash_signatures(Bags.of(texts, 5), 160), unbatched)


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(bands=9, rows=1)]
)
def test_clusters_match_brute_force(spark, similarity):
    base, passage = prose(0, 150), prose(1, 90)
    texts = [replace_words(base, n % 7, n) for n in range(140)]
    chain = [prose(2, 200)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 3, 1000 + step))
    overlapping = [f"{passage} {prose(10 + n, 25)}" for n in range(60)]
    texts += [
        *chain,
        *overlapping,
        *(f"{text} {prose(n + 500, 8)}" for n, text in enumerate(overlapping)),
    ]
    texts += [prose(3, n_words) for n_words in (104, 84, 67)] + [
        "la " * n for n in (50, 55, 100)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    clusters_df = find_near_duplicates(documents(spark, rows), similarity)
    assert collect_sorted_tuples(
        clusters_df, "doc_id", "class_id"
    ) == brute_force_clusters(rows)


def test_large_cluster_without_original_verifies_few_candidate_pairs(
    spark, monkeypatch
):
    # A variant with three edits barely meets the threshold, and only against one sharing an edit.
    rows = [(n, replace_words(prose(0, 140), 1 + n % 3, n)) for n in range(1200)]
    original_verify, pair_counts = near._verified, []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near, "_verified", verify_spy)
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows)), "doc_id", "class_id"
    ) == brute_force_clusters(rows)
    assert len(pair_counts) > 2
    assert sum(pair_counts) < len(rows) ** 2 / 2 / 5


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "É b"), (5, "é  B"), (6, "é b c")]
    rows += [(None, "é b")]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, replace_words(long_text, 50, 0)),
        (9, long_text[:9000] + prose(2, 90_000)),
    ]
    docs = documents(spark, rows)
    roots = [1, 1, 1, 4, 4, 6, None, 7, 7, 7, 9]
    expected = [
        (row[0], root, row[0] == root) for row, root in zip(rows, roots, strict=True)
    ]
    assert collect_sorted_tuples(find_near_duplicates(docs), "*") == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        row[:1] for row in expected if row[2]
    )
    assert find_near_duplicates(docs.limit(0)).collect() == []


def test_near_dedup_job_matches_brute_force(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    assert collect_sorted_tuples(
        jobs.near_copy_classes(spark, medium_dir), "doc_id", "class_id"
    ) == brute_force_clusters(rows)
