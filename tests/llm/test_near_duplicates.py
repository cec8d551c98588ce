import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm import posting_lists
from millrace.llm.minhash import SimilarityConfig, compute_parities
from millrace.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm import by_hand
from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import to_multiset


def assert_groups_match_reference(spark, rows, width, **options):
    grouped_df = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(width), **options
    )
    assert to_multiset(grouped_df) == to_multiset(
        by_hand.near_duplicate_groups(rows, width)
    )


def test_grouping_handles_duplicates_transitive_matches_exact_threshold_and_edge_cases(
    spark,
):
    base_text = generate_text(1, 103)
    edit_chain = [generate_text(2, 200)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4, step))
    at_threshold, below_threshold = (
        " ".join(words)
        for words in (words_of(base_text)[:83], words_of(base_text)[21:])
    )
    texts = [
        base_text,
        base_text,
        base_text.replace("w", "W"),
        base_text.upper(),
        at_threshold,
        below_threshold,
        *edit_chain,
    ]
    texts += ["Two words", "two\nWORDS ", "two words more", "É", "é"]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *edge_case_documents()]
    assert_groups_match_reference(spark, rows, 4, block_bytes=50_000)


def test_grouping_misses_no_matches_in_dense_cluster_near_threshold(
    spark, tiny_slices, no_broadcast
):
    template = generate_text(1, 160)
    rng = random.Random(1)
    texts = [
        apply_random_edits(template, rng.randrange(1, 7), seed) for seed in range(120)
    ]
    texts += [
        apply_random_edits(rng.choice(texts), rng.randrange(1, 5), seed)
        for seed in range(120, 240)
    ]
    assert_groups_match_reference(
        spark, list(enumerate(texts)), 5, tile_size=16, block_bytes=80_000
    )


def test_texts_sharing_only_a_template_are_not_compared_pairwise(spark, monkeypatch):
    captured_postings = []
    original_tiles = posting_lists._tiles

    def tiles_spy(postings_df, tile_size):
        captured_postings.extend(postings_df.select("list", "camp").collect())
        return original_tiles(postings_df, tile_size)

    monkeypatch.setattr(posting_lists, "_tiles", tiles_spy)
    texts = [
        f"{generate_text(0, 160)} {generate_text(seed, 10 + seed % 50)}"
        for seed in range(1, 400)
    ]
    assert_groups_match_reference(spark, list(enumerate(texts)), 5, tile_size=8)
    groups_per_list = Counter(row["list"] for row in set(captured_postings))
    assert max(groups_per_list.values(), default=0) <= 8


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 0)),
        (5, None),
        (6, None),
        (None, "alone"),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        create_documents_df(spark, [(3, text), (5, None), (6, None), (None, "alone")])
    )


def test_grouping_handles_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_signatures_estimate_jaccard_and_parities_bound_symmetric_difference():
    config = SimilarityConfig(coordinates=1024)
    base_text = generate_text(1, 40_000)
    texts = list(
        map(
            str.encode,
            [
                base_text,
                "",
                apply_random_edits(base_text, 1500, 0),
                "short",
                apply_random_edits(base_text, 9, 0),
            ],
        )
    )
    hashes, sizes = config.shingle_hashes(texts)
    shingle_sets = list(map(config.shingles, texts))
    assert sizes.tolist() == list(map(len, shingle_sets))
    postings = config.postings(hashes, sizes)
    parities = compute_parities(hashes, sizes)
    jaccard = len(shingle_sets[0] & shingle_sets[2]) / len(
        shingle_sets[0] | shingle_sets[2]
    )
    assert (postings[0] == postings[1]).mean() == pytest.approx(jaccard, abs=0.05)
    symmetric_diff_size = len(shingle_sets[0] ^ shingle_sets[4])
    assert (
        0.8 * symmetric_diff_size
        < np.bitwise_count(parities[0] ^ parities[4]).sum()
        <= symmetric_diff_size
    )


def test_min_matches_respects_allowed_false_negative_rate():
    assert SimilarityConfig().min_matches() == 79
    assert SimilarityConfig(percent=100).min_matches() == 128
    with pytest.raises(ValueError):
        SimilarityConfig(percent=5)
