"""Tests for Hamming-distance search on synthetic fingerprints."""

import numpy as np
import pytest

from refinery.llm import hamming, simhash


@pytest.mark.parametrize("n_rows, blocks", [(140_000, 3), (20_000, 4), (3_000, 5)])
def test_finds_pairs_at_max_radius_and_span(n_rows, blocks):
    rng, span = np.random.default_rng(0), 1001
    fingerprints = rng.integers(0, 1 << 64, (2, n_rows), np.uint64)
    pair_starts = 2 * rng.choice((n_rows - span) // 2, 900, replace=False)
    bit_flips = np.packbits(
        rng.random((900, simhash.BITS)).argsort(axis=1) < 24, axis=1
    )
    fingerprints[:, pair_starts + span] = (
        fingerprints[:, pair_starts] ^ bit_flips.view(np.uint64).T
    )
    expected = np.arange(n_rows)
    expected[pair_starts + span] = pair_starts
    clusters = hamming.cluster_fingerprints(
        fingerprints, hamming.covering_masks(24, blocks), 24, span
    )
    assert (clusters == expected).all()


def test_near_duplicates_exceeding_narrow_key_capacity_form_one_cluster():
    fingerprints = np.array([np.arange(300_000) % 2, np.zeros(300_000)], np.uint64)
    assert not hamming.cluster_fingerprints(
        fingerprints, hamming.covering_masks(3, 3), 3, 10
    ).any()


@pytest.mark.parametrize("radius, blocks", [(24, 3), (24, 25), (0, 3), (128, 129)])
def test_mask_groups_contain_each_mask_once(radius, blocks):
    masks = hamming.covering_masks(radius, blocks)
    grouped_masks = np.concatenate(
        [group for _, group in hamming.group_masks(masks, 10**7)]
    )
    assert sorted(grouped_masks.tolist()) == sorted(masks.tolist())
