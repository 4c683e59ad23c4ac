"""Tests for Viterbi decoding against brute-force search, regex match spans, and secrets only the tagger detects.

All credentials in this file are fake.
"""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest

from chequered.llm import queries
from chequered.llm.crf import ChainCrf
from tests.llm.corpus import prose

HEX = "0123456789abcdef0fedcba987654321"


def reference_secret_spans(text):
    assignment_regex = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_regex, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 0, 6, 1, 6, 2])
    crf = ChainCrf(rng.normal(size=(20, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(20, size=(2, lengths.sum()))

    def find_best_tags(scores):
        def score_path(tags):
            return sum(
                scores[i, tag] + crf.transitions[prev, tag]
                for i, (prev, tag) in enumerate(pairwise([0, *tags]))
            )

        return max(product(range(3), repeat=len(scores)), key=score_path)

    emissions = np.split(crf.weights[features].sum(axis=0), np.cumsum(lengths)[:-1])
    assert crf.viterbi(features, lengths).tolist() == [
        tag for scores in emissions for tag in find_best_tags(scores)
    ]
