"""Discretize training examples into feature bins and pack them into blocks distributed across executors.

Examples with identical bins and labels are equivalent for tree training, so they are deduplicated and counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, pmod, xxhash64

from chequered.operators.medians import compute_exact_medians, compute_log_histograms
from chequered.workspace import materialize_columnar

MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1 << 13, 1 << 15
TARGET_BLOCKS = 24
# Blocks are already pickled when they reach the JVM. Serializing them again would copy every block on every pass.
PICKLED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Features are bundled into codes of this many bits, so one pass over the rows builds several features' histograms.
BUNDLE_BITS = 10
# Bits of double precision available to a sum over all examples. The rest is headroom for bootstrap weights.
SUM_BITS = 50


class Bins:
    """Each feature's ascending bin edges (``cuts``), and the ``bundle`` and bit ``mask`` that locate its bin index."""

    def __init__(self, cuts: Sequence[np.ndarray], bundle_bits: int):
        self.cuts, self.bundle_bits = list(cuts), []
        self.bits = np.array([len(feature_cuts).bit_length() for feature_cuts in cuts])
        locations = []
        for bits in self.bits.tolist():
            if not locations or self.bundle_bits[-1] + bits > bundle_bits:
                self.bundle_bits.append(0)
            locations.append((len(self.bundle_bits) - 1, self.bundle_bits[-1]))
            self.bundle_bits[-1] += bits
        self.bundle, self.shift = np.array(locations).T
        self.mask = ((1 << self.bits) - 1) << self.shift
        self.width = 1 << int(self.bits.max())
        self.code_type = np.min_scalar_type((1 << max(self.bundle_bits)) - 1)

    def encode(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of bit-packed codes per example. A value equal to a bin edge goes to the lower bin."""
        codes = np.zeros((len(columns[0]), len(self.bundle_bits)), self.code_type)
        for values, cuts, bundle, shift in zip(
            columns, self.cuts, self.bundle, self.shift
        ):
            codes[:, bundle] |= (np.searchsorted(cuts, values) << shift).astype(
                self.code_type
            )
        return codes


class Block(NamedTuple):
    """A batch of deduplicated examples: one row of ``codes`` per bundle, plus ``targets`` and counts (``copies``)."""

    number: int
    codes: np.ndarray
    targets: np.ndarray
    copies: np.ndarray

    def draw(self, seed: Sequence[int], rate: float, bootstrap: bool) -> np.ndarray:
        """Return each example's sample count, sampling each of its copies independently at ``rate``."""
        rng = np.random.default_rng([*seed, self.number + 1])
        size = len(self.copies)
        duplicate_indices = np.flatnonzero(self.copies > 1)
        if bootstrap:
            sample_counts = np.bincount(
                rng.integers(size, size=rng.poisson(rate * size)), minlength=size
            )
            sample_counts[duplicate_indices] = rng.poisson(
                rate * self.copies[duplicate_indices]
            )
        else:
            sample_counts = (rng.random(size, np.float32) < rate).astype(
                self.copies.dtype
            )
            sample_counts[duplicate_indices] = rng.binomial(
                self.copies[duplicate_indices].astype(np.int64), rate
            )
        return sample_counts


@dataclass(frozen=True)
class BinnedExamples:
    """A training set of ``count`` examples, deduplicated to ``distinct`` examples and stored as a DataFrame of blocks.

    If ``n_classes`` is nonzero, targets are class indices. Otherwise they are labels minus ``origin``, quantized to
    integer multiples of a small ``unit``. This makes their sums exact, and therefore independent of partitioning.
    """

    table: DataFrame
    bins: Bins
    count: int
    distinct: int
    n_blocks: int
    n_classes: int
    origin: float
    unit: float

    def blocks(self, max_partitions: int) -> RDD[Block]:
        """Return the blocks, distributed evenly across at most ``max_partitions`` partitions."""
        code_type = self.bins.code_type
        target_type = np.min_scalar_type(self.n_classes) if self.n_classes else float

        def deserialize_block(row: Row) -> tuple[int, Block]:
            targets = np.frombuffer(row.targets).astype(target_type)
            copies = np.frombuffer(row.copies, np.int64)
            codes = (
                np.frombuffer(row.codes, code_type).reshape(len(copies), -1).T.copy()
            )
            return row.block, Block(
                row.block,
                codes,
                targets,
                copies.astype(np.min_scalar_type(copies.max())),
            )

        return (
            self.table.rdd.map(deserialize_block)
            .partitionBy(min(max_partitions, self.n_blocks), int)
            .values()
        )


def bin_examples(
    df: DataFrame, count: int, max_bins: int, n_classes: int = 0
) -> BinnedExamples:
    """Bin a DataFrame of ``count`` rows of doubles whose last column is the label. Bin edges use all rows."""
    df = materialize_columnar(df)
    medians = [
        median or 0.0 for median in compute_exact_medians(df, df.columns).values()
    ]
    centered_columns = [col(name) - median for name, median in zip(df.columns, medians)]
    *feature_histograms, label_histogram = compute_log_histograms(df, centered_columns)
    if any(
        cells["size"].sum() < count for cells in (*feature_histograms, label_histogram)
    ):
        raise ValueError(
            "The training rows hold missing or infinite values; fill them first"
        )
    cuts = [
        median + _quantile_cuts(cells, max_bins)
        for median, cells in zip(medians, feature_histograms)
    ]
    bins = Bins(cuts, 0 if n_classes else BUNDLE_BITS)
    label_range = label_histogram["high"].max() - label_histogram["low"].min()
    origin, unit = (
        (0.0, 1.0)
        if n_classes
        else (medians[-1], 2.0 ** (math.frexp(label_range * count)[1] - SUM_BITS))
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, label = map(np.asarray, batch.columns)
            codes = bins.encode(columns)
            packed = pa.Array.from_buffers(
                pa.binary(codes.strides[0]), len(codes), [None, pa.py_buffer(codes)]
            )
            targets = np.rint((label - origin) / unit).astype(np.int64)
            yield pa.record_batch(
                {"codes": packed.cast(pa.binary()), "target": targets}
            )

    encoded_df = df.mapInArrow(encode_batches, "codes binary, target long")
    deduplicated_df = materialize_columnar(
        encoded_df.groupBy("codes", "target").count()
    )
    n_distinct = deduplicated_df.count()
    n_blocks = max(
        math.ceil(n_distinct / MAX_BLOCK_ROWS),
        min(math.ceil(n_distinct / MIN_BLOCK_ROWS), TARGET_BLOCKS),
    )
    by_block = deduplicated_df.withColumn(
        "block", pmod(xxhash64("codes", "target"), lit(n_blocks))
    ).groupBy("block")
    blocks_df = by_block.applyInArrow(
        _serialize_block, "block long, codes binary, targets binary, copies binary"
    )
    return BinnedExamples(
        blocks_df, bins, count, n_distinct, n_blocks, n_classes, origin, unit
    )


def _quantile_cuts(cells: pd.DataFrame, max_bins: int) -> np.ndarray:
    """Return edges between ascending histogram cells that give at most ``max_bins`` roughly equal-frequency bins."""
    midpoints = cells["high"].to_numpy()[:-1] / 2 + cells["low"].to_numpy()[1:] / 2
    if len(cells) <= max_bins:
        return midpoints
    *cumulative_counts, total = cells["size"].cumsum()
    nearest = np.rint(
        np.interp(
            np.arange(1, max_bins) * total / max_bins,
            cumulative_counts,
            np.arange(len(midpoints)),
        )
    )
    return midpoints[np.unique(nearest.astype(int))]


def _serialize_block(rows: pa.Table) -> pa.Table:
    """Serialize a block to one row. Sampling is positional, so examples are sorted to keep it deterministic."""
    rows = rows.sort_by([("codes", "ascending"), ("target", "ascending")])
    packed = {
        "codes": [b"".join(rows["codes"].to_pylist())],
        "targets": [rows["target"].to_numpy().astype(float).tobytes()],
        "copies": [rows["count"].to_numpy().tobytes()],
    }
    return pa.table({"block": rows["block"][:1], **packed})
