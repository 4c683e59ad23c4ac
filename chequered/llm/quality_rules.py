"""Rule-based quality checks at the document and host level.

Three failures out of three pages is weaker evidence against a host than three thousand out of three thousand.
Failure rates are therefore smoothed towards a beta prior fitted across all hosts (empirical Bayes shrinkage), and
an entire host is rejected only if its smoothed rate is far worse than average.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    var_pop,
    when,
)

from chequered.functions.columns import ColumnOrName, as_column
from chequered.llm.columns import join_lookup
from chequered.llm.text_statistics import text_counts
from chequered.workspace import materialize

RULE_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality checks."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_100_words: int = 30
    max_repeated_line_percent: int = 70


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, defined by its ``mean`` and effective sample size (``strength``)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_counts_df: DataFrame) -> BetaPrior:
        """Fit the prior to ``failures / documents`` by the method of moments, correcting for sampling variance."""
        rate = col("failures") / col("documents")
        mean, variance, mean_inverse_count = host_counts_df.agg(
            avg(rate), var_pop(rate), avg(1 / col("documents"))
        ).first()
        if not variance or mean_inverse_count == 1:
            return cls(mean or 0.0, MAX_PRIOR_STRENGTH)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
            1 - mean_inverse_count
        )
        strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
        return cls(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))

    def shrunk_rate(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def check_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add the ``RULE_COUNTS`` columns, ``failed_rules`` (rule names) and ``base_failed`` (too short or repetitive).

    Null or empty text has no words and fails as too short. Texts are never truncated, and a value equal to a
    threshold passes. All rows are preserved, including duplicates; existing columns of the same name are replaced.
    """
    counts = text_counts(text_col, RULE_COUNTS)
    n_words = counts["n_words"]
    n_lines = counts["n_lines"]
    failure_conditions = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * counts["n_repeat_words"]
        > rules.max_repeated_word_percent * n_words,
        "symbols": 100 * counts["n_symbols"]
        > rules.max_symbols_per_100_words * n_words,
        "repeated_lines": 100 * counts["n_dup_lines"]
        > rules.max_repeated_line_percent * n_lines,
    }
    failed_rules = array_compact(
        array(
            *(when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    base_failed = failure_conditions["too_short"] | failure_conditions["repetitive"]
    return docs.withColumns(
        {**counts, "failed_rules": failed_rules, "base_failed": base_failed}
    )


def compute_host_quality(
    checked_df: DataFrame,
    host_col: ColumnOrName = "source",
    min_relative_pass_rate: float = 0.5,
) -> DataFrame:
    """Compute ``documents``, ``failures``, the smoothed ``failure_rate`` and ``rejected`` for each non-null host.

    A host is rejected if its smoothed pass rate is below ``min_relative_pass_rate`` times the mean host pass rate.
    """
    outcomes_df = checked_df.select(
        as_column(host_col).alias("host"), (size("failed_rules") > 0).alias("failed")
    )
    agg_exprs = count("*").alias("documents"), count_if("failed").alias("failures")
    host_counts_df = materialize(
        outcomes_df.where(col("host").isNotNull()).groupBy("host").agg(*agg_exprs)
    )
    prior = BetaPrior.fit(host_counts_df)
    rate = prior.shrunk_rate(col("failures"), col("documents"))
    return host_counts_df.withColumns(
        {
            "failure_rate": rate,
            "rejected": 1 - rate < min_relative_pass_rate * (1 - prior.mean),
        }
    )


def add_host_quality_flags(
    checked_df: DataFrame,
    host_col: ColumnOrName = "source",
    min_relative_pass_rate: float = 0.5,
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_rejected`` and ``kept`` to the result of :func:`check_rules`.

    A document is kept if it passes every rule and its host is not rejected. If the host is null, the rate is null
    and only the document rules apply. Duplicate rows each count towards their host, and empty input gives empty
    output. The input is read twice; it is shuffled, with skewed host keys salted, only if there are too many hosts
    to broadcast.
    """
    host_quality_df = compute_host_quality(checked_df, host_col, min_relative_pass_rate)
    joined_df, quality_col = join_lookup(
        checked_df,
        as_column(host_col),
        host_quality_df.select("host", struct("failure_rate", "rejected")),
    )
    is_rejected = coalesce(col(quality_col)["rejected"], lit(False))
    new_columns = {
        "host_failure_rate": col(quality_col)["failure_rate"],
        "host_rejected": is_rejected,
        "kept": (size("failed_rules") == 0) & ~is_rejected,
    }
    return joined_df.withColumns(new_columns).drop(quality_col)
