"""Exact median imputation. NaN and infinities are treated as missing, and imputed columns are doubles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from chequered.functions.numbers import finite_or_null
from chequered.operators.conform import coerce_numeric, get_measure_columns
from chequered.operators.medians import compute_exact_medians


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | None], default: float | None = None
) -> DataFrame:
    """Replace missing values in each column of ``fill_values``, using ``default`` if its fill value is None."""
    return df.withColumns(
        {
            name: coalesce(
                finite_or_null(name), lit(default if value is None else value)
            )
            for name, value in fill_values.items()
        }
    )


def fill_with_medians(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    learn_from: DataFrame | None = None,
    default: float | None = None,
) -> DataFrame:
    """Impute ``columns`` (all numeric non-key columns by default) with their medians.

    Pass the training set as ``learn_from`` to avoid leaking test data into the medians. Columns with no
    valid values are filled with ``default`` if given, and otherwise stay null.
    """
    columns = get_measure_columns(df) if columns is None else columns
    return fill_missing(
        df,
        compute_exact_medians(df if learn_from is None else learn_from, columns),
        default,
    )


def build_feature_matrix(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, list[str]]:
    """Build a fully imputed numeric matrix from a raw table and return it with the retained feature names.

    Strings are parsed as numbers, and unlabelled rows are dropped before they can affect the medians.
    Features with no valid values are dropped, and the rest are imputed with their medians.
    """
    labelled_df = coerce_numeric(df, [*features, label]).where(
        finite_or_null(label).isNotNull()
    )
    medians = {
        name: median
        for name, median in compute_exact_medians(labelled_df, features).items()
        if median is not None
    }
    empty_features = [name for name in features if name not in medians]
    return fill_missing(labelled_df.drop(*empty_features), medians), list(medians)
