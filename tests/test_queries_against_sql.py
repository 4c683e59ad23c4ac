"""Compare every SQL-expressible query with its reference SQL on tables with dirty data and hot keys."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chequered.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    similarity,
    similarity_sql,
)
from tests.comparison import (
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    force_large_table_paths,
)

REFERENCE_SQL = {
    ingest.entries_from_sessions: ingest_sql.FEED_ENTRIES,
    ingest.entries_from_seasons: ingest_sql.SEASON_ENTRIES,
    ingest.entries_from_archive: ingest_sql.JOINED_ARCHIVE,
    ingest.union_entry_sources: ingest_sql.ENTRIES_OF_ALL_SOURCES,
    ingest.scan_sessions: ingest_sql.QUALIFYING_OF_2024,
    ingest.scan_session_results: ingest_sql.LANDED_RESULTS,
    ingest.scan_starting_grid: ingest_sql.LANDED_GRIDS,
    ingest.scan_drivers: ingest_sql.LANDED_DRIVERS,
    ingest.scan_raw_csv: ingest_sql.LANDED_ARCHIVE_RESULTS,
    ingest.scan_season_csv: ingest_sql.LANDED_QUALIFYING_LINES,
    ingest.filter_race_sessions: ingest_sql.RACES,
    ingest.join_race_results: ingest_sql.RESULTS_WITH_RACE_DETAILS,
    ingest.join_starting_grid: ingest_sql.RESULTS_WITH_GRID,
    ingest.join_qualifying: ingest_sql.RESULTS_WITH_QUALIFYING,
    ingest.join_driver_info: ingest_sql.RESULTS_WITH_DRIVER_DETAILS,
    ingest.typed_session_results: ingest_sql.TYPED_RESULTS,
    ingest.conform_schema: ingest_sql.ARCHIVE_ENTRIES,
    ingest.sink_parquet: ingest_sql.STORED_ENTRIES,
    ingest.pick_qualifying_session: ingest_sql.CHOSEN_QUALIFYING,
    ingest.best_segment_time: ingest_sql.BEST_SEGMENT_TIMES,
    ingest.season_qualifying_times: ingest_sql.QUALIFYING_TIMES,
    ingest.assign_meeting_keys: ingest_sql.MEETING_KEYS,
    features.weekend_features: features_sql.WEEKEND_FEATURES,
    features.history_features: features_sql.HISTORY_FEATURES,
    features.grid_norm: features_sql.GRID_FEATURES,
    features.qualifying_rank: features_sql.QUALIFYING_RANKS,
    features.team_strength: features_sql.TEAM_STRENGTH,
    features.team_strength_to_date: features_sql.TEAM_STRENGTH_TO_DATE,
    features.team_one_hot: features_sql.TEAM_INDICATORS,
    features.driver_form: features_sql.DRIVER_FORM,
    features.circuit_history: features_sql.CIRCUIT_HISTORY,
    features.dnf_rate: features_sql.DNF_RATE,
    features.season_standings: features_sql.SEASON_STANDINGS,
    features.final_championship: features_sql.FINAL_CHAMPIONSHIP,
    features.incremental_history: features_sql.HISTORY_FROM_2025,
    preparation.training_table: preparation_sql.TRAINING_TABLE,
    preparation.impute_median: preparation_sql.MEDIAN_FILLED_ENTRIES,
    preparation.impute_from_train: preparation_sql.WEEKENDS_FILLED_FROM_TRAIN,
    preparation.filter_trainable_rows: preparation_sql.TRAINABLE_ROWS,
    preparation.split_by_year: preparation_sql.SEASON_SPLIT,
    preparation.split_ordered: preparation_sql.CHRONOLOGICAL_SPLIT,
    preparation.group_folds: preparation_sql.MEETING_FOLDS,
    preparation.clean_training_matrix: preparation_sql.ARCHIVE_MATRIX,
    evaluation.forecast_metrics: evaluation_sql.MODEL_METRICS,
    evaluation.metric_top_k: evaluation_sql.TOP_THREE_ACCURACY,
    evaluation.round_clip_predictions: evaluation_sql.PREDICTED_POSITIONS,
    evaluation.race_rank_correlation: evaluation_sql.RACE_METRICS,
    evaluation.forecast_gain_over_grid: evaluation_sql.GAIN_OVER_GRID,
    evaluation.baseline_grid_mae: evaluation_sql.GRID_BASELINE_ERROR,
    evaluation.feature_label_correlation: evaluation_sql.FEATURE_CORRELATIONS,
    similarity.zscore_by_year: similarity_sql.Z_SCORES,
    similarity.cosine_pairs: similarity_sql.SIMILAR_PAIRS,
    similarity.top_k_similar: similarity_sql.TOP_EIGHT_NEIGHBORS,
    similarity.neighbors_of_chosen_races: similarity_sql.NEIGHBORS_OF_2025_RACES,
    similarity.similar_race_groups: similarity_sql.RACE_CLUSTERS,
    similarity.recency_weight: similarity_sql.DECAYED_NEIGHBORS,
    similarity.similarity_history: similarity_sql.SIMILARITY_HISTORY,
    similarity.similarity_history_recency: similarity_sql.DECAYED_HISTORY,
    similarity.similarity_history_by_fold: similarity_sql.OUT_OF_FOLD_HISTORY,
    similarity.similarity_setting_sweep: similarity_sql.PARAM_SWEEP_SCORES,
}

# Together, these queries cover every branch where a size check selects a different plan.
SIZE_DEPENDENT_QUERIES = [
    ingest.entries_from_seasons,
    features.team_strength_to_date,
    features.final_championship,
    features.incremental_history,
    preparation.training_table,
    preparation.split_ordered,
    evaluation.race_rank_correlation,
    similarity.similarity_history_by_fold,
]


def run_queries_concurrently(request, spark, data_dir):
    """Run the selected tests' queries in a thread pool, since a single query leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (test.callspec.params["query"] for test in selected)
        }


@pytest.fixture(scope="module")
def outcomes(request, spark, dirty_dir):
    return run_queries_concurrently(request, spark, dirty_dir)


@pytest.fixture(scope="module")
def outcomes_as_if_huge(request, spark, dirty_dir):
    with force_large_table_paths(spark):
        return run_queries_concurrently(request, spark, dirty_dir)


def assert_result_and_plan(future, reference_sql, data_dir):
    actual, plan = future.result()
    assert_tables_equal(actual, run_sql(reference_sql, data_dir))
    assert [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ] == []


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(outcomes, dirty_dir, query):
    assert_result_and_plan(outcomes[query], REFERENCE_SQL[query], dirty_dir)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(outcomes_as_if_huge, dirty_dir, query):
    assert_result_and_plan(outcomes_as_if_huge[query], REFERENCE_SQL[query], dirty_dir)
