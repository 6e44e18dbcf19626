"""Empty-input tests for jobs with no plain SQL equivalent. The other jobs are covered by the SQL comparison tests."""

from tendermill.plain_sql import statements
from tendermill.queries import all_queries
from tendermill.scoring.competition import InsufficientTrainingDataError
from tendermill.session import run_concurrently

QUERIES_REQUIRING_MODEL = {
    "train_competition_model",
    "competition_model_report",
    "competition_feature_importance",
    "score_lots_saved_model",
    "stream_score_lots",
    "priority_pins",
    "opportunity_scoring_run",
    "scoring_run_summary",
    "daily_refresh",
    "publish_pin_table",
}


def test_jobs_return_no_rows_or_raise_insufficient_training_data(spark, empty):
    queries = {
        name: query for name, query in all_queries().items() if name not in statements()
    }

    def run_query(name):
        try:
            return queries[name](spark, empty).collect()
        except InsufficientTrainingDataError:
            return "refused"

    results = dict(zip(queries, run_concurrently(spark, run_query, queries)))
    assert [
        (row.rows_before, row.rows_after) for row in results.pop("publish_named_tables")
    ] == [(0, 0)] * 12
    assert results == {
        name: "refused" if name in QUERIES_REQUIRING_MODEL else [] for name in results
    }
