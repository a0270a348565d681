"""Physical plans: parsers stay in the JVM, top-k avoids a global sort, scans read only what they need."""

from logloom.operators.records import device_entries, parse_click_log, parse_ratings, parse_search_events
from logloom.plans import clicklog, searches
from logloom.sources.tables import read_table
from tests.compare import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_run_no_python(spark):
    folder = data_dir("sf0.001")
    for df in (parse_click_log(read_table(spark, folder, "query_log")),
               parse_ratings(read_table(spark, folder, "rating_lines")),
               parse_search_events(read_table(spark, folder, "search_messages")),
               device_entries(read_table(spark, folder, "device_log"))):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p
        assert "WholeStageCodegen" in p or "*(" in p


def test_keyword_pipeline_scans_the_log_once_without_python(spark):
    folder = data_dir("sf0.001")
    p = plan(clicklog.keyword_counts(spark, folder))
    assert p.count("query_log.parquet") == 1
    assert "EvalPython" not in p and "NestedLoop" not in p


def test_region_report_joins_on_prefix(spark):
    folder = data_dir("sf0.001")
    p = plan(searches.keyword_counts_by_province(spark, folder))
    assert "BroadcastHashJoin" in p and "NestedLoop" not in p
