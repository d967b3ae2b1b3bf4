"""Each job equals its DuckDB statement on the stored tables."""

import pytest

from marketframe.plans import daily, ticks, warehouse
from tests.helpers import assert_same, duck

CASES = [
    ("symbol_from_file_name", daily.symbol_from_file_name_job, daily.SYMBOL_FROM_FILE_NAME_SQL, ["path"]),
    ("raw_file_names", daily.raw_file_names_job, daily.RAW_FILE_NAMES_SQL, ["symbol"]),
    ("staging_view", warehouse.staging_view_job, warehouse.STAGING_VIEW_SQL, ["symbol", "date"]),
    ("fact_view", warehouse.fact_view_job, warehouse.STAGING_VIEW_SQL, ["symbol", "date"]),
    ("performance_mart", warehouse.performance_mart_job, warehouse.PERFORMANCE_MART_SQL, ["symbol", "date"]),
    ("market_beta", warehouse.market_beta_job, warehouse.MARKET_BETA_SQL, ["symbol"]),
    ("check_not_null", warehouse.check_not_null_job, warehouse.CHECK_NOT_NULL_SQL, ["model", "column_name", "symbol", "date"]),
    ("check_unique_key", warehouse.check_unique_key_job, warehouse.CHECK_UNIQUE_KEY_SQL, ["model", "symbol", "date"]),
    ("quality_report", warehouse.quality_report_job, warehouse.QUALITY_REPORT_SQL, ["model", "check_name", "columns"]),
    ("high_water_marks", warehouse.high_water_marks_job, warehouse.HIGH_WATER_MARKS_SQL, ["symbol"]),
    (
        "warehouse_feature_recompute",
        warehouse.warehouse_feature_recompute_job,
        warehouse.WAREHOUSE_FEATURE_RECOMPUTE_SQL,
        ["symbol", "date"],
    ),
    ("parse_ticks", ticks.parse_ticks_job, ticks.PARSE_TICKS_SQL, ["partition", "offset"]),
    ("sliding_window_average", ticks.sliding_window_average_job, ticks.SLIDING_WINDOW_AVERAGE_SQL, ["symbol", "tick_timestamp"]),
    ("tumbling_minute_average", ticks.tumbling_minute_average_job, ticks.TUMBLING_MINUTE_AVERAGE_SQL, ["symbol", "tick_timestamp"]),
    ("minute_bar_features", ticks.minute_bar_features_job, ticks.MINUTE_BAR_FEATURES_SQL, ["symbol", "tick_timestamp"]),
    ("last_n_average", ticks.last_n_average_job, ticks.LAST_N_AVERAGE_SQL, ["partition", "offset"]),
    ("late_ticks", ticks.late_ticks_job, ticks.LATE_TICKS_SQL, ["partition", "offset"]),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder_name, name, job, sql, keys):
    folder = request.getfixturevalue(folder_name)
    actual = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same(actual, expected, keys)


def test_console_lines_match_sql(spark, sf01):
    actual = ticks.tick_console_lines_job(spark, sf01, echo=False).toPandas()
    expected = duck(sf01).execute(ticks.TICK_CONSOLE_LINES_SQL).df()
    assert_same(actual, expected, ["partition", "offset"])


def test_stream_semantics_in_batch_match_sql(spark, sf01):
    from marketframe.operators import ticks as ops

    decoded = ticks.decoded(spark, sf01)
    con = duck(sf01)
    assert_same(
        ops.stream_window_averages(decoded).toPandas(),
        con.execute(ticks.STREAM_WINDOW_AVERAGE_SQL).df(),
        ["symbol", "tick_timestamp"],
    )
    assert_same(
        ops.stream_window_revisions(decoded).toPandas(),
        con.execute(ticks.STREAM_WINDOW_REVISIONS_SQL).df(),
        ["symbol", "tick_timestamp", "batch_start"],
    )
