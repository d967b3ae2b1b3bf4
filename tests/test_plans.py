"""Physical plan shape: shuffles, broadcasts, pushdown and no Python UDFs."""
from marketframe.plans import daily, ticks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_no_python(spark, sf01):
    for df in [
        daily.silver_to_gold_job(spark, sf01),
        ticks.last_n_average_job(spark, sf01),
        ticks.sliding_window_average_job(spark, sf01),
        ticks.tick_console_lines_job(spark, sf01, echo=False),
    ]:
        text = plan(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_projection_is_pruned_at_the_scan(spark, sf01):
    text = plan(daily.symbol_from_file_name_job(spark, sf01))
    assert "ReadSchema: struct<path:string>" in text
