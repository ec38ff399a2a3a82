"""Physical plans: the batch pattern and dwell jobs stay in the JVM, decode once,
and prune the scan."""

from eventide.plans import areas, payments


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_pattern_plan_is_jvm_only_and_parses_once(spark, data_dir):
    df = payments.small_then_large_alerts(spark, f"{data_dir}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_replace") == 1
    plan = plan_of(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<topic:string,kpartition:int,koffset:bigint,value:string>" in plan


def test_dwell_plan_is_jvm_only(spark, data_dir):
    plan = plan_of(areas.area_dwell_report(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan
