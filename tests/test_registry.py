import sys

import pandas as pd
import pytest
from pyspark import cloudpickle

from eventide.functions.registry import register_from_text, register_functions, sql_function
from eventide.functions.times import with_processing_time

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@sql_function("upper_case")
def upper(s: pd.Series) -> pd.Series:
    return s.str.upper()


@sql_function("tagged", vectorized=False)
def tag(s, suffix="?"):
    return None if s is None else s + suffix


def test_functions_callable_by_name_in_sql(spark):
    names = register_functions(spark, [upper, tag], params={"tagged": {"suffix": "!"}})
    assert names == ["upper_case", "tagged"]
    spark.createDataFrame([("ab",), (None,)], "v string").createOrReplaceTempView("registry_t")
    rows = spark.sql("select upper_case(v) u, tagged(v) t from registry_t order by v nulls last").collect()
    assert [(r.u, r.t) for r in rows] == [("AB", "ab!"), (None, None)]


def test_functions_registered_from_one_text(spark):
    assert register_from_text(spark, "tagged?#;upper_case", [upper, tag]) == ["tagged", "upper_case"]
    assert spark.sql("select tagged(upper_case('a'))").first()[0] == "A#"
    for wrong in ("missing", "tagged?a&b"):
        with pytest.raises(ValueError):
            register_from_text(spark, wrong, [upper, tag])


def test_processing_time_prefers_arrival(spark):
    df = spark.createDataFrame([("x",)], "v string")
    assert "proctime" in with_processing_time(df).columns
    from tests.helpers import feed

    f = with_processing_time(feed(spark, ["a"]), "proc")
    r = f.first()
    assert r["proc"] == r["arrival_ts"]
