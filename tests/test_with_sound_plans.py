"""Query plan checks for cross joins, row-at-a-time Python UDFs, filter pushdown and pruning."""

from pyspark.sql import functions as F

from tallymill import catalog
from tallymill.operators.features import drop_zero_rows
from tallymill.session import run_concurrently
from tallymill.sources.tables import read_table
from tests.support import plan_of, parametrize_reports


def find_disallowed_operators(plan: str) -> list[str]:
    operators = "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"
    return [operator for operator in operators if operator in plan]


def test_cross_join_is_detected_from_any_thread(spark):
    df = spark.range(3)
    plans = run_concurrently(spark, plan_of, [df, df.crossJoin(df)] * 10)
    assert [bool(find_disallowed_operators(plan)) for plan in plans] == [
        False,
        True,
    ] * 10


@parametrize_reports("wine_high_ph_samples")
def test_filters_are_pushed_down_to_scan(result):
    assert "GreaterThan(ph,4.0)" in result.plan


def test_drop_zero_rows_on_few_columns_filters_at_scan(spark, data_dir):
    with_family_df = drop_zero_rows(
        read_table(spark, data_dir, "passengers"), ["sibsp", "parch"]
    )
    assert "DataFilters: [(cast(sibsp" in plan_of(with_family_df)
    assert (
        with_family_df.agg(F.min(F.greatest(F.abs("sibsp"), F.abs("parch")))).first()[0]
        == 1
    )


@parametrize_reports("map_tag_key_classes")
def test_unused_nested_fields_are_pruned(result):
    assert "struct<kind:string,tags:array<struct<k:string>>>" in result.plan
