"""Physical plans: filters and column lists reach the Parquet scan."""

from ferrysync.plans import scans


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reader_filter_is_pushed_into_the_scan(spark, tables):
    plan = plan_text(scans.filter_where(spark, tables))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(phone), EqualTo(status,1), StringStartsWith(phone,138)]" in plan
    assert "ReadSchema: struct<id:bigint,phone:string,status:tinyint>" in plan


def test_query_filter_on_unselected_column_is_pushed(spark, tables):
    plan = plan_text(scans.sql_with_where(spark, tables))
    assert "created_at" in plan.split("PushedFilters:")[1].split("]")[0]


def test_projection_prunes_columns(spark, tables):
    plan = plan_text(scans.map_columns(spark, tables))
    assert "ReadSchema: struct<ID:bigint,NAME:string,EMAIL:string>" in plan
