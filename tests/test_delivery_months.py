"""Monthly figures do not depend on how order lines arrive.  Small rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from support import assert_same, duck

from sparkfolio.plans import delivery_months
from sparkfolio.sources import TableStore

LINES = "order_id long, user_id long, order_date date, meal_id long, order_quantity int"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql_and_a_rerun_too(spark, data_dirs, folder):
    if folder not in data_dirs:
        pytest.skip(f"no {folder} tables")
    for _ in range(2):
        assert_same(delivery_months.delivery_late_lines_refresh(spark, data_dirs[folder]), duck(data_dirs[folder]), delivery_months.MONTHLY_SALES_SQL)


def test_batches_touch_only_their_months(spark, scratch_dir, monkeypatch):
    day = lambda m: dt.date(2024, m, 9)
    meals = spark.createDataFrame([(1, Decimal("2.50"), None), (1, Decimal("3.00"), None), (2, None, None)], "meal_id long, meal_price decimal(8,2), meal_cost decimal(8,2)")
    batch = lambda *rows: spark.createDataFrame(rows, LINES)
    first = batch((1, 7, day(1), 1, 2), (1, 7, day(1), 2, 1), (2, 8, day(2), 2, 1), (3, 8, None, 1, 1))
    late = batch((1, 7, day(1), 1, 1), (4, 9, day(1), None, None))
    store = TableStore(spark, f"{scratch_dir}/months")
    sales = delivery_months.MonthlySales(store)
    assert sales.load("first", first, meals)

    # A job that stops after the lines, before the figures, leaves the earlier figures.
    save = store.save
    def stop(df, name, *rest):
        if name.startswith("figures"):
            raise InterruptedError
        return save(df, name, *rest)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "save", stop)
        delivery_months.MonthlySales(store, ["first"]).load("late", late, meals)
    before = [(day(1).replace(day=1), 2, 1, 1, Decimal("11.00")), (day(2).replace(day=1), 1, 1, 1, None)]
    assert sorted(map(tuple, sales.table().collect())) == before

    assert sales.load("late", late, meals)
    assert [tuple(r) for r in store.load(sales.name("figures", "late")).collect()] == [(day(1).replace(day=1), 4, 2, 2, Decimal("16.50"))]
    assert not sales.load("late", late, meals) and not sales.load("first", first, meals)
    assert sorted(map(tuple, sales.table().collect())) == [(day(1).replace(day=1), 4, 2, 2, Decimal("16.50")), before[1]]


def test_stored_lines_are_not_read_for_their_months(spark, scratch_dir, monkeypatch):
    meals = spark.createDataFrame([(1, Decimal("2.50"), None)], "meal_id long, meal_price decimal(8,2), meal_cost decimal(8,2)")
    dated = spark.createDataFrame([(1, 7, dt.date(2024, m, 9), 1, 2) for m in (1, 2, 2)] + [(None, None, dt.date(2024, 2, 1), None, None), (2, 8, None, 1, 1)], LINES)
    sales = delivery_months.MonthlySales(TableStore(spark, f"{scratch_dir}/written_months"))
    with monkeypatch.context() as patch:
        patch.setattr(type(dated), "collect", None)
        assert sales.load("dated", dated, meals)
        assert sales.load("undated", dated.where("order_date IS NULL"), meals)
    assert sorted(map(tuple, sales.table().collect())) == [(dt.date(2024, 1, 1), 1, 1, 1, Decimal("5.00")), (dt.date(2024, 2, 1), 3, 2, 2, Decimal("10.00"))]
