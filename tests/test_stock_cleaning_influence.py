"""Stock run-outs, cleaned part sales and influence of investors, on stored tables and made-up rows."""

import datetime as dt

import pytest
from support import assert_same, duck, make_df

from sparkfolio.plans import investor_network, part_sales, stock
from sparkfolio.plans.investor_network import investor_influence, unicorn_investor_influence
from sparkfolio.sources.schemas import MEAL_ORDERS, MEAL_STOCK, PART_SALES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(stock.delivery_stock_runouts, stock.STOCK_RUNOUTS_SQL),
                                     (part_sales.moto_clean_sales, part_sales.CLEAN_SALES_SQL)])
def test_job_matches_sql(spark, data_dirs, folder, job, sql):
    if folder not in data_dirs:
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, data_dirs[folder]), duck(data_dirs[folder]), sql)


def test_runouts_last_until_stock_is_back(spark):
    day = lambda n: dt.date(2024, 1, n)
    orders = make_df(spark, [(1, 1, day(2), 7, 5), (2, 1, day(4), 7, 1), (3, 1, day(9), 7, 4), (4, 1, None, 7, 9)], MEAL_ORDERS.schema)
    stocked = make_df(spark, [(day(1), 7, 3), (day(6), 7, 3), (day(6), None, 3), (day(9), 8, 0)], MEAL_STOCK.schema)
    assert sorted(map(tuple, stock.stock_runouts(orders, stocked).collect())) == [(7, day(2), day(6), 3), (7, day(9), None, 4)]


def test_cleaning_repairs_sets_aside_and_repeats(spark):
    row = ("a", dt.date(2021, 7, 1), " north", "RETAIL ", "Engine", 3, 1.1, 3.31, "credit Card", 0.01)
    change = lambda **new: tuple(new.get(name, value) for name, value in zip(PART_SALES.schema.names, row, strict=True))
    rows = [row, change(order_number="b", total=3.32), change(order_number="c", warehouse="East", payment=None),
            change(order_number="d", quantity=None, total=9.0), change(order_number="e", payment_fee=float("nan")),
            change(order_number="f", total=1e300), change(order_number="g", date=dt.date(2021, 9, 1))]
    checked = part_sales.clean_sales(make_df(spark, rows, PART_SALES.schema))
    assert {r.order_number: r.problem for r in checked.collect()} == {
        "a": None, "b": "total", "c": "warehouse", "d": "quantity", "e": "payment_fee", "f": "total", "g": "date"}
    clean = checked.where("problem IS NULL")
    assert clean.select("warehouse", "client_type", "payment").first() == ("North", "Retail", "Credit card")
    assert part_sales.clean_sales(clean.drop("problem")).collect() == clean.collect()


def influence_by_hand(lists):
    """Partners and influence by repeating the definition until nothing changes."""
    shared = {}
    for names in lists:
        known = {n for n in names or () if n is not None}
        for a in known:
            for b in known - {a}:
                shared.setdefault(a, {}).setdefault(b, 0)
                shared[a][b] += 1
    value = dict.fromkeys(shared, 1.0)
    for _ in range(300):
        value = {i: 0.15 / len(shared) + 0.85 * sum(value[j] * n / sum(shared[j].values()) for j, n in of.items()) for i, of in shared.items()}
    return {i: (len(shared[i]), v) for i, v in value.items()}


def check_influence(result, lists):
    want = influence_by_hand(lists)
    got = {r.investor: (r.partners, r.influence) for r in result.collect()}
    assert {i: p for i, (p, _) in got.items()} == {i: p for i, (p, _) in want.items()}
    assert all(abs(got[i][1] / v - 1) < 0.001 for i, (_, v) in want.items())


def test_influence_follows_its_definition(spark, data_dirs):
    lists = [["a", "b", "b", None], ["a", "c"], ["a", "d", "c"], ["e", "f"], ["alone"], [], None, ["a", "b"]]
    check_influence(investor_influence(make_df(spark, [(x,) for x in lists], "select_investors array<string>")), lists)
    assert investor_influence(make_df(spark, [(["x"],)], "select_investors array<string>")).collect() == []
    lists = [r[0] for r in duck(data_dirs["sf0.01"]).execute("SELECT [select_investors] FROM companies").fetchall()]
    check_influence(unicorn_investor_influence(spark, data_dirs["sf0.01"]), [x[0] for x in lists])


def test_pairs_of_investors_are_never_broadcast(spark, monkeypatch):
    plans, keep = [], investor_network.checkpointed

    def record(df):
        kept = keep(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept

    monkeypatch.setattr(investor_network, "checkpointed", record)
    monkeypatch.setattr(investor_network, "BROADCAST_ROWS", 0, raising=False)
    lists = [["a", "b"], ["a", "c"], ["b", "c", "d"], ["d", None, "a"]]
    check_influence(investor_influence(make_df(spark, [(x,) for x in lists], "select_investors array<string>")), lists)
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
