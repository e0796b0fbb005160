"""Whole jobs over businesses, companies and CSV files, on stored tables and made-up rows."""

import pytest
from support import assert_same, duck

from sparkfolio.plans import businesses, delivery, olympics, unicorns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (businesses.biz_oldest_report, businesses.OLDEST_REPORT_SQL),
    (unicorns.unicorn_report, unicorns.UNICORN_REPORT_SQL),
    (unicorns.unicorn_investor_portfolios, unicorns.INVESTOR_PORTFOLIOS_SQL),
    (olympics.oly_dashboard_report, olympics.DASHBOARD_SQL),
    (olympics.oly_top_gold_athletes, olympics.TOP_GOLD_ATHLETES_SQL),
    (olympics.oly_nobel_country_events, olympics.NOBEL_COUNTRY_EVENTS_SQL),
    (olympics.oly_medal_table, olympics.MEDAL_TABLE_SQL),
    (businesses.biz_founding_range, businesses.FOUNDING_RANGE_SQL),
    (unicorns.unicorn_companies, unicorns.COMPANIES_SQL),
    (delivery.delivery_meal_companions, delivery.MEAL_COMPANIONS_SQL),
])
def test_job_matches_sql(spark, data_dirs, folder, job, sql):
    if folder not in data_dirs:
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, data_dirs[folder]), duck(data_dirs[folder]), sql)


def test_csv_keeps_awkward_text(spark, scratch_dir):
    from sparkfolio.sources import load_csv, save_csv
    # Made-up text with everything that CSV has to quote or escape.
    texts = ["", None, '"', 'a "b", c', "back\\slash\\", " spaces ", "two\nlines", "cr\r\nlf", "é,ß", "\\\"", "null", ","]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    save_csv(df, f"{scratch_dir}/csv")
    assert sorted(load_csv(spark, f"{scratch_dir}/csv", df.schema, multi_line=True).collect()) == sorted(df.collect())
