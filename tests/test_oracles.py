import duckdb
import pandas as pd
import pytest

from ledgerline.plans import cleaning, closing, employees, reports, summaries
from ledgerline.plans.duckdb_sql import ORACLES

QUERIES = {
    "clean_sales": cleaning.clean_sales, "quarantine_sales": cleaning.quarantine_sales,
    "clean_expenses": cleaning.clean_expenses, "quarantine_expenses": cleaning.quarantine_expenses,
    "region_dimension": cleaning.region_dimension, "hourly_profit_summary": summaries.hourly_profit_summary,
    "daily_profit_summary": summaries.daily_profit_summary, "hourly_expense_summary": summaries.hourly_expense_summary,
    "weekly_profit_history": summaries.weekly_profit_history, "employee_leaderboard": reports.employee_leaderboard,
    "seller_concentration": reports.seller_concentration, "revenue_by_category": reports.revenue_by_category,
    "line_pricing_check": reports.line_pricing_check, "regional_cost": reports.regional_cost,
    "expense_categories": reports.expense_categories, "refunds_by_region": reports.refunds_by_region,
    "week_of_month": reports.week_of_month_report,
    "orphan_region_facts": reports.orphan_region_facts,
    "employee_cost_vs_revenue": reports.employee_cost_vs_revenue,
    "employee_history": employees.employee_history,
    "current_employees": employees.current_employees,
    "headcount_by_department": employees.headcount_by_department,
    "distinct_employees": employees.distinct_employees,
    "employee_snapshot_asof": employees.employee_snapshot_asof,
    "payroll_run": employees.payroll_run,
    "salary_band_check": employees.salary_band_check,
    "employee_change_audit": employees.employee_change_audit,
    "transfer_flows": employees.transfer_flows,
    "monthly_attrition": employees.monthly_attrition,
    "sales_by_department_asof": employees.sales_by_department_asof,
    "top_products_by_region": reports.top_products_by_region,
    "region_revenue_share": reports.region_revenue_share,
    "quarantine_reasons": cleaning.quarantine_reasons,
    "expense_by_category_daily": reports.expense_by_category_daily,
    "season_weights": reports.season_weights,
    "hourly_sales_by_run": summaries.hourly_sales_by_run,
    "late_sales_excluded": summaries.late_sales_excluded,
    "hourly_expense_by_run": summaries.hourly_expense_by_run,
    "hourly_profit_by_run": summaries.hourly_profit_by_run,
    "daily_profit_by_run": summaries.daily_profit_by_run,
    "week_to_date_profit": summaries.week_to_date_profit,
    "previous_week_profit": summaries.previous_week_profit,
    "trading_calendar_flags": reports.trading_calendar_flags,
    "payroll_vs_booked_salary": employees.payroll_vs_booked_salary,
    "employee_history_by_run": employees.employee_history_by_run,
    "flatten_employee_changes": employees.flatten_employee_changes,
    "hourly_daily_reconciliation": summaries.hourly_daily_reconciliation,
    "product_daily_velocity": reports.product_daily_velocity,
    "month_end_close": closing.month_end_close,
    "employment_check": employees.employment_check,
    "enriched_sales": reports.enriched_sales,
}
TABLES = ["sales_messages", "expense_messages", "employee_messages", "region_messages", "product_catalog"]


def _norm(df: pd.DataFrame):
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").map(lambda v: None if v is None or v != v or str(v) == "NaT" else str(v).removesuffix(" 00:00:00"))
        elif str(s.dtype).startswith("float"):
            df[c] = s.round(9)
        elif s.dtype == object:
            df[c] = s.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes))
                          else (str(v) if v is not None and not isinstance(v, (str, float, int)) else v))
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(map(tuple, df.values.tolist()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def con(request, data_dir):
    root = f"{data_dir}/{request.param}"
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield c, root
    c.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, con, name):
    c, root = con
    want = c.execute(ORACLES[name]).fetchdf()
    got = QUERIES[name](spark, root).select(*want.columns).toPandas()
    assert _norm(got) == _norm(want)
