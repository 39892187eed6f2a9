"""Comparison and audit jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from staffline.plans import audits_sql as asql
from staffline.plans import comparisons_sql as csql
from staffline.plans import jobs
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "salary_growth": csql.SALARY_GROWTH_SQL,
    "salary_growth_by_department": csql.SALARY_GROWTH_BY_DEPARTMENT_SQL,
    "department_vs_company": csql.DEPARTMENT_VS_COMPANY_SQL,
    "gender_gap_by_department": csql.GENDER_GAP_BY_DEPARTMENT_SQL,
    "employee_vs_department": csql.EMPLOYEE_VS_DEPARTMENT_SQL,
    "top_earner_vs_department": csql.TOP_EARNER_VS_DEPARTMENT_SQL,
    "top_paid_per_department": csql.TOP_PAID_PER_DEPARTMENT_SQL,
    "salary_as_of_date": csql.SALARY_AS_OF_DATE_SQL,
    "department_as_of_date": csql.DEPARTMENT_AS_OF_DATE_SQL,
    "manager_vs_department_as_of": csql.MANAGER_VS_DEPARTMENT_AS_OF_SQL,
    "salary_rank_slice": csql.SALARY_RANK_SLICE_SQL,
    "formatted_current_salaries": csql.FORMATTED_CURRENT_SALARIES_SQL,
    "sql_formatted_department_pay": csql.SQL_FORMATTED_DEPARTMENT_PAY_SQL,
    "salary_band_report": csql.SALARY_BAND_REPORT_SQL,
    "caseless_salary_cohorts": csql.CASELESS_SALARY_COHORTS_SQL,
    "promotion_intervals": csql.PROMOTION_INTERVALS_SQL,
    "key_violations": asql.KEY_VIOLATIONS_SQL,
    "snapshot_key_violations": asql.SNAPSHOT_KEY_VIOLATIONS_SQL,
    "departments_without_manager": asql.DEPARTMENTS_WITHOUT_MANAGER_SQL,
    "manager_terms": asql.MANAGER_TERMS_SQL,
    "manager_tenure_stats": asql.MANAGER_TENURE_STATS_SQL,
    "department_tenure_stats": asql.DEPARTMENT_TENURE_STATS_SQL,
    "salary_conflicts": asql.SALARY_CONFLICTS_SQL,
    "implausible_ages": asql.IMPLAUSIBLE_AGES_SQL,
    "gender_value_profile": asql.GENDER_VALUE_PROFILE_SQL,
    "employees_without_department": asql.EMPLOYEES_WITHOUT_DEPARTMENT_SQL,
    "employees_without_salary": asql.EMPLOYEES_WITHOUT_SALARY_SQL,
    "orphan_history_rows": asql.ORPHAN_HISTORY_ROWS_SQL,
    "invalid_history_periods": asql.INVALID_HISTORY_PERIODS_SQL,
    "department_ties": asql.DEPARTMENT_TIES_SQL,
    "overlapping_salary_periods": asql.OVERLAPPING_SALARY_PERIODS_SQL,
    "department_headcount_history": asql.DEPARTMENT_HEADCOUNT_HISTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, folder)
    expected = duck_for(folder).execute(CASES[name]).fetchall()
    assert_same(result, expected)
