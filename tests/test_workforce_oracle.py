"""The workforce jobs agree with their reference SQL, on the regular test
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from staffline.plans import jobs
from staffline.plans import workforce_sql as sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "current_department": sql.CURRENT_DEPARTMENT_SQL,
    "current_manager": sql.CURRENT_MANAGER_SQL,
    "current_salary": sql.CURRENT_SALARY_SQL,
    "age_at_hire": sql.AGE_AT_HIRE_SQL,
    "all_employees": sql.ALL_EMPLOYEES_SQL,
    "age_stats": sql.AGE_STATS_SQL,
    "age_stats_by_gender": sql.AGE_STATS_BY_GENDER_SQL,
    "age_stats_by_department": sql.AGE_STATS_BY_DEPARTMENT_SQL,
    "salary_stats": sql.SALARY_STATS_SQL,
    "salary_by_gender": sql.SALARY_BY_GENDER_SQL,
    "salary_by_department": sql.SALARY_BY_DEPARTMENT_SQL,
    "salary_by_department_gender": sql.SALARY_BY_DEPARTMENT_GENDER_SQL,
    "salary_by_hire_year": sql.SALARY_BY_HIRE_YEAR_SQL,
    "hire_cohort_by_gender": sql.HIRE_COHORT_BY_GENDER_SQL,
    "salary_history_by_year": sql.SALARY_HISTORY_BY_YEAR_SQL,
    "department_positional_median": sql.DEPARTMENT_POSITIONAL_MEDIAN_SQL,
    "summary_report": sql.SUMMARY_REPORT_SQL,
    "manager_vs_department": sql.MANAGER_VS_DEPARTMENT_SQL,
    "manager_roster": sql.MANAGER_ROSTER_SQL,
    "manager_salaries": sql.MANAGER_SALARIES_SQL,
}

SORTED = {"salary_by_department", "manager_vs_department", "manager_roster"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, folder)
    expected = duck_for(folder).execute(CASES[name]).fetchall()
    assert_same(result, expected, ordered=name in SORTED)
