"""Staff list jobs: lowest and highest salaries, department summaries and in-department ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ranking import positions_by_sort, rank_from_counts, top_n_per_group
from blotter.plans.sqlparts import round_half_up
from blotter.session import new_work_dir
from blotter.sources.files import read_csv_typed, write_single_csv
from blotter.sources.tables import read_table

# Declared schema of the headerless employee file.
EMPLOYEE_SCHEMA = "id BIGINT, name STRING, salary INT, dep_id INT"


def lowest_paid(employees: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest salaries, null salaries first, ties to the lower id. Planned as a
    per-task top-k followed by one merge of k rows per task."""
    return employees.orderBy(F.asc_nulls_first("salary"), F.asc("id")).limit(k)


def save_lowest_paid(result: DataFrame, path: str) -> None:
    """Write the result as one headerless CSV file in its order, replacing earlier output."""
    write_single_csv(result, path, header=False, sort_cols=[F.asc_nulls_first("salary"), F.asc("id")])


def top_paid(employees: DataFrame, n: int = 3) -> DataFrame:
    paid = employees.filter(F.col("salary").isNotNull())
    return top_n_per_group(paid, ["dep_id"], [F.desc("salary")], n).select("dep_id", "id", "name", "salary", "ranking")


def department_summary(employees: DataFrame) -> DataFrame:
    return employees.groupBy("dep_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("salary").alias("paid"),
        F.round(F.avg("salary"), 2).alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def salary_ranks(employees: DataFrame) -> DataFrame:
    """Rank (ties share, next skips; null salaries last) and unique position per department.

    Departments are very uneven, so neither figure sorts a department on one task: ranks
    come from head counts per (department, salary), positions from a distributed sort.
    """
    ranked = rank_from_counts(employees, ["dep_id"], "salary", rank_name="salary_rank")
    placed = positions_by_sort(ranked, ["dep_id"], [F.desc_nulls_last("salary"), F.asc("id")])
    return placed.select("id", "dep_id", "salary", "salary_rank", "position")


def load_employees_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless employee CSV with its declared schema."""
    return read_csv_typed(spark, path, EMPLOYEE_SCHEMA, header=False)


# Runners over a folder of tables.

def lowest_paid_employees(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The five lowest-paid employees; also saved as one headerless CSV file under ``out``
    (a fresh folder in the shared checkpoint location when not given)."""
    result = lowest_paid(read_table(spark, base, "employees"))
    save_lowest_paid(result, out or new_work_dir(spark, "lowest-paid"))
    return result


def top_paid_per_department(spark: SparkSession, base: str) -> DataFrame:
    return top_paid(read_table(spark, base, "employees"))


def department_salary_summary(spark: SparkSession, base: str) -> DataFrame:
    return department_summary(read_table(spark, base, "employees"))


def salary_rank_within_department(spark: SparkSession, base: str) -> DataFrame:
    return salary_ranks(read_table(spark, base, "employees"))


# The same results in DuckDB SQL.

LOWEST_PAID_EMPLOYEES_SQL = """
SELECT id, name, salary, dep_id FROM employees ORDER BY salary ASC NULLS FIRST, id LIMIT 5
"""

TOP_PAID_PER_DEPARTMENT_SQL = """
WITH r AS (SELECT *, rank() OVER (PARTITION BY dep_id ORDER BY salary DESC) AS ranking
           FROM employees WHERE salary IS NOT NULL)
SELECT dep_id, id, name, salary, CAST(ranking AS INTEGER) AS ranking FROM r WHERE ranking <= 3
"""

DEPARTMENT_SALARY_SUMMARY_SQL = f"""
SELECT dep_id, CAST(count(*) AS BIGINT) AS employees, CAST(count(salary) AS BIGINT) AS paid,
       {round_half_up('avg(salary)', 2)} AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM employees GROUP BY 1
"""

SALARY_RANK_WITHIN_DEPARTMENT_SQL = """
SELECT id, dep_id, salary,
       CAST(rank() OVER (PARTITION BY dep_id ORDER BY salary DESC NULLS LAST) AS INTEGER) AS salary_rank,
       CAST(row_number() OVER (PARTITION BY dep_id ORDER BY salary DESC NULLS LAST, id) AS INTEGER) AS position
FROM employees
"""
