"""Load staff records into normalized tables and compute standard salary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.aggregates import rank_groups
from tablescope.operators.skew import lookup_join
from tablescope.runtime.storage import materialize
from tablescope.sources.catalog import Database, TableSpec

DEPARTMENT = TableSpec(
    "department",
    {"dept_name": "string", "dept_id": "bigint"},
    ["dept_id"],
    ["dept_name"],
)
STAFF = TableSpec(
    "staff",
    {
        "person_id": "bigint",
        "seniority_level": "string",
        "person_name": "string",
        "scientist_bool": "string",
        "dept_id": "bigint",
        "salary": "int",
    },
    primary_key=["person_id"],
    required=["seniority_level", "scientist_bool", "dept_id", "salary"],
    foreign_keys={"dept_id": ("department", "dept_id")},
)


def load_staff(personnel: DataFrame, folder: str) -> Database:
    """Normalize flat personnel records into `department` and `staff`, overwriting any previous load.

    A department's ID is a hash of its name, so it is stable across loads. The primary key check would catch
    a hash collision.
    """
    employees = personnel.withColumn("dept_id", F.xxhash64("dept_name"))
    departments = materialize(
        employees.select("dept_id", "dept_name").distinct(), "departments"
    )
    staff = employees.select(
        "person_id",
        "person_name",
        "dept_id",
        "seniority_level",
        "scientist_bool",
        "salary",
    )
    database = Database(personnel.sparkSession, folder, [DEPARTMENT, STAFF])
    database.load({"department": departments, "staff": staff})
    return database


def compute_salary_stats(database: Database) -> DataFrame:
    """Compute headcount and mean salary per group for each dimension (`question`) in a single pass.

    Grouping is case-insensitive. Groups are ranked by mean salary: ascending for departments, descending otherwise.
    """
    seniority = F.upper("seniority_level")
    scientist_flag = F.upper("scientist_bool")
    dimensions = {
        "department": F.upper("dept_name"),
        "seniority": seniority,
        "intern": F.when(seniority == "INTERN", seniority),
        "scientist": F.when(scientist_flag.isin("TRUE", "FALSE"), scientist_flag),
        "consultant": F.when(seniority == "CONSULTANT", scientist_flag),
    }
    employees = lookup_join(
        database.table("staff"), database.table("department"), "dept_id", "inner"
    )
    salary_stats = (
        employees.withColumns(dimensions)
        .unpivot("salary", list(dimensions), "question", "group_value")
        .dropna(subset="group_value")
        .groupBy("question", "group_value")
        .agg(
            F.count("*").alias("n_people"),
            (F.sum("salary") / F.count("*")).alias("avg_salary"),
        )
        .withColumn(
            "_rank", F.expr("if(question = 'department', avg_salary, -avg_salary)")
        )
    )
    return rank_groups(salary_stats, ["_rank", "group_value"], within="question").drop(
        "_rank"
    )
