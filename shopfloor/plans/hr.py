"""Staff records of the head office: employees, departments, projects, hours and dependents.

Functions take the HR tables as DataFrames (employee, project, work, dependents) and return
DataFrames; changes return the new table with the images of the changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.expressions import fold_key
from shopfloor.operators.mutations import Mutation, delete_where, update_where


def employees_in_department(employee: DataFrame, dnum: int = 102) -> DataFrame:
    """Names of the employees of one department."""
    return employee.where(F.col("DNUM") == dnum).select("Fname", "Lname", "DNUM")


def project_assignments(employee: DataFrame, project: DataFrame, work: DataFrame) -> DataFrame:
    """Employees with the projects they work on and their hours; unassigned employees drop out.

    Work rows are joined to projects and employees on their keys (both sides unique per key).
    """
    return (
        work.join(project.select("PNumber", "Pname"), "PNumber", "inner")
        .join(employee.select("Ssn", "Fname", "Lname"), "Ssn", "inner")
        .select("Ssn", "Fname", "Lname", "Pname", "working_hours")
    )


def move_employee(employee: DataFrame, ssn: int = 1, dnum: int = 102) -> Mutation:
    """Move one employee to another department (a keyed update)."""
    return update_where(employee, F.col("Ssn") == ssn, {"DNUM": F.lit(dnum).cast("int")})


def delete_dependent(dependents: DataFrame, name: str) -> Mutation:
    """Delete every dependent of that name, ignoring case and trailing spaces."""
    return delete_where(dependents, fold_key("Name") == name.rstrip(" ").lower())
