"""Shared query helpers for creating temporary warehouses and loading reference SQL."""

from importlib import resources

from pyspark.sql import SparkSession

from adledger.sources.inputs import DataFolder
from adledger.sources.scratch import create_scratch_dir
from adledger.sources.warehouse import DEFAULT_PROJECT, Dataset, Warehouse

_USES_DIRECTIVE = "-- uses:"


def create_temp_warehouse(
    spark: SparkSession, default_project: str = DEFAULT_PROJECT
) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), default_project)


def copy_history(data: DataFolder, dataset: Dataset) -> Dataset:
    """Copy the input folder's history table into a dataset and return the dataset."""
    dataset.history.create(data.history())
    return dataset


def create_dataset_with_history(data: DataFolder) -> Dataset:
    """Create a dataset in a temporary warehouse, seeded with the input folder's history."""
    return copy_history(data, create_temp_warehouse(data.spark).dataset())


def _load_sql(package: str, name: str, ctes: dict[str, str]) -> str:
    sql = (resources.files(package) / f"{name}.sql").read_text(encoding="utf-8")
    header = sql.partition("\n")[0]
    for cte_name in (
        header.removeprefix(_USES_DIRECTIVE).split()
        if header.startswith(_USES_DIRECTIVE)
        else ()
    ):
        if cte_name not in ctes:
            ctes[cte_name] = _load_sql(__name__, cte_name, ctes)
    return sql


def get_reference_sql(query) -> str | None:
    """Return a query's equivalent DuckDB SQL over the input tables, or None if it has none.

    A SQL file may start with `-- uses:` followed by the names of SQL files in this package, which
    are included as common table expressions.
    """
    if not (resources.files(query.__module__) / f"{query.__name__}.sql").is_file():
        return None
    ctes = {}
    statement = _load_sql(query.__module__, query.__name__, ctes)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"
