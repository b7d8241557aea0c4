"""Jobs that load a snapshot and check its data quality and search coverage."""

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators import quality
from catalogsift.sources.exports import export_databases, load_exports
from catalogsift.sources.quarantine import load_valid_lines
from catalogsift.sources.snapshot import Catalog, check_tables
from catalogsift.sources.tables import save_table
from catalogsift.sources.workspace import new_temp_path


def snapshot_folders_load(
    spark: SparkSession,
    snapshot: str,
    *,
    exported: bool = False,
    quarantine: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load per-database folders of text files into combined tables and return load counts.

    The snapshot is first exported to that layout, unless ``exported`` indicates it is already an
    export. A malformed line fails the load. With ``quarantine``, malformed lines are quarantined
    instead, and the result accounts for every input line.
    """
    output_dir = output or new_temp_path(spark, "shipped-snapshot")
    exports_dir = snapshot if exported else f"{output_dir}/exports"
    if not exported:
        export_databases(spark, Catalog.from_folder(spark, snapshot), exports_dir)
    if quarantine:
        return load_valid_lines(spark, exports_dir, f"{output_dir}/stacked")
    return quality.load_summary(
        load_exports(spark, exports_dir, f"{output_dir}/stacked")
    )


def snapshot_validate(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine duplicate and orphaned rows, and count them per object."""
    check_tables(
        spark,
        snapshot,
        ["catalog_databases", "catalog_schemas", *quality.CHECKED_TABLES],
    )
    invalid_df = quality.find_invalid_rows(Catalog.from_folder(spark, snapshot))
    return quality.problem_counts(
        save_table(invalid_df, output or new_temp_path(spark, "quarantine"))
    )


def search_coverage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the detailed search's coverage gaps per database, to help interpret empty results."""
    return quality.coverage(Catalog.from_folder(spark, snapshot))
