"""Select the databases to search and the text comparison rule for each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.collation import IGNORE_CASE, collation_rule
from catalogsift.functions.names import parse_list_items
from catalogsift.sources.snapshot import Catalog

FLAT, DETAILED = PROFILES = ("flat", "detailed")

# Lowercase system database names. Only the flat profile searches the last one (ssisdb).
SYSTEM_DATABASES = ("master", "model", "msdb", "tempdb", "ssisdb")

DatabaseList = str | Sequence[str] | None


def is_system_database(name: Column | str, profile: str = DETAILED) -> Column:
    """Return whether the profile excludes ``name`` as a system database (case-insensitive)."""
    return F.lower(name).isin(
        *(SYSTEM_DATABASES[:-1] if profile == FLAT else SYSTEM_DATABASES)
    )


def exclude_system_databases(df: DataFrame, profile: str = DETAILED) -> DataFrame:
    """Filter to rows from user databases, including databases missing from the catalog."""
    return df.filter(~is_system_database("db", profile))


def is_searchable(profile: str) -> Column:
    """Return whether the profile can search a catalog database; detailed skips offline ones."""
    is_user_db = ~is_system_database("db", profile)
    return is_user_db if profile == FLAT else is_user_db & F.isnotnull("collation_name")


def times_listed(name: Column | str, listed: DatabaseList) -> Column:
    """Count case-insensitive occurrences of ``name`` in ``listed``, or return 1 without a list.

    A string is parsed leniently as a comma-separated list. Names in a sequence are used as is.
    """
    if listed is None:
        return F.lit(1)
    if isinstance(listed, str):
        items = F.array_remove(parse_list_items(F.lit(listed)), "")
    else:
        items = F.lit(list(listed)).cast("array<string>")
    return F.size(F.filter(items, lambda item: F.lower(item) == F.lower(name)))


def select_databases(
    databases: DataFrame, profile: str = DETAILED, listed: DatabaseList = None
) -> DataFrame:
    """Return the catalog databases the profile can search, filtered to ``listed`` if given."""
    return databases.filter(is_searchable(profile) & (times_listed("db", listed) > 0))


class DatabaseScope:
    """A set of databases to search, used to filter any table with a ``db`` column.

    Tables partitioned by ``db`` get partition pruning regardless of the scope's size. Up to
    `MAX_INLINE` databases are inlined as literal predicates, which also skip row groups in tables
    that are only sorted. Larger scopes use a broadcast join with dynamic partition pruning. Above
    `MAX_BROADCAST`, a regular join is used.

    Attributes:
        rules: Each database's name (``db``) and comparison ``rule``.
    """

    MAX_INLINE = 2_000
    MAX_BROADCAST = 2_000_000

    def __init__(self, databases: DataFrame, rule: Column | None = None) -> None:
        """Build a scope from the ``db`` column; ``rule`` defaults to that of ``collation_name``."""
        rule = collation_rule(F.col("collation_name")) if rule is None else rule
        self.rules = databases.select("db", rule.alias("rule"))
        rows = self.rules.limit(self.MAX_INLINE + 1).collect()
        self._inline = len(rows) <= self.MAX_INLINE
        if self._inline:
            self._member = _db_in_filter([row.db for row in rows])
            self._rule = F.lit(IGNORE_CASE)
            for rule_id in sorted({row.rule for row in rows} - {IGNORE_CASE}):
                uses_rule = _db_in_filter(
                    [row.db for row in rows if row.rule == rule_id]
                )
                self._rule = F.when(uses_rule, rule_id).otherwise(self._rule)
        else:
            count, min_db, max_db = self.rules.agg(
                F.count("*"), F.min("db"), F.max("db")
            ).first()
            # Dynamic partition pruning needs a filter on this side. This one is pushed to the scan.
            filtered_df = self.rules.filter(F.col("db").between(min_db, max_db))
            self._table = (
                F.broadcast(filtered_df) if count <= self.MAX_BROADCAST else filtered_df
            )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows from the databases in scope."""
        if self._inline:
            return df.filter(self._member)
        return df.join(self._table, "db", "left_semi")

    def with_rule(self, df: DataFrame) -> DataFrame:
        """Filter to the databases in scope and add each database's comparison ``rule``."""
        if self._inline:
            return self.restrict(df).withColumn("rule", self._rule)
        return df.join(self._table, "db")

    def pruning(self, catalog: Catalog) -> Catalog:
        """Return a catalog for searching this scope without scanning other databases.

        Literal predicates are pushed down through unions and joins, but dynamic pruning is not.
        """
        if self._inline:
            return catalog
        return Catalog(lambda name: self.restrict(catalog.table(name)), catalog.hubs)


def database_scope(
    databases: DataFrame, profile: str = DETAILED, listed: DatabaseList = None
) -> DatabaseScope:
    """Build the scope for a search, defaulting to all online user databases."""
    return DatabaseScope(select_databases(databases, profile, listed))


def _db_in_filter(names: Sequence[str]) -> Column:
    """Build ``db IN (...)`` in a single JVM call; ``isin`` makes several calls per name.

    Names are hex-encoded so that none of their characters can be interpreted as SQL.
    """
    literals = ", ".join(f"CAST(X'{name.encode().hex()}' AS STRING)" for name in names)
    return F.expr(f"db IN ({literals})") if names else F.lit(False)
