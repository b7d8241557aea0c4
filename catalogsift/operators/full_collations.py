"""Search using each database's full collation instead of the three basic comparison rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.locales import (
    FoldingTable,
    build_folding_tables,
    fold_by_table,
    spark_collation,
)
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.matching import KeywordDictionary


class FullCollations:
    """The collations used by a set of databases, bounded by the few thousand a server supports.

    Attributes:
        names: The Spark collation names.
        scope: The database scope, where ``rule`` is the collation's index in `names`.
    """

    def __init__(self, databases: DataFrame) -> None:
        """Initialize from the ``db`` and ``collation_name`` of each database to search."""
        collation = F.coalesce("collation_name", F.lit(""))
        in_use = [name for (name,) in databases.select(collation).distinct().collect()]
        self.names = sorted(set(map(spark_collation, in_use)))
        indices = F.lit([self.names.index(spark_collation(name)) for name in in_use])
        rules = F.map_from_arrays(
            F.lit(in_use).cast("array<string>"), indices.cast("array<int>")
        )
        self.scope = DatabaseScope(databases, rule=rules[collation])
        self._alphabets = build_folding_tables(databases.sparkSession, self.names)

    def keywords(self, df: DataFrame) -> KeywordDictionary:
        """Build a dictionary of the distinct ``keyword`` values for matching within `scope`."""
        return _CollatedKeywords(df, self._alphabets)

    def with_collation(self, df: DataFrame) -> DataFrame:
        """Filter to the databases in scope and add the ``collation`` used to search each."""
        collation = F.get(F.lit(self.names).cast("array<string>"), "rule")
        return self.scope.with_rule(df).withColumn("collation", collation).drop("rule")


class _CollatedKeywords(KeywordDictionary):
    def __init__(
        self, keywords: DataFrame, folding_tables: Sequence[FoldingTable]
    ) -> None:
        super().__init__(keywords)
        self._alphabets = folding_tables

    def forms(self, keyword: str) -> list[str]:
        return [folding_table.fold(keyword) for folding_table in self._alphabets]

    def fold(self, df: DataFrame, column: str, lowered: Column | bool) -> DataFrame:
        folded = fold_by_table(column, "rule", F.lit(lowered), self._alphabets)
        return df.withColumn("folded", folded).drop(column)
