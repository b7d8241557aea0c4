"""Persist text hits and update them incrementally by keyword or by database."""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.functions.patterns import validate_keywords
from catalogsift.operators.databases import (
    DatabaseScope,
    database_scope,
    select_databases,
)
from catalogsift.operators.hits import text_hits
from catalogsift.operators.matching import KeywordList, Keywords, keyword_table
from catalogsift.operators.report import expand_keyword_flags
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.tables import KeyedTable, LedgerTable, Table
from catalogsift.sources.workspace import checkpoint

HIT_SCHEMA = "db string, object_id bigint, keyword string"

# Default minimum number of waves (batches) and maximum wave size for a resumable search.
MIN_WAVES = 4
MAX_WAVE_SIZE = 500


def record_or_validate_search_terms(
    spark: SparkSession,
    path: str,
    databases: DatabaseScope,
    keywords: Keywords | None = None,
) -> None:
    """Record the search terms for the store at ``path``, or validate them against the saved ones.

    Raises:
        ValueError: If a keyword, database or collation differs, which would leave hits missing.
    """
    terms = databases.rules.select(F.lit("database").alias("kind"), "db", "rule")
    if keywords is not None:
        terms = terms.union(
            keywords.table(spark).select(F.lit("keyword"), "keyword", F.lit(None))
        )
    terms_table = Table(spark, f"{path}/terms", "kind string, name string, rule int")
    terms = terms.toDF(*terms_table.schema.names)
    if not terms_table.labels():
        terms_table.replace(terms)
        return
    term_counts = terms_table.read().union(terms).groupBy(terms.columns).count()
    if mismatch := term_counts.filter(F.col("count") == 1).first():
        raise ValueError(
            f"the hits in {path} are those of a search that differs in the {mismatch.kind} "
            f"{mismatch.name!r}; use a new output folder"
        )


class AppendableHitTable:
    """A table of text hits that supports adding keywords, searching only for the new ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the table at ``path``, which need not exist yet."""
        self._spark, self._path = spark, path
        self._table = LedgerTable(spark, path, HIT_SCHEMA, "keyword string")

    def add_keywords(
        self, definitions: DataFrame, databases: DatabaseScope, keywords: Iterable[str]
    ) -> list[str]:
        """Append hits for the keywords that are not stored yet, and return those keywords.

        ``databases`` must be the same on every call.
        """
        requested = validate_keywords(keywords)
        record_or_validate_search_terms(self._spark, self._path, databases)
        existing = set(self.keywords())
        new_keywords = [keyword for keyword in requested if keyword not in existing]
        if new_keywords:
            batch = KeywordList(new_keywords)
            self._table.add_step(
                text_hits(definitions, databases, batch), batch.table(self._spark)
            )
        return new_keywords

    def keywords(self) -> list[str]:
        """Return all searched keywords in report order, including those without hits."""
        return keyword_table(self._table.finished()).words

    def hits(self) -> DataFrame:
        """Return the stored hits: ``db``, ``object_id`` and ``keyword``."""
        return self._table.read()

    def report(self) -> DataFrame:
        """Return one row per object, with keyword flags and the match count as ``score``."""
        keywords = self.keywords()
        if not keywords:
            raise ValueError("no keywords are stored yet")
        grouped = (
            self.hits()
            .groupBy(*OBJECT_KEY)
            .agg(F.collect_list("keyword").alias("held"))
        )
        return expand_keyword_flags(
            grouped.withColumn("score", F.size("held")), keywords, OBJECT_KEY, ["score"]
        )


class DatabaseHitTable:
    """A table of text hits that can refresh some databases without rewriting the others' files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        databases: DatabaseScope,
        keywords: Keywords,
    ) -> None:
        """Open the table at ``path``; databases and keywords must match those first recorded."""
        record_or_validate_search_terms(spark, path, databases, keywords)
        self._table = KeyedTable(spark, f"{path}/hits", HIT_SCHEMA, ["db"])
        self._databases = databases
        self._keywords = keywords

    def update(self, definitions: DataFrame, changed_scope: DatabaseScope) -> None:
        """Atomically replace the hits for ``changed_scope``, clearing databases with no hits left.

        The first update searches all databases.
        """
        if not self._table.exists():
            self._table.replace(text_hits(definitions, self._databases, self._keywords))
            return
        hits = text_hits(definitions, changed_scope, self._keywords)
        updates = hits.unionByName(
            changed_scope.rules.select("db"), allowMissingColumns=True
        )
        self._table.merge(updates, delete_when=F.isnull("keyword"))

    def hits(self) -> DataFrame:
        """Return the current hits: ``db``, ``object_id`` and ``keyword``."""
        return self._table.read()


class ResumableSearch:
    """A restartable, long-running search that commits hits one wave (batch) of databases at a time.

    Each wave is a range of database names, so a snapshot partitioned or sorted by ``db`` is
    scanned only once in total. Use a separate path for each snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, catalog: Catalog, keywords: Keywords
    ) -> None:
        """Start a search at ``path``, or resume one with the same keywords and databases."""
        record_or_validate_search_terms(
            spark, path, database_scope(catalog.databases), keywords
        )
        self._table = LedgerTable(spark, path, HIT_SCHEMA, "db string")
        self._catalog = catalog
        self._keywords = keywords

    def pending(self) -> DataFrame:
        """Return the databases that have not been searched yet."""
        databases = select_databases(self._catalog.databases)
        return databases.join(self._table.finished(), "db", "left_anti")

    def run(self, wave_size: int | None = None, max_waves: int | None = None) -> int:
        """Search pending databases, up to ``max_waves`` waves; return how many databases remain."""
        if wave_size is None:
            total = select_databases(self._catalog.databases).count()
            wave_size = min(max(ceil(total / MIN_WAVES), 1), MAX_WAVE_SIZE)
        if wave_size < 1:
            raise ValueError("wave_size must be at least 1")
        remaining, wave_count = self.pending().count(), 0
        while remaining > 0 and (max_waves is None or wave_count < max_waves):
            wave_df = checkpoint(self.pending().orderBy("db").limit(wave_size))
            hits = text_hits(
                self._catalog.definitions, DatabaseScope(wave_df), self._keywords
            )
            self._table.add_step(hits, wave_df.select("db"))
            remaining = max(remaining - wave_size, 0)
            wave_count = wave_count + 1
        return remaining

    def hits(self) -> DataFrame:
        """Return the hits for completed databases: ``db``, ``object_id`` and ``keyword``."""
        return self._table.read()
