"""Detect definition drift between copies of an object in different databases."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.names import flag, flag_names
from catalogsift.functions.patterns import validate_keywords
from catalogsift.operators.databases import exclude_system_databases
from catalogsift.operators.entities import named_objects
from catalogsift.operators.skew import join_salted
from catalogsift.operators.texts import Passages, safe_break_chars
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.workspace import checkpoint, stash


def find_drifted_objects(catalog: Catalog, keywords: Iterable[str]) -> DataFrame:
    """Return one row per object whose name has differing definitions across user databases.

    ``copies`` counts the objects sharing a ``name_key``, ``versions`` their distinct definitions,
    and ``same_text`` the copies with this definition. One flag per literal keyword marks the copies
    that contain it. Definitions are compared only by digest, and the copies of a name are never
    collected into a single task.
    """
    words = validate_keywords(keywords)
    columns = [*OBJECT_KEY, "name_key", "copies", "versions", "same_text"]
    flags = (
        F.col("flags")[i].alias(name)
        for i, name in enumerate(flag_names(words, columns))
    )
    return _find_drifted_copies(catalog, words).select(*columns, *flags)


def find_differing_lines(catalog: Catalog) -> DataFrame:
    """For each drifted name, return the source lines present in only some of its ``copies``.

    ``with_line`` counts the copies containing the line; ``example_db`` is the first such database
    by name. Lines are trimmed before comparison, and blank lines are ignored.
    """
    copies = stash(
        _find_drifted_copies(catalog, []).select(*OBJECT_KEY, "name_key", "copies"),
        "copies",
    )
    texts = Passages(
        catalog.definitions.join(copies, OBJECT_KEY, "left_semi"), breaks="\n"
    ).rows
    trimmed_line = F.btrim("line", F.lit(" \t\r")).alias("line_text")
    return (
        texts.join(copies, OBJECT_KEY)
        .withColumn("line", F.explode(F.split("text", "\n")))
        .select(*copies.columns, trimmed_line)
        .filter(F.col("line_text") != "")
        .distinct()
        .groupBy("name_key", "line_text", "copies")
        .agg(F.count("*").alias("with_line"), F.min("db").alias("example_db"))
        .filter(F.col("with_line") < F.col("copies"))
    )


def _find_drifted_copies(catalog: Catalog, keywords: Sequence[str]) -> DataFrame:
    flags = {
        f"flag_{i}": flag(F.lower("text").contains(keyword.lower()))
        for i, keyword in enumerate(keywords)
    }
    texts = Passages(
        exclude_system_databases(catalog.definitions), safe_break_chars(keywords)
    )
    names = named_objects(catalog).select(
        *OBJECT_KEY, F.lower("object_name").alias("name_key")
    )
    digests = texts.digests(**flags).select(
        *OBJECT_KEY, "digest", F.array(*flags).alias("flags")
    )
    copies = checkpoint(digests.join(names, OBJECT_KEY))

    versions = copies.groupBy("name_key", "digest").agg(
        F.count("*").alias("same_text"),
        F.min("db").alias("first_db"),
        F.max("db").alias("last_db"),
    )
    drifted_names = (
        versions.groupBy("name_key")
        .agg(
            F.sum("same_text").alias("copies"),
            F.count("*").alias("versions"),
            (F.min("first_db") != F.max("last_db")).alias("spans_databases"),
        )
        .filter(F.col("spans_databases") & (F.col("versions") > 1))
    )
    drifted_versions = join_salted(
        versions, drifted_names, ["name_key"], spread_by=["digest"]
    )
    return join_salted(
        copies, drifted_versions, ["name_key", "digest"], spread_by=OBJECT_KEY
    )
