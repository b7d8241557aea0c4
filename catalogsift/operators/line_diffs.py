"""Line-level diffs: the source lines added or removed by each logged change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.changes import VERSION_COLUMNS, is_drop
from catalogsift.operators.skew import with_range_slice, with_previous
from catalogsift.operators.texts import Passages
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.workspace import stash

_CHANGE_COLUMNS = ["change_id", *OBJECT_KEY, "changed_at", "previous_change_id"]


def changed_lines(definitions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per change and ``line_text`` where ``times_before != times_after``.

    The snapshot text is each object's baseline. A drop clears the text, and any other change
    replaces it, unless the new text is encrypted. Empty lines and lines that only moved are
    ignored. Changes are ordered using only their identifiers, so an object's text versions are
    never collected in a single task.
    """
    applied_changes = changes.filter(is_drop() | F.isnotnull("text"))
    sliced = with_range_slice(
        applied_changes.select(*OBJECT_KEY, *VERSION_COLUMNS).distinct(),
        OBJECT_KEY,
        VERSION_COLUMNS,
    )
    change_pairs = with_previous(
        sliced, OBJECT_KEY, VERSION_COLUMNS, "change_id", "previous_change_id"
    )
    change_pairs = stash(change_pairs.select(*_CHANGE_COLUMNS), "steps")

    versions = applied_changes.filter(~is_drop()).select(
        F.col("change_id").alias("version"), "text"
    )
    diff_sides = F.posexplode(F.array("previous_change_id", "change_id")).alias(
        "side", "version"
    )
    logged_texts = change_pairs.select("*", diff_sides).join(
        versions.dropDuplicates(["version"]), "version"
    )

    first_changes = change_pairs.filter(F.isnull("previous_change_id")).withColumn(
        "side", F.lit(0)
    )
    passages = Passages(
        definitions.join(first_changes, OBJECT_KEY, "left_semi"), breaks="\n"
    ).rows
    texts = logged_texts.unionByName(
        passages.join(first_changes, OBJECT_KEY), allowMissingColumns=True
    )
    count_before, count_after = (F.count_if(F.col("side") == side) for side in (0, 1))
    return (
        texts.select(
            *_CHANGE_COLUMNS,
            "side",
            F.explode(F.split("text", r"\r?(\n|\z)")).alias("line_text")
        )
        .filter(F.col("line_text") != "")
        .groupBy(*_CHANGE_COLUMNS, "line_text")
        .agg(count_before.alias("times_before"), count_after.alias("times_after"))
        .filter(F.col("times_before") != F.col("times_after"))
    )
