"""Reconstruct keyword history from the snapshot and the change log.

An object's initial keywords come from its snapshot fragments. A drop clears them, and any other
change replaces them with the keywords in the change's text. Text is reduced to its matched
keywords before any shuffle.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.functions.names import flag_columns
from catalogsift.functions.times import utc_date
from catalogsift.operators.changes import VERSION_COLUMNS, is_drop, latest_changes
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.hits import collect_keywords_by_object
from catalogsift.operators.matching import KeywordList, with_matched_keywords
from catalogsift.operators.skew import with_range_slice, with_previous, with_rank
from catalogsift.sources.schemas import OBJECT_KEY


def keyword_states_after_changes(
    changes: DataFrame, databases: DatabaseScope, keywords: KeywordList
) -> DataFrame:
    """Replace each change's text with ``held``, the keywords present after the change."""
    after_images = changes.withColumn("text", F.when(~is_drop(), F.col("text")))
    return with_matched_keywords(databases.with_rule(after_images), keywords)


class KeywordTimeline:
    """The history of which keywords each object contained."""

    def __init__(
        self,
        definitions: DataFrame,
        changes: DataFrame,
        databases: DatabaseScope,
        keywords: KeywordList,
    ) -> None:
        """Combine a snapshot's fragments with the changes that were logged after it."""
        self._changes = changes
        self._words = keywords.words
        change_states = keyword_states_after_changes(
            changes, databases, keywords
        ).select(*OBJECT_KEY, *VERSION_COLUMNS, "held")
        # The snapshot's state has a null version, which sorts before every change.
        initial_states = collect_keywords_by_object(definitions, databases, keywords)
        self._states = change_states.unionByName(
            initial_states, allowMissingColumns=True
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return objects matching a keyword at ``timestamp``, with flags and last ``change_id``."""
        if timestamp.tzinfo is None:
            raise ValueError("the moment needs a time zone")
        states = self._states.filter(
            F.isnull("changed_at") | (F.col("changed_at") <= timestamp)
        )
        flags = flag_columns(F.col("held"), self._words, [*OBJECT_KEY, "change_id"])
        matched = latest_changes(states).filter(F.size("held") > 0)
        return matched.select(*OBJECT_KEY, *flags, "change_id")

    def periods(self) -> DataFrame:
        """Return one row per continuous period in which an object contained a keyword.

        Periods that start at the snapshot have null ``from_change_id`` and ``valid_from``. Open
        periods have null ``to_change_id`` and ``valid_to``.
        """
        key = [*OBJECT_KEY, "keyword"]
        # Gains and losses of a keyword alternate, so each consecutive pair forms one period.
        ranked = with_rank(self._turns(), key, VERSION_COLUMNS, "turn")
        is_gain = F.col("gained")
        return ranked.groupBy(
            *key, F.ceil(F.col("turn") / 2).cast("int").alias("period_no")
        ).agg(
            F.max(F.when(is_gain, F.col("change_id"))).alias("from_change_id"),
            F.max(F.when(is_gain, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~is_gain, F.col("change_id"))).alias("to_change_id"),
            F.max(F.when(~is_gain, F.col("changed_at"))).alias("valid_to"),
        )

    def daily_trend(self) -> DataFrame:
        """Count gains, losses and end-of-day objects per keyword and UTC date with any change."""
        change_date = utc_date("changed_at").alias("change_date")
        date_spine = self._changes.select(change_date).distinct()
        date_spine = date_spine.withColumn("keyword", F.explode(F.lit(self._words)))
        running_window = Window.partitionBy("keyword").orderBy("change_date")
        return (
            self._turns()
            .select("keyword", change_date, "gained")
            .unionByName(date_spine, allowMissingColumns=True)
            .groupBy("keyword", "change_date")
            .agg(
                F.count_if("gained").alias("gained"),
                F.count_if(~F.col("gained")).alias("lost"),
            )
            .withColumn(
                "objects", F.sum(F.col("gained") - F.col("lost")).over(running_window)
            )
            .filter(F.isnotnull("change_date"))
        )

    def _turns(self) -> DataFrame:
        """Return one row per state and ``keyword`` ``gained`` or lost since the previous state.

        A duplicate change sorts directly after its original, so it produces no transition.
        """
        sliced = with_range_slice(self._states.distinct(), OBJECT_KEY, VERSION_COLUMNS)
        lagged = with_previous(sliced, OBJECT_KEY, VERSION_COLUMNS, "held", "before")
        previous = F.coalesce("before", F.array())
        keyword_diff = F.concat(
            F.array_except("held", previous), F.array_except(previous, "held")
        )
        transitions = lagged.withColumn("keyword", F.explode(keyword_diff))
        return transitions.withColumn(
            "gained", F.array_contains("held", F.col("keyword"))
        )
