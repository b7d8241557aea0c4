"""Streaming jobs over the change log.

Changes can be redelivered or arrive arbitrarily late and must still be counted exactly once, so
these jobs set no watermark. Their state stores only IDs and keywords, never source text.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.names import flag_columns
from catalogsift.functions.times import utc_date
from catalogsift.operators.changes import VERSION_COLUMNS, is_drop, latest_changes
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.history import keyword_states_after_changes
from catalogsift.operators.matching import Keywords, keyword_list, match_keywords
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.tables import KeyedTable, Table
from catalogsift.streaming.feeds import StreamingPipeline, append_once

_LIVE_COLUMNS = [*OBJECT_KEY, "name", "change_id", "changed_at"]


def change_alerts(
    changes: DataFrame, databases: DatabaseScope, keywords: Keywords, folder: str
) -> StreamingPipeline:
    """Append one alert per change and keyword matched in the object's name or new text.

    The state schema does not depend on the number of keywords, so more can be added between runs.
    """
    schema = (
        "change_id bigint, keyword string, db string, object_id bigint, changed_at timestamp, "
        "in_name boolean, in_text boolean"
    )
    table = Table(changes.sparkSession, f"{folder}/alerts", schema)
    in_text = F.col("place") == "text"
    unpivoted = databases.with_rule(changes.filter(~is_drop())).unpivot(
        [*OBJECT_KEY, *VERSION_COLUMNS, "rule"], ["name", "text"], "place", "value"
    )
    hits = match_keywords(unpivoted, "value", keywords, lowered=in_text)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = batch_df.groupBy(
            "change_id", "keyword", *OBJECT_KEY, "changed_at"
        ).agg(F.bool_or(~in_text).alias("in_name"), F.bool_or(in_text).alias("in_text"))
        append_once(table, alerts, batch_id)

    return StreamingPipeline(
        hits.dropDuplicates(["change_id", "keyword", "place"]),
        table,
        write_batch,
        folder,
    )


def current_matches(
    changes: DataFrame, databases: DatabaseScope, keywords: Iterable[str], folder: str
) -> StreamingPipeline:
    """Maintain one row per object whose latest change matches, with its keywords in ``held``.

    State tracks the latest change of every object, including non-matching ones, so an older
    change that arrives out of order cannot restore a deleted row.
    """
    schema = (
        "db string, object_id bigint, name string, change_id bigint, changed_at timestamp, "
        "held array<string>"
    )
    table = KeyedTable(changes.sparkSession, f"{folder}/matches", schema, OBJECT_KEY)
    states = keyword_states_after_changes(changes, databases, keyword_list(keywords))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(batch_df, delete_when=F.size("held") == 0)

    return StreamingPipeline(
        latest_changes(states.select(*table.columns)), table, write_batch, folder
    )


def with_keyword_flags(matches: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Replace ``held`` in the output of `current_matches` with one flag column per keyword."""
    flags = flag_columns(F.col("held"), keyword_list(keywords).words, _LIVE_COLUMNS)
    return matches.select(*_LIVE_COLUMNS, *flags)


def daily_counts(
    changes: DataFrame,
    databases: DatabaseScope,
    keywords: Iterable[str],
    folder: str,
    late_threshold: timedelta = timedelta(hours=24),
) -> StreamingPipeline:
    """Count on-time and late matching changes by UTC date, database and keyword.

    Lateness is derived from ``changed_at`` and ``received_at``, so the counts are independent
    of processing time.
    """
    key = ["change_date", "db", "keyword"]
    schema = "change_date date, db string, keyword string, on_time bigint, late bigint"
    table = KeyedTable(changes.sparkSession, f"{folder}/counts", schema, key)
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    is_late = (delay_micros > late_threshold // timedelta(microseconds=1)).alias(
        "is_late"
    )
    non_drop_changes = databases.with_rule(changes.filter(~is_drop()))
    counts = (
        match_keywords(non_drop_changes, "text", keyword_list(keywords), lowered=True)
        .select(
            "change_id",
            utc_date("changed_at").alias("change_date"),
            "db",
            "keyword",
            is_late,
        )
        .dropDuplicates(["change_id", "keyword"])
        .groupBy(*key)
        .agg(
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if("is_late").alias("late"),
        )
    )
    return StreamingPipeline(
        counts, table, lambda batch_df, _batch_id: table.merge(batch_df), folder
    )
