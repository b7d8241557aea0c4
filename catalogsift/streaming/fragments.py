"""Streaming keyword search over source text fragments."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.databases import database_scope
from catalogsift.operators.entities import exclude_system_objects, join_objects
from catalogsift.operators.hits import text_hits
from catalogsift.operators.matching import keyword_list
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.tables import Table
from catalogsift.streaming.feeds import StreamingPipeline, append_once


def build_completed_matches_pipeline(
    fragments: DataFrame, catalog: Catalog, keywords: Iterable[str], folder: str
) -> StreamingPipeline:
    """Build a pipeline that appends each object once, as soon as it has matched every keyword.

    State stores one small row per hit and no source text. Hits are deduplicated, so an object's
    count reaches the number of keywords in exactly one micro-batch.
    """
    required_keywords = keyword_list(keywords)
    hits = text_hits(fragments, database_scope(catalog.databases), required_keywords)
    completed = (
        hits.groupBy(*OBJECT_KEY)
        .count()
        .filter(F.col("count") == len(required_keywords.words))
    )
    schema = "db string, object_id bigint, object_name string, type string"
    table = Table(fragments.sparkSession, f"{folder}/matches", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache and count to evaluate the whole batch; a join to an empty table would skip it.
        try:
            if batch_df.persist().count() == 0:
                return
            matched_objects = catalog.objects.join(batch_df, OBJECT_KEY, "left_semi")
            enriched = join_objects(
                batch_df, catalog.replacing(catalog_objects=matched_objects)
            )
            append_once(
                table,
                exclude_system_objects(enriched).select(*table.schema.names),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    return StreamingPipeline(completed, table, write_batch, folder)
