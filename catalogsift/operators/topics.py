"""Cluster objects into topics by the words in their source text."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.functions.text import LETTERS
from catalogsift.functions.tokenizer import CAMEL_CASE_SPLIT, Tokenizer
from catalogsift.operators.skew import join_salted
from catalogsift.operators.texts import Passages
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.workspace import checkpoint, stash

# Hash collisions are random, and more frequent if the vocabulary is too large to keep this ratio.
FEATURES_PER_WORD = 8
MAX_FEATURES = 1 << 18
LABEL_WORDS = 5

# Keep words of three or more letters, excluding the schema or alias qualifier before a dot.
_STRIP_QUALIFIERS = r"[\p{L}\w]+\]?\.([\p{L}\[])", r" \1"
_TOPIC_TOKENIZER = Tokenizer(
    LETTERS, matching="...", rewrites=(_STRIP_QUALIFIERS, CAMEL_CASE_SPLIT)
)

# SQL keywords, which reflect how a routine is written rather than what it is about.
SQL_STOP_WORDS = """
    all alter and begin bigint case catch close commit create cursor datetime dbo deallocate declare
    default delete distinct drop else end exec execute exists fetch for from function goto group
    having inner insert int into join left like max merge min not null nvarchar open outer print
    proc procedure raiserror return returns rollback rows select set sum table the then top tran
    transaction trigger try union update values varchar view when where while with
""".split()


def cluster_by_topic(
    definitions: DataFrame,
    objects: DataFrame,
    topics: int = 12,
    seed: int = 1,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Assign each distinct object a ``topic``, labelled with its distinctive ``topic_words``.

    All words of a text are hashed into a TF-IDF vector, and the vectors are clustered by spherical
    k-means. Topics are numbered from 1 by descending size; there are fewer than requested if the
    texts do not differ enough. Objects with only words common to all texts are assigned topic 0.

    A vector has `FEATURES_PER_WORD` features for each distinct word, up to ``max_features``. Each
    task holds that many values per topic. Using fewer features drops no words, but causes more hash
    collisions, which can merge topics.
    """
    if topics < 2:
        raise ValueError("topics must be at least 2")
    objects = stash(objects.select(*OBJECT_KEY), "objects")
    texts = Passages(definitions.join(objects, OBJECT_KEY, "left_semi"))
    counts = stash(
        texts.words(_TOPIC_TOKENIZER).filter(~F.col("word").isin(SQL_STOP_WORDS)),
        "words",
    )
    assignments = objects.withColumn("topic", F.lit(0))
    labels = []
    if (
        not counts.isEmpty()
        and not (vectors := _tfidf_vectors(counts, max_features)).isEmpty()
    ):
        model = KMeans(k=topics, seed=seed, distanceMeasure="cosine", maxIter=15).fit(
            vectors
        )
        clustered = stash(model.transform(vectors).drop("features"), "clusters")
        sizes = dict(clustered.groupBy("prediction").count().collect())
        by_size = sorted(sizes, key=lambda cluster: (-sizes[cluster], cluster))
        topic = F.array_position(F.lit(by_size), F.col("prediction")).cast("int")
        assignments = clustered.select(*OBJECT_KEY, topic.alias("topic"))
        labels = _topic_labels(
            counts, assignments, [sizes[cluster] for cluster in by_size]
        )
    label = F.get(F.lit([[], *labels]).cast("array<array<string>>"), "topic")
    object_topics = objects.join(assignments, OBJECT_KEY, "left").fillna(0, "topic")
    return object_topics.withColumn("topic_words", label)


def _tfidf_vectors(counts: DataFrame, max_features: int) -> DataFrame:
    """Return the non-zero TF-IDF vectors, using log-scaled term frequencies."""
    # Hashing words into features first bounds the bag-of-words size, even for the longest text.
    feature = F.pmod(F.xxhash64("word"), F.lit(4 * max_features)).alias("feature")
    log_scaled = F.array_repeat(
        "feature", F.ceil(F.log2(F.col("uses") + 1)).cast("int")
    )
    bags = (
        counts.groupBy(*OBJECT_KEY, feature)
        .agg(F.sum("uses").alias("uses"))
        .groupBy(*OBJECT_KEY)
        .agg(F.flatten(F.collect_list(log_scaled)).alias("bag"))
        .sortWithinPartitions(*OBJECT_KEY)
    )
    (n_words,) = counts.agg(F.approx_count_distinct("word")).first()
    n_features = min(max(FEATURES_PER_WORD * n_words, 1 << 12), max_features)
    hashing_tf = HashingTF(numFeatures=n_features, inputCol="bag", outputCol="uses")
    tf = checkpoint(hashing_tf.transform(bags).drop("bag"))
    tfidf = IDF(inputCol="uses", outputCol="features").fit(tf).transform(tf)
    return checkpoint(tfidf.drop("uses")).filter(
        F.array_max(F.unwrap_udt("features").values) > 0
    )


def _topic_labels(
    counts: DataFrame, assignments: DataFrame, sizes: list[int]
) -> list[list[str]]:
    """Return each topic's top words by relative document frequency inside minus outside it."""
    size = F.element_at(F.lit(sizes), F.col("topic"))
    outside_count = F.sum("count").over(Window.partitionBy("word")) - F.col("count")
    frequency_diff = F.col("count") / size - outside_count / F.greatest(
        sum(sizes) - size, F.lit(1)
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("lead"), "word")
    )
    top_words = (
        join_salted(counts, assignments, OBJECT_KEY, spread_by=["word"])
        .groupBy("topic", "word")
        .count()
        .withColumn("lead", frequency_diff)
        .filter(F.col("lead") > 0)
        .select("topic", rank.alias("place"), "word")
        .filter(F.col("place") <= LABEL_WORDS)
    )
    labels = [[] for _ in sizes]
    for topic, _, word in sorted(top_words.collect()):
        labels[topic - 1].append(word)
    return labels
