"""Split SQL text into code, comments and string literals.

Scanning left to right, ``--`` starts a comment up to the newline, ``/*`` a comment through the
first ``*/``, and ``'`` a string through the next ``'``. An unterminated comment or string extends
to the end of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.texts import PASSAGE_KEY, Passages
from catalogsift.sources.schemas import OBJECT_KEY

REGIONS = ("code", "comments", "strings")

# A line with none of these characters cannot change the lexer state of subsequent lines.
MULTILINE_MARKERS = ("'", "*")

_COMMENT_OR_STRING = r"(?s)(?=[-/'])(?:--[^\n]*+|/\*.*?(?:\*/|\z)|'[^']*+'?)"

# Possible lexer states at the start of a line: in code, in a block comment or in a string.
_OPENERS = ("", "/*", "'")


def self_contained_passages(
    definitions: DataFrame, thinned: Column | None = None
) -> DataFrame:
    """Return independently parsable passages, each prefixed with any delimiter still open.

    Each passage of a split text is scanned once per possible start state. The resulting state
    transitions, rather than the text itself, are chained to find each passage's actual start state.
    """
    passages = Passages(definitions, breaks="\n", thinned=thinned)
    if not passages.divided:
        return passages.rows
    transition_map = F.map_from_arrays(
        F.lit(list(_OPENERS)),
        F.array(
            *(
                _unclosed_delimiter(F.concat(F.lit(opener), "text"))
                for opener in _OPENERS
            )
        ),
    )
    openers = F.aggregate(
        F.col("steps")["left_open"],
        F.array(F.lit("")).cast("array<string>"),
        lambda acc, transition: F.array_append(acc, transition[F.element_at(acc, -1)]),
    )
    sorted_transitions = F.array_sort(
        F.collect_list(F.struct("passage", transition_map.alias("left_open"))),
        lambda a, b: F.signum(a["passage"] - b["passage"]).cast("int"),
    )
    start_states = (
        passages.of_long_texts()
        .groupBy(*OBJECT_KEY)
        .agg(sorted_transitions.alias("steps"))
        .select(
            *OBJECT_KEY,
            F.inline(F.arrays_zip(F.col("steps")["passage"], openers)).alias(
                "passage", "opener"
            ),
        )
    )
    prefixed_text = F.concat_ws("", "opener", "text").alias("text")
    return passages.rows.join(start_states, PASSAGE_KEY, "left").select(
        *PASSAGE_KEY, prefixed_text
    )


def split_regions(passages: DataFrame, separator: str) -> DataFrame:
    """Add a column for each of `REGIONS`, with its segments of ``text`` joined by ``separator``."""

    def concat_segments(is_string: bool) -> Column:
        segments = F.filter(
            "stretches", lambda segment: segment.startswith("'") == is_string
        )
        return F.concat_ws(separator, segments)

    region_cols = {
        "code": F.regexp_replace("text", _COMMENT_OR_STRING, separator),
        "comments": concat_segments(is_string=False),
        "strings": concat_segments(is_string=True),
    }
    segmented = passages.withColumn("stretches", _comments_and_strings(F.col("text")))
    return segmented.withColumns(region_cols).drop("stretches")


def _comments_and_strings(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_COMMENT_OR_STRING), 0)


def _unclosed_delimiter(lines: Column) -> Column:
    """Return the delimiter left open after complete lines, or an empty string if there is none.

    Only an unterminated block comment or string can include the trailing newline.
    """
    last_segment = F.try_element_at(_comments_and_strings(lines), F.lit(-1))
    opener = F.when(last_segment.startswith("'"), "'").otherwise("/*")
    return F.when(last_segment.endswith("\n"), opener).otherwise("")
