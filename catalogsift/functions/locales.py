"""Locale-aware text folding based on each database's full collation.

Spark's ICU collations define which characters are equal, but they cannot vary by row, do not
support ``LIKE``, and have no case-sensitive, accent-insensitive substring search. Instead, Spark is
queried once per collation for its character equivalence classes. Text and keywords are folded with
the resulting `FoldingTable` and compared exactly, which supports wildcards and any number of
keywords at once.
"""

import re
import sys
import unicodedata
from collections.abc import Sequence
from functools import reduce
from itertools import product
from string import ascii_letters
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINARY = "UTF8_BINARY"

# ICU locale for each language used in collation names. Other languages use the Unicode default.
LOCALES = {
    "Albanian": "sq",
    "Arabic": "ar",
    "Azeri": "az",
    "Croatian": "hr",
    "Cyrillic": "ru",
    "Czech": "cs",
    "Danish": "da",
    "Estonian": "et",
    "Finnish": "fi",
    "French": "fr",
    "German": "de",
    "Greek": "el",
    "Hebrew": "he",
    "Hungarian": "hu",
    "Icelandic": "is",
    "Japanese": "ja",
    "Latvian": "lv",
    "Lithuanian": "lt",
    "Norwegian": "nb",
    "Polish": "pl",
    "Romanian": "ro",
    "Slovak": "sk",
    "Slovenian": "sl",
    "Spanish": "es",
    "Turkish": "tr",
    "Ukrainian": "uk",
    "Vietnamese": "vi",
}

# Uppercase letters whose lowercase form depends on the locale.
LOWER_CASE_OVERRIDES = dict.fromkeys(["az", "tr"], str.maketrans("Iİ", "ıi"))

# Unified ideographs, Hangul syllables, surrogates and private-use characters equal only themselves.
_INVARIANT_CHARS = re.compile(r"[\u3400-\u9fff\uac00-\uf8ff]")
# Start of the private-use range that supplies single-character placeholders for digraphs.
_FIRST_PLACEHOLDER_CODE_POINT = 0x100000


def spark_collation(collation_name: str | None) -> str:
    """Map a server collation to a Spark collation, e.g. ``Turkish_100_CS_AI`` to ``tr_CS_AI``.

    A missing name is treated as case-insensitive.
    """
    parts = (collation_name or "CI").split("_")
    if {"BIN", "BIN2"} & set(parts):
        return BINARY
    locale = next((LOCALES[part] for part in parts if part in LOCALES), "UNICODE")
    return (
        f"{locale}_{'CI' if 'CI' in parts else 'CS'}_{'AI' if 'AI' in parts else 'AS'}"
    )


class FoldingTable(NamedTuple):
    """Canonical forms for characters that a collation treats as equal; empty for a binary one.

    Attributes:
        lower_case: The locale's entry in `LOWER_CASE_OVERRIDES`, if any.
        digraphs: A single-character placeholder for each digraph, such as Czech ``ch``.
        letters: Each character's canonical form, of length 0 to 2 (e.g. ``ss`` for ``ß``).
    """

    lower_case: dict[int, int]
    digraphs: dict[str, str]
    letters: dict[int, str]

    def fold(self, text: str, lowercase: bool = False) -> str:
        """Return the canonical form of the text, lowercasing it first if ``lowercase`` is set."""
        text = text.translate(self.lower_case).lower() if lowercase else text
        if not self.letters:
            return text
        text = unicodedata.normalize("NFC", text)
        if self.digraphs:
            text = re.sub(
                "|".join(self.digraphs), lambda match: self.digraphs[match[0]], text
            )
        return text.translate(self.letters)


def build_folding_tables(
    spark: SparkSession, collations: Sequence[str]
) -> list[FoldingTable]:
    """Build a folding table for each of the given Spark collations.

    Tables cover the Basic Multilingual Plane and all ASCII letter pairs, which bounds the data
    collected per collation. Wildcards and all other characters equal only themselves.
    """
    chars = (
        char for char in map(chr, range(0x10000)) if not _INVARIANT_CHARS.match(char)
    )
    pairs = map("".join, product(ascii_letters, repeat=2))
    units_df = spark.createDataFrame(
        pa.table({"unit": sorted({"", *chars, *pairs} - {"%", "_"})})
    )
    class_dfs = [
        _find_equivalence_classes(units_df, name)
        for name in collations
        if name != BINARY
    ]
    class_rows = (
        reduce(DataFrame.union, class_dfs).toArrow().to_pylist() if class_dfs else []
    )

    tables = {
        name: FoldingTable(LOWER_CASE_OVERRIDES.get(name[:2], {}), {}, {})
        for name in collations
    }
    for row in class_rows:
        _add_equivalence_class(tables[row["collation"]], row["members"])
    return [tables[name] for name in collations]


def fold_by_table(
    value: Column | str,
    table_id: Column | str,
    lowercase: Column,
    tables: Sequence[FoldingTable],
) -> Column:
    """Fold each value with the folding table at its row's ``table_id``, preserving nulls."""

    @F.arrow_udf("string")
    def fold(
        values: pa.Array, table_ids: pa.Array, lowercase_flags: pa.Array
    ) -> pa.Array:
        rows = zip(
            values.to_pylist(), table_ids.to_pylist(), lowercase_flags.to_pylist()
        )
        folded = [
            text and tables[index].fold(text, to_lower)
            for text, index, to_lower in rows
        ]
        return pa.array(folded, pa.string())

    return fold(value, table_id, lowercase)


def _find_equivalence_classes(units_df: DataFrame, collation: str) -> DataFrame:
    """Group units that are equal under the collation, dropping classes that need no folding."""
    ci_ai_unit = F.collate("unit", f"{collation.split('_')[0]}_CI_AI")
    is_digraph = (F.length("unit") == 2) & ~ci_ai_unit.contains(
        F.left(ci_ai_unit, F.lit(1))
    )
    needs_folding = ((F.count("*") > 1) & (F.min(F.length("unit")) < 2)) | F.bool_or(
        "is_digraph"
    )
    return (
        units_df.withColumn("is_digraph", is_digraph)
        .groupBy(F.collate("unit", collation))
        .agg(
            F.collect_list(F.struct("*")).alias("members"),
            needs_folding.alias("matters"),
        )
        .filter("matters")
        .select(F.lit(collation).alias("collation"), "members")
    )


def _add_equivalence_class(table: FoldingTable, members: list[dict]) -> None:
    """Add an equivalence class, preferring ASCII and then lowercase for its canonical form."""
    if any(member["is_digraph"] for member in members):
        canonical = chr(_FIRST_PLACEHOLDER_CODE_POINT + len(table.digraphs))
    else:
        units = (member["unit"] for member in members)
        canonical = min(
            units, key=lambda unit: (not unit.isascii(), unit.swapcase(), unit)
        )
    for member in members:
        if member["is_digraph"]:
            table.digraphs[member["unit"]] = canonical
        elif len(member["unit"]) == 1:
            table.letters[ord(member["unit"])] = canonical
