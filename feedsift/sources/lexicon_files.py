"""Build default lexicon tables from Spark's built-in lists, Unicode data and common file formats."""

from __future__ import annotations

import string
import unicodedata
from itertools import product

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.sources.tables import SCHEMAS

# Languages that Spark ships stop words for, keyed by language code.
_STOP_WORD_LANGUAGES = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}

# Unicode blocks that contain pictographs.
_EMOJI_BLOCKS = (
    range(0x2600, 0x27C0),
    range(0x1F300, 0x1F700),
    range(0x1F900, 0x1FA00),
    range(0x1FA70, 0x1FB00),
)
_EMOJI_VARIATION_SELECTOR = "\N{VARIATION SELECTOR-16}"

# Maps the part-of-speech names in WordNet's file names to POS codes.
_WORDNET_CLASSES = {"noun": "n", "verb": "v", "adj": "a", "adv": "r"}


def builtin_stop_words(spark: SparkSession) -> DataFrame:
    """Build `stop_words` from Spark's default lists for 14 languages, giving every word a weight of 1."""
    rows = {
        (word, code, 1)
        for code, language in _STOP_WORD_LANGUAGES.items()
        for word in StopWordsRemover.loadDefaultStopWords(language)
    }
    return spark.createDataFrame(sorted(rows), SCHEMAS["stop_words"])


def builtin_emoji_names(spark: SparkSession) -> DataFrame:
    """Build `emoji_names` from Unicode character names. Flags are named by their region code."""
    names = {}
    for character in (
        chr(code_point) for block in _EMOJI_BLOCKS for code_point in block
    ):
        if unicodedata.category(character) in ("So", "Sk"):
            names[character] = names[character + _EMOJI_VARIATION_SELECTOR] = (
                unicodedata.name(character).lower().replace(" ", "_")
            )
    for region in product(string.ascii_lowercase, repeat=2):
        flag = "".join(
            unicodedata.lookup(f"REGIONAL INDICATOR SYMBOL LETTER {letter}")
            for letter in region
        )
        names[flag] = "flag_" + "".join(region)
    return spark.createDataFrame(list(names.items()), SCHEMAS["emoji_names"])


def read_frequency_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read `spell_terms` from text files with a term and its count on each line, summing counts for duplicate terms."""
    terms_df = (
        spark.read.schema(SCHEMAS["spell_terms"]).csv(path, sep=" ", quote="").dropna()
    )
    return terms_df.groupBy("term").agg(F.sum("term_count").alias("term_count"))


def read_wordnet(spark: SparkSession, wordnet_dir: str) -> DataFrame:
    """Read `lemma_lexicon` from WordNet's `index.<class>` base form lists and `<class>.exc` exception lists."""

    def read_entries(name_template: str) -> DataFrame:
        pos_by_file = {
            name_template.format(name): code for name, code in _WORDNET_CLASSES.items()
        }
        pos_map = F.create_map(
            *(F.lit(part) for item in pos_by_file.items() for part in item)
        )
        # Skip the indented licence header at the top of each index file.
        entries_df = spark.read.text(
            [f"{wordnet_dir}/{name}" for name in pos_by_file]
        ).filter(F.col("value").rlike(r"^\S"))
        return entries_df.select(
            F.split(F.trim("value"), " ").alias("fields"),
            pos_map[F.col("_metadata.file_name")].alias("pos_class"),
        )

    word = F.col("fields")[0].alias("word")
    irregular_df = read_entries("{}.exc").select(
        word,
        "pos_class",
        F.explode(F.slice("fields", 2, F.size("fields"))).alias("lemma"),
    )
    return irregular_df.unionByName(
        read_entries("index.{}").select(word, "pos_class"), allowMissingColumns=True
    )


def build_pos_lexicon(sentences_df: DataFrame) -> DataFrame:
    """Build `pos_lexicon`, each word's most frequent tag, from a `tokens` column of `(word, tag)` arrays."""
    tokens_df = sentences_df.select(F.inline("tokens")).dropna()
    tag_counts_df = tokens_df.groupBy(F.lower("word").alias("word"), "tag").count()
    return tag_counts_df.groupBy("word").agg(
        F.min(F.struct(-F.col("count"), "tag"))["tag"].alias("tag")
    )
