"""Synthetic training data for the secret scanner, for teams with no labelled samples of their own.

Positive samples are random strings over common key alphabets. Negative samples are corpus words, plus
identifiers built from those words and from common programming terms.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract_all,
    right,
    size,
    split,
    transform,
    upper,
    xxhash64,
)

from ledgerwind.functions.columns import array_literal, named
from ledgerwind.llm.samples import SampleLimits, sample_rows

# Hexadecimal, Base32, Base36, Base62, and standard and URL-safe Base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Words that are common in variable names, config keys, file names and URLs.
IDENTIFIER_WORDS = """
    abstract access account action active adapter add address admin application archive array article attribute
    auth backup balance batch block body buffer build button by cache callback category change check child class
    client column com command config connection content context controller convert count create current customer
    data database date default delete description directory display document download element empty enable end
    entry error event exception execute export factory field file filter find first for format from function get
    global group handler header html http id image import index info init input instance interface internal
    invalid is item java job json key label last layout length library limit list load local location log main
    manager map max message method min model module name network new next node number object of offset on
    option order output package page parse path payment policy process product project property provider public
    query queue range read record reference remove report request resource response result retry row schema
    search security select server service session set settings size source sql src start state status storage
    stream string system table task test text thread time timeout to type update url user util valid value
    version view window with work write xml zone
""".split()

_NUM_SYNTHETIC_SAMPLES = 20_000


def generate_training_samples(
    documents: DataFrame,
    text: str = "text",
    limits: SampleLimits = SampleLimits(rows=200, text_bytes=256 << 10),
) -> DataFrame:
    """Generate rows of ``token`` and ``is_secret``. Corpus words come from full texts sampled within ``limits``."""
    ids_df = documents.sparkSession.range(_NUM_SYNTHETIC_SAMPLES, numPartitions=2)
    alphabet = _choose_by_hash(
        array_literal(map(list, KEY_ALPHABETS), "array<string>"), col("id")
    )
    random_key = array_join(
        transform(
            array_literal(range(24), "int"),
            lambda i: _choose_by_hash(alphabet, col("id"), i),
        ),
        "",
    )

    vocabulary = array_literal(IDENTIFIER_WORDS, "string")
    phrase = transform(
        array_literal(range(3), "int"),
        lambda i: _choose_by_hash(vocabulary, col("id"), i),
    )

    sampled_df = sample_rows(documents.select(named(text).alias("text")), limits)
    corpus_phrases_df = sampled_df.select(
        explode(regexp_extract_all("text", lit(r"\b[A-Za-z]+( [A-Za-z]+){0,2}\b"), 0))
    )
    phrases_df = ids_df.select(phrase.alias("words")).union(
        corpus_phrases_df.select(split(lower("col"), " "))
    )
    negatives_df = phrases_df.select(
        _generate_identifier(col("words")).alias("token"), lit(False).alias("is_secret")
    )
    return negatives_df.union(ids_df.select(random_key, lit(True)))


def _generate_identifier(words: Column) -> Column:
    """Join the words using a common naming convention, sometimes appending a version or serial number."""
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    styles = array(
        *[array_join(words, separator) for separator in ("", "_", "-", "/")],
        upper(array_join(words, "_")),
        pascal_case,
        overlay(pascal_case, words[0], 1),
    )
    serial = pmod(xxhash64(words), lit(10**10)).cast("string")
    numeric_suffixes = [
        serial,
        concat(lit("_"), serial),
        concat(lit("-"), left(serial, lit(4))),
    ]
    suffixes = array(
        *[lit("")] * 12, *numeric_suffixes, concat(lit("_v"), right(serial, lit(1)))
    )
    return concat(
        _choose_by_hash(styles, words, lit("style")),
        _choose_by_hash(suffixes, words, lit("ending")),
    )


def _choose_by_hash(choices: Column, *seeds: Column) -> Column:
    return get(choices, pmod(F.hash(*seeds), size(choices)))
