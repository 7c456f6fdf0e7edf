"""Synthetic training samples for the secret models, for corpora without labelled data.

Both labels are known by construction. Secrets are drawn at random from common key alphabets.
Ordinary identifiers are phrases in the corpus's own languages, formatted in common naming styles.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    stack,
    substring,
    transform,
    xxhash64,
)

from barloom.functions.columns import case_when
from barloom.llm.frames import text_or_empty
from barloom.settings import is_positive_int, require

# Hexadecimal in both cases, base 32, base 36 in both cases, base 62, standard and URL-safe base 64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)
KEY_LENGTH = 32
# Common words in source code, which appears in corpora of any language.
CODE_WORDS = """
    abstract access account add adapter api application array async auth base buffer build button
    cache callback check class client column config connection content context controller count
    create current data database default delete display document element error event exception
    factory field file filter format function get handler header http id image index input item json
    key layout length list load local manager map max message method model module name network new
    node number object offset option output page parse password path process property provider query
    queue read request resource response result schema server service session set size source state
    status stream string system table test text thread time token type update url user utils value
    version view widget window worker write xml zone
""".split()
PHRASE_PATTERN = (
    r"(?<![\p{L}\p{N}])[A-Za-z]{1,20}(?: [A-Za-z]{1,20}){2,3}(?![\p{L}\p{N}])"
)
# Approximate number of phrases sampled per document.
PHRASES_PER_DOCUMENT = 20


def bootstrap_samples(
    docs: DataFrame, max_phrases: int = 20_000, seed: int = 0
) -> DataFrame:
    """Generate a class-balanced DataFrame of `value` and `is_secret`.

    Up to `max_phrases` phrases are hash-sampled from the documents, and a quarter of that number are
    built from `CODE_WORDS`, so a corpus that is empty or has no Latin letters still yields samples.
    """
    require(is_positive_int(max_phrases), "max_phrases must be at least 1")
    stride = max(docs.count() * PHRASES_PER_DOCUMENT // max_phrases, 1)
    phrases = (
        docs.where(_hash_mod(stride, lit(seed), col("doc_id")) == 0)
        .select(
            explode(regexp_extract_all(text_or_empty(), lit(PHRASE_PATTERN), 0)).alias(
                "phrase"
            )
        )
        .orderBy(xxhash64(lit(seed), "phrase"), "phrase")
        .limit(max_phrases)
    )
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    words = (
        vocabulary[_hash_mod(len(CODE_WORDS), col("id"), lit(n))] for n in range(3)
    )
    code_phrase_ids = docs.sparkSession.range(max_phrases // 4 + 1, numPartitions=1)
    phrases = phrases.union(code_phrase_ids.select(concat_ws(" ", *words)))

    row_seed = xxhash64("phrase", lit(seed))
    stack_args = (
        lit(False),
        _generate_identifier(col("phrase"), row_seed),
        lit(True),
        _generate_key(row_seed),
    )
    return phrases.select(stack(lit(2), *stack_args).alias("is_secret", "value"))


def _hash_mod(modulus: int | Column, *values: Column) -> Column:
    """Hash the values to an integer in the range [0, `modulus`)."""
    return pmod(xxhash64(*values), lit(modulus))


def _generate_key(seed: Column) -> Column:
    alphabet = lit(list(KEY_ALPHABETS))[_hash_mod(len(KEY_ALPHABETS), seed)]
    characters = transform(
        sequence(lit(1), lit(KEY_LENGTH)),
        lambda position: substring(
            alphabet, _hash_mod(length(alphabet), seed, position) + 1, 1
        ),
    )
    return array_join(characters, "")


def _generate_identifier(phrase: Column, seed: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    lower = F.lower(phrase)
    upper = F.upper(phrase)
    pascal_case = join_words(initcap(phrase), "")
    digits = _hash_mod(10**18, seed, lit("digits")).cast("string")
    styles = [
        *(join_words(lower, separator) for separator in ("", "_", "-", "/")),
        *(join_words(upper, separator) for separator in ("", "_")),
        pascal_case,
        concat(left(lower, lit(1)), substring(pascal_case, 2, 100)),
        concat(pascal_case, left(digits, lit(2))),
        concat_ws("_", join_words(phrase, "_"), left(digits, lit(4))),
        concat_ws(
            "/", join_words(lower, "/"), left(digits, lit(5)), join_words(lower, "-")
        ),
        regexp_replace(digits, r"(\d{4})(?=\d)", "$1-"),
        digits,
    ]
    return case_when(
        _hash_mod(len(styles), seed, lit("style")), dict(enumerate(styles))
    )
