"""Parse product names and find candidate pairs that may refer to the same article.

The numbers in a name identify its variant: volume, pack count, age, and others such as the vintage.
These must match exactly after unit normalization. Words may appear in any order, and may be
misspelled or abbreviated within the limits set by ``spelling``, so "VS" never matches "XO".
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import sizes
from pricelens.functions.columns import row_salt
from pricelens.functions.text import fold_name
from pricelens.operators import spelling
from pricelens.operators.skew import (
    IS_HOT,
    HotKeySlicing,
    repartition_at_least,
    salted_join,
    repartition_for_parallelism,
)
from pricelens.sources.scratch import materialize

SAME_WORDS, RESPELT, DIFFERENT = range(3)

# Regex replacements that normalize units before parsing. Later rules depend on earlier ones.
_UNIT_SPELLINGS = {
    r"(?<=\d) ?(?:(m)illi|(c)enti)?(?:liters?|litres?|ltr)\b": "$1$2l",
    r"(?<=\d) ?(?:fl\.? ?oz|(?:fluid )?ounces?)\b": "oz",
    r"(?<=\b[1-9]),(?=\d{3} ?ml\b)": "",
    r"(?<=(?<!\d)\d{1,2}),(?=\d{1,3} ?l\b|\d ?cl\b)": ".",
    r"\b(?:pack|case|box) of (\d++)(?![.\d]| ?(?:[mc]?l|oz)\b)(?: ?[x×] ?(?=\d))?": "$1pk ",
    r"(?<=\d ?(?:[mc]?l|oz)) ?[x×] ?(\d++)(?![.\w]| (?:[mc]?l|oz|pk|pack)\b)": " $1pk",
    r"(?<=\d)(?:-pack\b| ?[x×] ?(?=\d))": "pk ",
    r"(?:\baged )?(?<!\d)(\d++)[ -]?(?:years?(?:[ -]old\b(?! vine))?|yrs?|yo)\b": "$1yr",
}
_AGE = sizes.build_measure_pattern("yr")
# Connector words that are ignored when matching names.
_STOP_WORDS = ["and", "by", "co", "of", "the"]
# Number of words whose blocking keys one task sorts in memory.
_WORDS_PER_TASK = 200_000


def with_name_features(df: DataFrame) -> DataFrame:
    """Parse ``name`` into ``variant``, sorted ``words``, and ``letters`` (spaces removed).

    Also adds a ``name_id``, which is stable only after the result is materialized.
    """
    # Strip possessive suffixes and the periods in abbreviations such as "X.O.".
    text = F.regexp_replace(
        "folded", r"(?<=\p{L})['’]s\b|(?<=\b\p{L})\.(?=\p{L}\b)", ""
    )
    for pattern, replacement in _UNIT_SPELLINGS.items():
        text = F.regexp_replace(text, pattern, replacement)
    rest = F.regexp_replace(
        "text", "|".join((sizes.VOLUME_PATTERN, sizes.PACK_PATTERN, _AGE)), " "
    )
    variant = F.struct(
        F.round(sizes.extract_volume_ml("text")).alias("millilitres"),
        sizes.extract_pack_count("text").alias("pack"),
        sizes.extract_measure("text", _AGE).alias("age"),
        F.sort_array(F.regexp_extract_all("rest", F.lit(r"\d+(?:\.\d+)?"), 0)).alias(
            "figures"
        ),
    )
    words = F.array_except(
        F.regexp_extract_all("rest", F.lit(r"\p{L}+"), 0), F.lit(_STOP_WORDS)
    )
    return (
        repartition_for_parallelism(df, "name")
        .withColumn("folded", fold_name("name"))
        .withColumn("text", text)
        .withColumn("rest", rest)
        .select(
            *df.columns,
            variant.alias("variant"),
            F.sort_array(words).alias("words"),
            F.replace("folded", F.lit(" "), F.lit("")).alias("letters"),
            F.monotonically_increasing_id().alias("name_id"),
        )
    )


def with_lexicon_entries(name_features: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add lexicon ``entries`` to materialized name features, dropping words not in the lexicon."""
    tokens = materialize(
        name_features.select("name_id", F.explode("words").alias("word"))
    )
    entries = F.sort_array(
        F.collect_list(F.struct(*spelling.LEXICON_ENTRY_FIELDS))
    ).alias("entries")
    matched = salted_join(tokens, materialize(lexicon), ["word"])
    return materialize(
        name_features.join(matched.groupBy("name_id").agg(entries), "name_id", "left")
        .withColumn("entries", F.coalesce("entries", F.array()))
        .withColumn("words", F.col("entries.word"))
    )


def find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return candidate pairs of ``with_lexicon_entries`` rows as structs ``a`` and ``b``.

    Candidates share a variant and the same consonant skeletons, allowing for one misspelled or
    truncated word. Names that differ only in spacing are also candidates.
    """
    words = _words(left, is_left=True, is_right=right is left)
    if right is not left:
        words = words.union(_words(right, is_left=False, is_right=True))
    pairs = _join_on_blocking_keys(materialize(words)).distinct()
    pair_features = with_pair_features(pairs, left, right, "name_id")
    return pair_features.select("a.name", "b.name", "a", "b").toDF(
        "name_a", "name_b", "a", "b"
    )


def with_pair_features(
    pairs: DataFrame, left: DataFrame, right: DataFrame, key: str = "name"
) -> DataFrame:
    """Join the name features for ``<key>_a`` and ``<key>_b`` as structs ``a`` and ``b``."""
    for side, names in zip("ab", (left, right)):
        features = names.select(
            F.col(key).alias(f"{key}_{side}"), F.struct("*").alias(side)
        )
        pairs = salted_join(materialize(pairs), features, [f"{key}_{side}"])
    return pairs


def exclusive_words() -> tuple[Column, Column]:
    """Return the words found only in ``a`` and the words found only in ``b``."""
    return F.array_except("a.words", "b.words"), F.array_except("b.words", "a.words")


def unmatched_words() -> Column:
    """Return the words in ``a`` or ``b`` that have no fuzzy match on the other side."""
    return _symmetric_difference(*exclusive_words(), spelling.look_alike)


def spelling_difference() -> Column:
    """Classify ``a`` and ``b`` as ``SAME_WORDS``, ``RESPELT`` or ``DIFFERENT`` using their entries.

    Sizes are compared first, so spacing differences are ignored only if the sizes still match.
    """
    size_a, size_b = (F.col(f"{side}.variant").dropFields("figures") for side in "ab")
    only_a, only_b = (
        F.array_except(f"{x}.entries", f"{y}.entries") for x, y in ("ab", "ba")
    )
    return (
        F.when(size_a != size_b, DIFFERENT)
        .when(F.col("a.letters") == F.col("b.letters"), SAME_WORDS)
        .when(F.col("a.variant") != F.col("b.variant"), DIFFERENT)
        .when(F.col("a.words") == F.col("b.words"), SAME_WORDS)
        .when(
            F.size(_symmetric_difference(only_a, only_b, spelling.respells)) == 0,
            RESPELT,
        )
        .otherwise(DIFFERENT)
    )


def _symmetric_difference(
    left: Column, right: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    def filter_unmatched(words: Column, others: Column) -> Column:
        return F.filter(
            words, lambda word: ~F.exists(others, lambda other: is_match(word, other))
        )

    return F.concat(filter_unmatched(left, right), filter_unmatched(right, left))


def _words(names: DataFrame, is_left: bool, is_right: bool) -> DataFrame:
    """Explode names into one row per word with its ``skeleton``, ``start`` and ``context``.

    ``context`` is a hash of the variant and the other words' skeletons. Each name also gets a row
    for an empty word, whose context is the hash of ``letters``.
    """

    def xor_hash(acc: Column, skeleton: Column) -> Column:
        return acc.bitwiseXOR(F.xxhash64(skeleton))

    def encode_word(word: Column) -> Column:
        prefix = F.substring(word, 1, 3).alias("start")
        return F.struct(spelling.consonant_skeleton(word).alias("skeleton"), prefix)

    nonempty_names = names.filter(F.size("words") > 0)
    words = (
        nonempty_names.withColumn("words", F.transform("words", encode_word))
        .withColumn(
            "all_words", F.aggregate("words.skeleton", F.xxhash64("variant"), xor_hash)
        )
        .select("name_id", "all_words", F.inline("words"))
        .withColumn("context", xor_hash(F.col("all_words"), F.col("skeleton")))
        .drop("all_words")
    )
    full_name_keys = nonempty_names.select(
        "name_id", F.lit(""), F.lit(""), F.xxhash64("letters")
    )
    side_flags = {"is_left": F.lit(is_left), "is_right": F.lit(is_right)}
    return words.union(full_name_keys).withColumns(side_flags)


def _join_on_blocking_keys(words: DataFrame) -> DataFrame:
    """Return the ID pairs of left and right names that share a blocking key in the same context.

    Each word has many blocking keys, so they are exploded after repartitioning by context. Only
    hot contexts that are too large for one task are shuffled by blocking key.
    """
    word_count, hot_pair_dfs = words.count(), []
    if slicing := HotKeySlicing.find(words, ["context"], row_salt(words), word_count):
        words = slicing.assign(words)
        keys = materialize(_explode_blocking_keys(words.filter(IS_HOT)))
        left, right = (
            keys.filter(flag).select(
                "context", "form", F.col("name_id").alias(f"name_id_{side}")
            )
            for side, flag in zip("ab", ("is_left", "is_right"))
        )
        hot_pair_dfs.append(
            salted_join(left, right, ["context", "form"]).drop("context", "form")
        )
        words = words.filter(~F.col(IS_HOT))
    block_window = Window.partitionBy("form", "context")
    candidate_ids = F.collect_list(F.when(F.col("is_right"), F.col("name_id"))).over(
        block_window
    )
    pairs = (
        _explode_blocking_keys(
            repartition_at_least(words, word_count / _WORDS_PER_TASK, "context")
        )
        .withColumn("partners", candidate_ids)
        .filter("is_left")
        .select(
            F.col("name_id").alias("name_id_a"),
            F.explode("partners").alias("name_id_b"),
        )
    )
    return reduce(DataFrame.unionByName, hot_pair_dfs, pairs)


def _explode_blocking_keys(words: DataFrame) -> DataFrame:
    """Emit a key for each word's prefix, its skeleton, and the skeleton's one-letter deletions."""

    def delete_letter(position: Column) -> Column:
        return F.overlay("skeleton", F.lit(""), position, 1)

    # The last position is past the end of the string, so it yields the unchanged skeleton.
    keys = F.transform(F.sequence(F.lit(1), F.length("skeleton") + 1), delete_letter)
    keys = F.array_distinct(F.array_append(keys, F.col("start")))
    return words.withColumn("form", F.explode(keys)).select(
        "name_id",
        "is_left",
        "is_right",
        "context",
        F.xxhash64("context", "form").alias("form"),
    )
