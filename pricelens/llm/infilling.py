"""Apply the fill-in-the-middle (FIM) transformation to documents (Bavarian et al., 2022).

Two cut points at unit boundaries split a text into prefix, middle and suffix, and the middle is
moved to the end. The cut points and format are derived from a hash of the document ID, so task
retries are deterministic. A skip list maps unit indices to code point offsets; built-in functions
split, concatenate and restore the text. The transformation itself requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import lengths_to_bounds, rebatch_by_text_size, unpack_binary
from pricelens.llm.corpus import select_texts
from pricelens.llm.skip_list import SkipLists

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


def _is_whitespace(characters: np.ndarray) -> np.ndarray:
    return (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))


# Predicates that detect a unit boundary between adjacent code points, given the first byte of each.
# Words include their trailing whitespace, and lines include their newline.
UNIT_BOUNDARY_RULES: dict[
    str, Callable[[np.ndarray, np.ndarray], np.ndarray | bool]
] = {
    "code_point": lambda before, after: True,
    "word": lambda before, after: _is_whitespace(before) & ~_is_whitespace(after),
    "line": lambda before, after: before == 0x0A,
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that start each segment. Overlaps are rejected so adjacent text can't complete one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(token in other for token, other in permutations(tokens, 2))
        has_overlap = any(
            other.endswith(token[:length])
            for token, other in product(tokens, repeat=2)
            for length in range(1, len(token))
        )
        if is_nested or has_overlap:
            raise ValueError(
                "No sentinel may contain another, or end as one of them begins"
            )


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    unit: str = "code_point",
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = DEFAULT_SENTINELS,
    seed: int = 1,
) -> DataFrame:
    """Apply FIM to ``percent`` of rows, with the suffix first in ``suffix_first_percent`` of those.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (lengths in
    code points, null for plain rows) and ``output``. Each cut point is sampled uniformly from the
    ``n_units + 1`` unit boundaries; if the two coincide, the middle is empty.

    Null text is treated as empty. Texts that are empty or contain a sentinel are left unchanged.
    Cut points can fall anywhere, even in long texts. Sampling is keyed by ID, or by text if the ID
    is null, so duplicate IDs get the same random values. Empty input returns no rows. Other columns
    are ignored.
    """
    if unit not in UNIT_BOUNDARY_RULES:
        raise ValueError(f"unit must be one of {', '.join(UNIT_BOUNDARY_RULES)}")
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("Percentages must be from 0 to 100")

    text = F.col("text")
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    cut_hash_a, cut_hash_b, sample_hash, form_hash = (
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(4)
    )
    is_ineligible = reduce(or_, map(text.contains, astuple(sentinels)), text == "")
    form = (
        F.when(is_ineligible | (sample_hash % 100 >= percent), PLAIN)
        .when(form_hash % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    is_transformed = F.col("form") != PLAIN
    return (
        select_texts(docs)
        .withColumn("digest", F.sha2(F.concat(F.lit(f"{seed}:"), sampling_key), 256))
        .withColumns(
            {"form": form, "cuts": _cut_points(unit, text, cut_hash_a, cut_hash_b)}
        )
        .select(
            "doc_id",
            "cuts.n_units",
            "form",
            F.when(is_transformed, F.col("cuts.start")).alias("prefix_chars"),
            F.when(is_transformed, F.col("cuts.stop") - F.col("cuts.start")).alias(
                "middle_chars"
            ),
            _rearrange_text(text, F.col("form"), F.col("cuts"), sentinels).alias(
                "output"
            ),
        )
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the exact original text from the ``output`` of ``fill_in_middle``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_token, 1), start_token, -1
        )

    prefix, suffix, middle = astuple(sentinels)
    middle_text = F.substring_index(output, middle, -1)
    prefix_first = F.concat(
        extract_between(prefix, suffix), middle_text, extract_between(suffix, middle)
    )
    suffix_first = F.concat(
        extract_between(prefix, middle), middle_text, extract_between(suffix, prefix)
    )
    return (
        F.when(form == PREFIX_FIRST, prefix_first)
        .when(form == SUFFIX_FIRST, suffix_first)
        .otherwise(output)
    )


def _rearrange_text(
    text: Column, form: Column, cuts: Column, sentinels: Sentinels
) -> Column:
    start = cuts["start"].cast("int")
    stop = cuts["stop"].cast("int")
    prefix = F.lit(sentinels.prefix), F.substring(text, 1, start)
    middle = F.lit(sentinels.middle), F.substring(text, start + 1, stop - start)
    suffix = F.lit(sentinels.suffix), F.substr(text, stop + 1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def _cut_points(
    unit: str, text: Column, cut_hash_a: Column, cut_hash_b: Column
) -> Column:
    """Return a struct of ``n_units`` and the middle's ``start`` and ``stop`` code point offsets."""

    @F.arrow_udf("n_units bigint, start bigint, stop bigint")
    def locate_cuts(
        texts: pa.Array, hashes_a: pa.Array, hashes_b: pa.Array
    ) -> pa.Array:
        batches = rebatch_by_text_size(
            [pa.record_batch({"text": texts, "one": hashes_a, "other": hashes_b})]
        )
        return pa.concat_arrays([_compute_cut_points(unit, batch) for batch in batches])

    return locate_cuts(text, cut_hash_a, cut_hash_b)


def _compute_cut_points(unit: str, batch: pa.RecordBatch) -> pa.StructArray:
    unit_lengths, n_units = _split_into_units(unit, batch["text"])
    skip_lists = SkipLists(unit_lengths, n_units)
    ranks = np.sort(
        [batch[hash_col].to_numpy() % (n_units + 1) for hash_col in ("one", "other")],
        axis=0,
    )
    arrays = [n_units, *map(skip_lists.code_points_before, ranks)]
    return pa.StructArray.from_arrays(arrays, ["n_units", "start", "stop"])


def _split_into_units(unit: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each unit in code points and the number of units per text."""
    data = unpack_binary(texts)[0]
    leading_bytes = data[(data & 0xC0) != 0x80]
    text_bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy())
    is_boundary = np.ones(len(leading_bytes) + 1, bool)
    is_boundary[1:-1] = UNIT_BOUNDARY_RULES[unit](leading_bytes[:-1], leading_bytes[1:])
    is_boundary[text_bounds] = True
    unit_bounds = np.flatnonzero(is_boundary)
    return np.diff(unit_bounds), np.diff(np.searchsorted(unit_bounds, text_bounds))
