"""Identify document languages with a byte-level convolutional network trained on labelled text."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.batches import (
    lengths_to_bounds,
    pack_binary,
    concat_ranges,
    row_indices,
    rebatch_by_text_size,
    unpack_binary,
)
from pricelens.llm.byte_network import ByteNetwork, NetworkConfig
from pricelens.llm.corpus import text_or_empty, select_texts
from pricelens.llm.steps import GROUP_ROWS, save, aggregate_groups
from pricelens.operators.skew import use_all_cores
from pricelens.sources.scratch import scratch_scope

UNDETERMINED = "und"
DEFAULT_NETWORK_CONFIG = NetworkConfig()

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier of a few kilobytes. ``network`` is None without training data."""

    languages: list[str]
    network: ByteNetwork | None


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 8_000,
    shape: NetworkConfig = DEFAULT_NETWORK_CONFIG,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of up to ``max_documents`` sampled rows.

    Training uses only the windows from ``sample_training_windows``, whose count depends on
    ``shape`` rather than text length. The model is independent of the input partitioning.
    """
    with scratch_scope(labelled_docs.sparkSession):
        windows = sample_training_windows(labelled_docs, max_documents, shape).toArrow()
    if not len(windows):
        return LanguageModel([], None)
    windows = windows.sort_by([("lang", "ascending"), ("window", "ascending")])
    labels = windows["lang"].combine_chunks().dictionary_encode()
    network = ByteNetwork.train(
        *unpack_binary(windows["window"]), labels.indices.to_numpy(), shape
    )
    return LanguageModel(labels.dictionary.to_pylist(), network)


def sample_training_windows(
    labelled_docs: DataFrame, max_documents: int, shape: NetworkConfig
) -> DataFrame:
    """Sample about ``shape.steps * shape.batch_size`` rows of ``lang`` and ``window``.

    Sampling is stratified: each language gets an equal share of ``max_documents``, filled with
    deduplicated texts in hash order. Windows are extracted on the executors, each centred on a
    random letter from anywhere in the full text. Rows with no label or no letters are skipped.
    Raises ``ValueError`` if there are more languages than ``max_documents``.
    """
    texts = (
        labelled_docs.select("lang", "text")
        .dropna()
        .withColumn("draw", F.xxhash64("text"))
    )
    distinct_hashes = save(
        texts.filter(F.col("text").rlike(_LETTER)).select("lang", "draw").distinct()
    )
    language_counts = save(aggregate_groups(distinct_hashes, ["lang"]))
    n_languages = max(language_counts.count(), 1)
    if n_languages > max_documents:
        raise ValueError(
            f"{n_languages} languages need a max_documents of at least that"
        )
    quota = max_documents // n_languages

    # Hashes are uniform, so prefiltering by expected rank almost certainly retains the top rows.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col(GROUP_ROWS)
    n_windows = (
        shape.steps * shape.batch_size / n_languages / F.least(GROUP_ROWS, F.lit(quota))
    )
    sample = (
        distinct_hashes.join(F.broadcast(language_counts), "lang")
        .filter(expected_rank <= 2 * quota + 64)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
        .select("lang", "draw", F.ceil(n_windows).alias("n_windows"))
    )
    sampled_groups = texts.join(F.broadcast(sample), ["lang", "draw"]).groupBy(
        *sample.columns
    )
    extract_windows = partial(_extract_windows, shape.window)
    return sampled_groups.agg(F.min("text").alias("text")).mapInArrow(
        extract_windows, "lang string, window binary"
    )


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Predict the language from the text alone, as a struct of ``lang_pred`` and ``score``.

    The full text is split into windows. The score is the language's mean probability across them,
    weighted by letter byte count, and approximates the fraction of words in that language.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(list(map(partial(_predict, model), batches)))

    return predict(text_or_empty(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, including null and duplicate IDs.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is
    untrained. Ties are broken alphabetically. Empty input returns no rows. Other columns are
    ignored.
    """
    prediction = predict_language(model, F.col("text")).alias("predicted")
    return (
        select_texts(docs).select("doc_id", prediction).select("doc_id", "predicted.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose top language score exceeds ``min_score``.

    Texts that are null or have no letters are always dropped. An untrained model keeps all other
    rows. Each row is evaluated independently, regardless of its ID, and is not modified.
    """
    if model.network is None:
        return docs.filter(text_or_empty().rlike(_LETTER))
    score = predict_language(model, F.col("text"))["score"]
    return use_all_cores(docs, "doc_id").filter(score > min_score)


def _may_be_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercased text that are a-z or non-ASCII."""
    return ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)


def _extract_windows(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_text_size(batches):
        data, bounds = unpack_binary(pc.ascii_lower(rows["text"]))
        seeds, window_counts = (
            rows["draw"].to_numpy().view(np.uint64),
            rows["n_windows"].to_numpy(),
        )
        letter_offsets = np.flatnonzero(_may_be_letter(data))
        letter_offsets = np.split(
            letter_offsets, np.searchsorted(letter_offsets, bounds[1:-1])
        )
        rngs = map(np.random.default_rng, seeds)
        centres = [
            rng.choice(offsets, n)
            for rng, offsets, n in zip(rngs, letter_offsets, window_counts)
        ]

        text_indices = row_indices(window_counts)
        lengths = np.minimum(np.diff(bounds), size)[text_indices]
        unclipped_starts = np.concatenate(centres) - size // 2
        starts = np.clip(
            unclipped_starts, bounds[text_indices], bounds[text_indices + 1] - lengths
        )
        windows = pack_binary(
            data[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )
        yield pa.record_batch(
            {"lang": rows["lang"].take(text_indices), "window": windows}
        )


def _predict(model: LanguageModel, rows: pa.RecordBatch) -> pa.StructArray:
    label_indices = np.full(len(rows), len(model.languages))
    scores = np.zeros(len(rows))
    has_letter = pc.match_substring_regex(rows["text"], _LETTER).to_numpy(
        zero_copy_only=False
    )
    if model.network is not None and has_letter.any():
        data, bounds = unpack_binary(pc.ascii_lower(rows["text"].filter(has_letter)))
        window_size = model.network.shape.window
        window_counts = -(-np.diff(bounds) // window_size)
        text_indices = row_indices(window_counts)
        starts = bounds[text_indices] + window_size * concat_ranges(0, window_counts)
        stops = bounds[text_indices + 1]
        weights = np.add.reduceat(_may_be_letter(data), starts, dtype=np.int32)[:, None]
        weighted_probs = model.network.probabilities(data, starts, stops) * weights
        weighted_probs = np.add.reduceat(
            weighted_probs, lengths_to_bounds(window_counts)[:-1]
        )
        label_indices[has_letter] = weighted_probs.argmax(axis=1)
        scores[has_letter] = weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )
