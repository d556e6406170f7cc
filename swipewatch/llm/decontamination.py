"""Detect exact and fuzzy matches of benchmark items in a corpus by joining on rare seed n-grams, then aligning.

1. Corpus-wide word frequencies identify each item's seeds: n-grams that are unlikely to occur by chance. By this
   measure, a seed stays rare no matter how often the item itself has leaked.
2. Documents are split into overlapping passages. A fixed-size Bloom filter keeps only passages that may contain a
   seed, which avoids shuffling clean text.
3. Passages are joined to items on their seeds, and each candidate pair is aligned with word-level Smith-Waterman.
   Seeds that occur in the same set of segments form a family. A passage is joined to each family once, regardless of
   how many of the family's seeds it contains.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.alignment import MATCH_SCORE, align_locally
from swipewatch.llm.columns import text_digest, text_or_empty
from swipewatch.llm.counters import count_hashes, get_counter_indices
from swipewatch.llm.texts import expand_list_indices, slice_texts
from swipewatch.llm.words import Words, ngram_hashes
from swipewatch.operators.frames import unique_column_name
from swipewatch.operators.lookup import look_up, look_up_sparse
from swipewatch.workspace import materialize

# Items are aligned in overlapping segments. Consecutive passages overlap by twice the segment length, so a matching
# span fits entirely within some passage even if insertions have doubled its length.
SEGMENT_WORDS = 64
PASSAGE_WORDS = 4 * SEGMENT_WORDS

_BLOOM_FILTER_WORDS = 1 << 20
_ALIGNMENT_SCHEMA = "struct<points: int, first: int, end: int>"


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for seed selection and alignment.

    A seed is an n-gram of ``seed_words`` words whose probability of occurring by chance is at most ``2 ** -seed_bits``.
    Any number of segments may share it. A segment always keeps its ``least_seeds`` rarest n-grams as seeds.

    An alignment is a match if it scores as high as ``telling_words`` exactly matching words, or reaches the fraction
    ``least_score`` of the segment's maximum score. To avoid false positives from short overlaps, it must also score as
    high as ``least_words`` matching words, or cover a shorter item entirely.
    """

    seed_words: int = 3
    seed_bits: float = 28.0
    least_seeds: int = 3
    least_score: float = 0.5
    telling_words: int = 13
    least_words: int = 7


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and matching benchmark item.

    Each row has ``doc_id``, ``item_id``, and the best match's ``score`` (0 to 1) and span from ``first_word`` to
    ``end_word`` (zero-based, end exclusive).

    Case, whitespace and punctuation are ignored. Null texts and texts shorter than a seed never match.
    Duplicate rows count once, and null ids are treated like any other id. Other columns are ignored.
    """
    return _find_best_matches(docs, benchmark, settings).drop("digest")


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return a contamination summary for each input row. See ``find_leaks`` for the matching rules.

    Each row has ``doc_id``, a ``contaminated`` flag, the number of matched items ``n_items``, and the best match's
    ``score`` and ``item_id`` (0 and null for clean rows). Ties are broken by the smallest item id.
    """
    matches_by_doc = _find_best_matches(docs, benchmark, settings).groupBy(
        "doc_id", "digest"
    )
    match_stats = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        F.max("score").alias("score"),
        F.min_by("item_id", F.struct(-F.col("score"), "item_id")).alias("item_id"),
    )
    doc_keys = docs.select("doc_id", text_digest("text").alias("digest"))
    joined = look_up(
        doc_keys, match_stats, ["doc_id", "digest"], ["doc_id"], "left"
    ).fillna(0, ["n_items", "score"])
    return joined.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "score",
        "item_id",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged. See ``find_leaks`` for the matching rules."""
    digest_col = unique_column_name(docs, "digest")
    leaked_col = unique_column_name(docs, "leaked")
    leaked_keys = (
        _find_best_matches(docs, benchmark, settings)
        .select("doc_id", "digest", F.lit(True))
        .distinct()
    )
    keyed_docs = docs.withColumn(digest_col, text_digest("text"))
    joined = look_up_sparse(
        keyed_docs,
        leaked_keys.toDF("doc_id", digest_col, leaked_col),
        ["doc_id", digest_col],
        ["doc_id"],
        "left",
    )
    return joined.filter(F.col(leaked_col).isNull()).drop(digest_col, leaked_col)


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    docs = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        text_or_empty("text").alias("text"),
    )
    item_segments = materialize(
        _build_segments(
            benchmark.select("item_id", text_or_empty("text").alias("text")),
            docs,
            settings,
        )
    )
    segments = item_segments.select("segment", "segment_words", "seeds").distinct()
    seeds = materialize(_group_seeds_by_segments(segments))
    candidates = materialize(_find_candidate_passages(docs, seeds, settings))

    # Passages and segments are deduplicated so that each distinct pair is aligned only once.
    passages = candidates.select("passage", "passage_words", "seeds").distinct()
    passage_seeds = passages.select("passage", F.explode("seeds").alias("seed"))
    seed_families = seeds.select("seed", "family").distinct()
    family_segments = seeds.select("family", "segment").distinct()
    passage_families = (
        look_up(passage_seeds, seed_families, ["seed"], ["passage"], "inner")
        .select("passage", "family")
        .distinct()
    )
    passage_segments = look_up(
        passage_families, family_segments, ["family"], ["passage"], "inner"
    )
    pairs = (
        passage_segments.select("passage", "segment")
        .distinct()
        .join(passages.drop("seeds"), "passage")
    )
    alignments = _filter_by_alignment(
        look_up(pairs, segments.drop("seeds"), ["segment"], ["passage"], "inner"),
        settings,
    )

    matches = look_up(
        candidates.drop("passage_words", "seeds"),
        alignments,
        ["passage"],
        ["doc_id"],
        "inner",
    )
    matches = look_up(
        matches,
        item_segments.select("segment", "item_id").distinct(),
        ["segment"],
        ["doc_id"],
        "inner",
    )
    start = F.col("offset") + F.col("first")
    end = F.col("offset") + F.col("end")
    match_struct = F.struct("score", start.alias("first_word"), end.alias("end_word"))
    best_match = F.min_by(match_struct, F.struct(-F.col("score"), start, end)).alias(
        "best"
    )
    return (
        matches.groupBy("doc_id", "digest", "item_id")
        .agg(best_match)
        .select("doc_id", "digest", "item_id", "best.*")
    )


class _SlidingWindows:
    """Sliding windows of ``window_size`` words over each text, with a stride of half a window."""

    def __init__(self, texts: pa.Array, window_size: int, seed_words: int):
        words = Words.folded(texts)
        self.hashes = words.hashes()
        self.ngrams = ngram_hashes(self.hashes, seed_words)
        max_offsets = np.maximum(words.counts - window_size, 0)
        self.texts, window_indices = expand_list_indices(
            (words.counts >= seed_words) - (-max_offsets // (window_size // 2))
        )
        self.offsets = np.minimum(
            window_indices * (window_size // 2), max_offsets[self.texts]
        )
        self.firsts = words.offsets[self.texts] + self.offsets
        self.ends = self.firsts + np.minimum(words.counts[self.texts], window_size)
        self.ngram_ends = self.ends - seed_words + 1

    def packed_words(self, window_indices: np.ndarray) -> pa.Array:
        """Pack each window's word hashes as 32-bit values, enough to distinguish the words within an aligned pair."""
        spans = zip(self.firsts[window_indices], self.ends[window_indices])
        return pa.array(
            [self.hashes[start:end].astype("<u4").tobytes() for start, end in spans],
            pa.binary(),
        )

    def seed_lists(self, seed_positions: list[np.ndarray]) -> pa.Array:
        return pa.array(
            [
                np.unique(self.ngrams[positions].view(np.int64))
                for positions in seed_positions
            ],
            pa.list_(pa.int64()),
        )


def _build_segments(
    items: DataFrame, docs: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Split each item into segments and select rare n-grams as seeds, based on corpus word frequencies."""
    counts = count_hashes(docs, lambda texts: Words.folded(texts).hashes())
    # Add-one smoothing also prevents every word in a small corpus from looking common.
    probabilities = (counts + 1) / (counts.sum() + len(counts))
    surprisal_table = docs.sparkSession.sparkContext.broadcast(
        -np.log2(probabilities).astype(np.float16)
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        ):
            windows = _SlidingWindows(chunk["text"], SEGMENT_WORDS, settings.seed_words)
            word_surprisal = surprisal_table.value[get_counter_indices(windows.hashes)]
            seed_positions = []
            for start, end in zip(windows.firsts, windows.ends):
                ngram_surprisal = np.convolve(
                    word_surprisal[start:end], np.ones(settings.seed_words), "valid"
                )
                threshold = min(
                    settings.seed_bits,
                    np.sort(ngram_surprisal)[-settings.least_seeds :][0],
                )
                seed_positions.append(
                    start + np.flatnonzero(ngram_surprisal >= threshold)
                )
            segments = (
                chunk.select(["item_id"])
                .take(windows.texts)
                .append_column("seeds", windows.seed_lists(seed_positions))
            )
            yield segments.append_column(
                "segment_words", windows.packed_words(np.arange(len(seed_positions)))
            )

    segments = items.mapInArrow(
        extract_segments,
        f"{items.drop('text').schema.toDDL()}, seeds array<bigint>, segment_words binary",
    )
    return segments.withColumn("segment", F.xxhash64("segment_words"))


def _group_seeds_by_segments(segments: DataFrame) -> DataFrame:
    """Return each (``segment``, ``seed``) pair with its ``family``, a digest of all segments containing the seed."""
    seeds = segments.select("segment", F.explode("seeds").alias("seed"))
    # Fingerprint the set with hash sums to avoid collecting all of a seed's segments into a single task.
    hash_sums = (
        F.sum(hash_col.cast("decimal(28, 0)"))
        for hash_col in (F.col("segment"), F.xxhash64("segment"))
    )
    families = seeds.groupBy("seed").agg(
        F.unhex(F.md5(F.concat_ws(" ", *hash_sums))).alias("family")
    )
    return look_up(seeds, families, ["seed"], ["segment"], "inner")


def _find_candidate_passages(
    docs: DataFrame, seeds: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return passages with an n-gram that passes the seed Bloom filter (8 MiB, two bits in one int64 per seed)."""
    bit_mask = F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    nonzero_words = (
        seeds.groupBy(F.shiftright("seed", 12).bitwiseAND(_BLOOM_FILTER_WORDS - 1))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(bitset)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        ):
            windows = _SlidingWindows(chunk["text"], PASSAGE_WORDS, settings.seed_words)
            ngrams = windows.ngrams.view(np.int64)
            filter_words = bloom_filter.value[ngrams >> 12 & _BLOOM_FILTER_WORDS - 1]
            hits = np.flatnonzero(
                filter_words >> (ngrams & 63) & filter_words >> (ngrams >> 6 & 63) & 1
            )
            hit_starts, hit_ends = np.searchsorted(
                hits, windows.firsts
            ), np.searchsorted(hits, windows.ngram_ends)
            candidate_indices = np.flatnonzero(hit_starts < hit_ends)
            columns = {
                "offset": windows.offsets[candidate_indices],
                "passage_words": windows.packed_words(candidate_indices),
                "seeds": windows.seed_lists(
                    [hits[hit_starts[i] : hit_ends[i]] for i in candidate_indices]
                ),
            }
            yield pa.record_batch(
                {
                    key: chunk[key].take(windows.texts[candidate_indices])
                    for key in ("doc_id", "digest")
                }
                | columns
            )

    schema = f"{docs.drop('text').schema.toDDL()}, offset bigint, passage_words binary, seeds array<bigint>"
    return docs.mapInArrow(extract_candidates, schema).withColumn(
        "passage", F.unhex(F.md5("passage_words"))
    )


def _filter_by_alignment(pairs: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return the (passage, segment) pairs whose alignment score meets the match threshold."""
    alignment = F.arrow_udf(align_locally, _ALIGNMENT_SCHEMA)(
        "segment_words", "passage_words"
    )
    exact_match_score = MATCH_SCORE * F.octet_length("segment_words") / 4
    aligned = pairs.select(
        "passage",
        "segment",
        exact_match_score.alias("most"),
        F.inline(F.array(alignment)),
    )
    raw_score = F.col("points")
    max_score = F.col("most")
    partial_threshold = F.greatest(
        settings.least_score * max_score, F.lit(MATCH_SCORE * settings.least_words)
    )
    matches = aligned.filter(
        raw_score
        >= F.least(
            max_score, partial_threshold, F.lit(MATCH_SCORE * settings.telling_words)
        )
    )
    return matches.select(
        "passage", "segment", (raw_score / max_score).alias("score"), "first", "end"
    )
