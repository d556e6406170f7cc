"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orders.

If two sets meet the similarity threshold, their prefixes share a shingle under any global order of the shingles.
A candidate pair is therefore verified only if its prefixes overlap under every order.

1. Deduplicate identical texts. Only prefixes under the first order are shuffled; most have no match and are pruned.
2. Compare each text with one pivot text per prefix shingle. This takes linear time and connects a cluster of
   near-duplicates of any size.
3. Compare only cross-component pairs, since any edge still needed must connect two different components.

No match is lost, so the components are exactly those of the full similarity graph, but pairs within a component are
never enumerated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.columns import text_digest
from swipewatch.llm.components import connected_components
from swipewatch.llm.counters import count_hashes
from swipewatch.llm.shingles import (
    HASH_BITS,
    LEVEL_SCALE,
    NOISE_LEVELS,
    GlobalOrders,
    shingle_hashes,
    shingle_set,
)
from swipewatch.llm.tasks import WorkerCachedBroadcast
from swipewatch.llm.texts import slice_texts
from swipewatch.operators.frames import create_empty_df, unique_column_name
from swipewatch.operators.lookup import look_up, look_up_sparse
from swipewatch.workspace import materialize


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity join settings. Two texts match when 100 * intersection >= ``percent`` * union.

    Texts that share a prefix shingle are hashed into buckets of about ``bucket_texts``, each handled by one task.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    bucket_texts: int = 500

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.orders, self.bucket_texts) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the other settings positive."
            )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: one more than the number of its shingles a matching set may be missing."""
        return (100 - self.percent) * sizes // 100 + 1

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicate_classes(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for each row.

    A text that is null or contains no words has no shingles and forms its own component. Duplicate rows are preserved.
    Different texts with the same id are treated as versions of one document, which matches if any version does. A row
    with a null id gets the component of an identical text that has an id, or null otherwise. Other columns are ignored.
    """
    return _assign_components(docs, settings).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_classes`` component, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    digest_col = unique_column_name(docs, "digest")
    keep_col = unique_column_name(docs, "stays")
    components = _assign_components(docs, settings)
    keep_flags = components.groupBy("doc_id", F.col("digest").alias(digest_col)).agg(
        F.max(F.equal_null("doc_id", "component_id")).alias(keep_col),
        F.count("*").alias("rows"),
    )
    duplicates = keep_flags.filter(~F.col(keep_col) | (F.col("rows") > 1)).drop("rows")
    hashed_docs = docs.withColumn(digest_col, text_digest("text"))
    flagged = look_up_sparse(
        hashed_docs, duplicates, ["doc_id", digest_col], ["doc_id"], "left"
    )
    deduplicated = flagged.filter(F.col(keep_col)).dropDuplicates(
        ["doc_id", digest_col]
    )
    return (
        flagged.filter(F.col(keep_col).isNull())
        .unionByName(deduplicated)
        .drop(digest_col, keep_col)
    )


def similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return all matching pairs of distinct texts as ``doc_id``, the smaller ``other_doc_id``, and ``similarity``.

    Each text is identified by its smallest id; edge cases are handled as in ``near_duplicate_classes``. The output is
    quadratic in the size of a near-duplicate cluster, so prefer the components unless you need the pairs themselves.
    """
    join = _SelfJoin(docs, settings)
    empty_roots = create_empty_df(
        docs.sparkSession,
        dict.fromkeys(["doc_id", "root"], dict(docs.dtypes)["doc_id"]),
    )
    return join.links_among(
        materialize(_find_cross_component_pairs(join.postings, empty_roots, settings))
    )


def _assign_components(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the ``near_duplicate_classes`` output plus the ``digest`` of each text."""
    join = _SelfJoin(docs, settings)
    rows, roots = join.rows, join.connect()
    texts = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    components = texts.join(roots, "doc_id", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    components = components.select("digest", F.coalesce("root", "doc_id").alias("root"))
    labelled = look_up(
        rows.drop("prefix_0"), components, ["digest"], ["doc_id"], "left"
    )
    return labelled.selectExpr(
        "doc_id",
        "digest",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
    )


class _SelfJoin:
    """Fits the global orders on all of ``docs`` and stores each row's first prefix and the shared ``postings``."""

    def __init__(self, docs: DataFrame, settings: JaccardSettings):
        self._docs, self._settings = docs, settings
        counts = count_hashes(
            docs,
            lambda values: np.concatenate(
                shingle_hashes(values, settings.shingle_words)
            ),
        )
        self._orders = WorkerCachedBroadcast(
            docs.sparkSession, GlobalOrders.levels_of(counts), GlobalOrders
        )

        hashed_docs = docs.select("doc_id", "text", text_digest("text").alias("digest"))
        self.rows = materialize(
            self._with_prefixes(hashed_docs, ["doc_id", "digest"], orders=[0])
        )
        digest_groups = self.rows.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
            "digest", "size"
        )
        distinct_texts = digest_groups.agg(
            F.min("doc_id").alias("doc_id"), F.first("prefix_0").alias("prefix_0")
        )
        self.postings = materialize(_build_shared_postings(distinct_texts, settings))

    def _with_prefixes(
        self, texts: DataFrame, keep_cols: list[str], orders: Sequence[int]
    ) -> DataFrame:
        """Return ``keep_cols`` (compressing ``text``), the shingle set ``size`` and a prefix for each order."""
        settings, broadcast = self._settings, self._orders

        def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_texts(batch["text"])
            ):
                hash_sets = shingle_hashes(chunk["text"], settings.shingle_words)
                sizes = np.array([len(hashes) for hashes in hash_sets])
                lengths = settings.prefix_lengths(sizes)
                prefixes = {
                    f"prefix_{order}": broadcast.get().prefixes(
                        hash_sets, lengths, order
                    )
                    for order in orders
                }
                columns = {
                    name: _compress(chunk[name]) if name == "text" else chunk[name]
                    for name in keep_cols
                }
                yield pa.record_batch(columns | {"size": sizes} | prefixes)

        prefix_fields = [
            f"prefix_{order} array<{'int' if order else 'bigint'}>" for order in orders
        ]
        return texts.mapInArrow(
            add_prefixes,
            ", ".join(
                [texts.select(*keep_cols).schema.toDDL(), "size bigint", *prefix_fields]
            ),
        )

    def connect(self) -> DataFrame:
        """Return ``doc_id`` and component ``root`` for each distinct text that is connected to a smaller id."""
        pivot_pairs = materialize(
            _deduplicate_pairs(
                self.postings.filter(_passes_positional_filter(self._settings))
            )
        )
        roots = connected_components(
            self.links_among(pivot_pairs).drop("similarity")
        ).toDF("doc_id", "root")

        # If a shingle has only one bucket, its pivot is already fully compared, as is the other text in a bucket of two.
        is_done = (_get_bucket_count(self._settings) == 1) & F.expr(
            "sharers = 2 OR doc_id = other_doc_id"
        )
        cross_pairs = _find_cross_component_pairs(
            self.postings.filter(~is_done), roots, self._settings
        )
        new_pairs = materialize(
            cross_pairs.join(pivot_pairs, cross_pairs.columns, "left_anti")
        )
        if not new_pairs.count():
            return roots
        return connected_components(
            self.links_among(new_pairs).drop("similarity").union(roots)
        ).toDF("doc_id", "root")

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Prefix-filter the pairs under the remaining orders, then verify them on actual shingles rather than hashes."""
        settings = self._settings
        extra_orders = range(1, self._settings.orders)
        doc_ids = pairs.select(
            F.explode(F.array(*pairs.columns)).alias("doc_id")
        ).distinct()
        texts = look_up_sparse(
            self._docs.select("doc_id", "text"), doc_ids, ["doc_id"], ["text"], "inner"
        )
        texts = texts.withColumn("text", F.col("text").cast("binary"))
        pair_docs = materialize(
            self._with_prefixes(texts, texts.columns, extra_orders).filter("size > 0")
        )
        # Duplicate rows would fan out in the joins. Check first to avoid shuffling the texts when there are none.
        if pair_docs.groupBy("doc_id").count().filter("count > 1").count():
            pair_docs = materialize(pair_docs.distinct())

        def get_shingles(compressed: pa.BinaryScalar) -> set:
            return shingle_set(
                zstandard.decompress(compressed.as_py()), settings.shingle_words
            )

        def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                [len(get_shingles(a) & get_shingles(b)) for a, b in zip(left, right)],
                pa.int64(),
            )

        passes_filters = reduce(
            and_,
            (_passes_prefix_filter(order, settings) for order in extra_orders),
            F.lit(True),
        )
        candidates = (
            _join_pair_texts(pairs, pair_docs.drop("text"))
            .filter(passes_filters)
            .select(*pairs.columns)
        )
        text_pairs = _join_pair_texts(
            candidates, pair_docs.select("doc_id", "text", "size")
        )
        overlap = F.arrow_udf(count_overlap, "bigint").asNondeterministic()(
            "text", "other_text"
        )
        is_match = settings.links(F.col("overlap"), F.col("size"), F.col("other_size"))
        similarity = "overlap / (size + other_size - overlap) AS similarity"
        return (
            text_pairs.withColumn("overlap", overlap)
            .filter(is_match)
            .selectExpr(*pairs.columns, similarity)
        )


def _compress(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd. They dominate the verification shuffle, and Spark's own codec saves only a third."""
    return pa.array(
        map(zstandard.compress, texts.fill_null(b"").to_pylist()), pa.binary()
    )


def _get_bucket_count(settings: JaccardSettings) -> Column:
    """Return the number of buckets for a shingle's texts, based on the frequency encoded in its key."""
    excess_count = F.expm1(
        (F.shiftrightunsigned("key", HASH_BITS) - NOISE_LEVELS) / LEVEL_SCALE
    )
    return F.greatest(F.ceil(excess_count / settings.bucket_texts), F.lit(1))


def _build_shared_postings(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build one posting per text and potentially shared prefix shingle, with its prefix position in ``place``.

    Each posting includes its bucket's pivot: the text with the fewest rarer shingles, which is most likely to match.
    """
    postings = texts.select(
        "doc_id", "size", F.posexplode("prefix_0").alias("place", "key")
    )
    bucketed = postings.withColumn(
        "bucket", F.pmod(F.xxhash64("key", "doc_id"), _get_bucket_count(settings))
    )
    bucket_window = Window.partitionBy("key", "bucket").orderBy("place", "doc_id")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pivot_cols = {
        f"other_{name}": F.first(name).over(full_window)
        for name in ("doc_id", "size", "place")
    }
    with_pivots = bucketed.withColumns(
        pivot_cols | {"sharers": F.count("*").over(full_window)}
    )
    return with_pivots.filter(
        (F.col("sharers") > 1) | (_get_bucket_count(settings) > 1)
    )


def _passes_positional_filter(settings: JaccardSettings) -> Column:
    """Check whether a pair could match if this were its first common shingle. Every match has such a shingle."""
    return settings.links(
        F.expr("least(size - place, other_size - other_place)"),
        F.col("size"),
        F.col("other_size"),
    )


def _passes_prefix_filter(order: int, settings: JaccardSettings) -> Column:
    """Check that two prefixes intersect and that the upper bound they imply on set overlap meets the threshold."""
    left = F.col(f"prefix_{order}")
    right = F.col(f"other_prefix_{order}")

    def count_missing(prefix: Column, other_prefix: Column) -> Column:
        return F.size(
            F.filter(
                F.array_except(prefix, other_prefix),
                lambda key: key < F.element_at(other_prefix, -1),
            )
        )

    max_overlap = F.least(
        F.col("size") - count_missing(left, right),
        F.col("other_size") - count_missing(right, left),
    )
    return F.arrays_overlap(left, right) & settings.links(
        max_overlap, F.col("size"), F.col("other_size")
    )


def _find_cross_component_pairs(
    postings: DataFrame, roots: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return all candidate pairs that share a prefix shingle but are still in different components.

    At least one text in each such pair is outside the component of that shingle's pivot. Only those texts are
    replicated to all of the shingle's buckets.
    """
    labelled = look_up(
        postings.select("key", "bucket", "doc_id", "size", "place"),
        roots,
        ["doc_id"],
        ["key"],
        "left",
    )
    labelled = labelled.withColumn("root", F.coalesce("root", "doc_id"))
    key_stats = labelled.groupBy("key").agg(
        (F.min("root") != F.max("root")).alias("is_contested"),
        F.min_by("root", "place").alias("central_root"),
        F.min("size").alias("least_size"),
    )
    cross_postings = look_up(
        labelled,
        key_stats.filter("is_contested").drop("is_contested"),
        ["key"],
        ["doc_id"],
        "inner",
    )
    can_match = settings.links(
        F.col("size") - F.col("place"), F.col("size"), F.col("least_size")
    )
    candidates = materialize(cross_postings.filter(can_match))

    all_buckets = F.explode(F.sequence(F.lit(0), _get_bucket_count(settings) - 1))
    replicated = candidates.filter("root != central_root").withColumn(
        "bucket", all_buckets
    )
    pairs = replicated.join(
        _add_other_prefix(candidates, "key", "bucket"), ["key", "bucket"]
    )
    return _deduplicate_pairs(
        pairs.filter("root != other_root").filter(_passes_positional_filter(settings))
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = ("doc_id", "other_doc_id")
    return (
        pairs.filter("doc_id != other_doc_id")
        .select(F.greatest(*id_cols), F.least(*id_cols))
        .toDF(*id_cols)
        .distinct()
    )


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to both sides of each pair. Both are renamed so the plans match and Spark reuses a single shuffle."""
    left_texts = texts.toDF(*(f"own_{name}" for name in texts.columns))
    joined = (
        pairs.join(left_texts, F.expr("doc_id = own_doc_id"))
        .drop("own_doc_id")
        .join(_add_other_prefix(texts), "other_doc_id")
    )
    return joined.withColumnsRenamed(dict(zip(left_texts.columns, texts.columns)))


def _add_other_prefix(df: DataFrame, *exclude_cols: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in exclude_cols}
    )
