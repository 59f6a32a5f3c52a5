"""Detect benchmark contamination by finding short benchmark items inside long documents.

MinHash estimates Jaccard similarity, which is a poor signal for a short item in a long text.
Following LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition uses
enough hash functions to make a collision near-certain at its worst-case containment. Document
signatures are computed over overlapping windows of twice the partition's size, which keeps the hash
count small regardless of document length. Every collision is then verified on the actual shingles.
"""

import math
import string
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.llm.key_filter import BloomFilter
from farebook.llm.selection import set_apart
from farebook.llm.tasks import id_type, ragged_range, select_texts, sanitize_text
from farebook.llm.words import hashes_of, generate_shingles, stretches
from farebook.operators.joins import splittable_join
from farebook.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-6

# Partition p holds items with at most _MIN_PARTITION_SIZE * 2**p distinct shingles.
_MIN_PARTITION_SIZE = 16
_SHINGLES_PER_BATCH = 1 << 15
_ITEMS_PER_ROW = 1_000
# Each document probes thousands of keys, so the Bloom filter needs a very low false positive rate.
_FILTER_BITS_PER_KEY = 256
# Shingles that occur in more than this many items are treated as template text.
_TEMPLATE_ITEM_THRESHOLD = 8

_ASCII_SEPARATORS = string.punctuation.encode() + bytes([*range(0x20), 0x7F])
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_NON_ASCII_SEPARATORS = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return distinct matches as ``doc_id``, ``item_id``, ``containment`` and ``text_digest``.

    ``items`` has ``item_id`` and ``text``. Containment is the exact fraction of an item's distinct
    shingles that occur anywhere in the document. Words are case-insensitive sequences of letters
    and digits. The false negative probability for a pair at the threshold is below ``miss_rate``.

    Null texts and texts without words never match. An item shorter than a shingle only matches
    documents with exactly the same words, since a two-word phrase is not evidence of contamination.
    Texts are searched in full regardless of length, duplicate rows count once, and null ids are
    preserved. Other columns are ignored, and the result is empty if either input is empty.

    Only documents that pass a bounded-size Bloom filter are shuffled, and duplicate texts are
    verified once. The benchmark is matched with a join, so its size is not limited.
    """
    texts = select_texts(docs)
    keyed_items = items.select(
        "item_id",
        sanitize_text().alias("item_text"),
        F.sha2(sanitize_text(), 256).alias("item"),
    )
    item_texts = keyed_items.select("item", "item_text").distinct()
    index = materialize(
        _compute_item_signatures(item_texts, shingle_words, min_containment, miss_rate)
    )
    key_count = F.size("keys")
    partition_stats = (
        index.groupBy("partition").agg(F.max(key_count), F.sum(key_count)).collect()
    )
    hash_counts = {partition: max_keys for partition, max_keys, _ in partition_stats}
    index = index.select("item", F.explode("keys").alias("key"))
    filter_bits = _FILTER_BITS_PER_KEY * sum(
        total_keys for _, _, total_keys in partition_stats
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter(index, filter_bits)
    )

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = _find_candidate_keys(
                batch["text"], shingle_words, hash_counts, bloom_filter.value
            )
            keys = pa.array(map(list, hits.values()), pa.list_(pa.int64()))
            yield batch.take(pa.array(list(hits), pa.int64())).append_column(
                "keys", keys
            )

    candidate_docs = materialize(
        texts.mapInArrow(
            prefilter_batches, f"doc_id {id_type(docs)}, text string, keys array<long>"
        ).withColumn("text_digest", F.sha2("text", 256))
    )
    probes = candidate_docs.select(
        "text_digest", F.explode("keys").alias("key")
    ).distinct()
    candidate_pairs = (
        splittable_join(probes, index, ["key"], "inner").drop("key").distinct()
    )
    matches = _verify(
        candidate_pairs, candidate_docs, item_texts, shingle_words
    ).filter(F.col("containment") >= min_containment)
    matches = splittable_join(
        matches, keyed_items.select("item", "item_id").distinct(), ["item"]
    )
    doc_digests = candidate_docs.select("text_digest", "doc_id").distinct()
    doc_matches = splittable_join(doc_digests, matches, ["text_digest"], "inner")
    return doc_matches.select("doc_id", "item_id", "containment", "text_digest")


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged."""
    matches = find_contamination(docs, items, **options)
    contaminated_digests = materialize(matches.select("text_digest").distinct())
    clean, _ = set_apart(docs, F.sha2(sanitize_text(), 256), contaminated_digests)
    return clean


def _compute_item_signatures(
    items: DataFrame, width: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Compute the size ``partition`` and LSH ``keys`` of each ``item`` with at least one word."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = (
                set(_iter_shingles(text.as_py(), width)) for text in batch["item_text"]
            )
            hashes = pa.array(
                [hashes_of(s).view(np.int64) for s in shingle_sets],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch({"item": batch["item"], "hashes": hashes})

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [
                _compute_signature(
                    hashes.values.to_numpy(), n_rare.as_py(), threshold, miss_rate
                )
                for hashes, n_rare in zip(batch["rarest_first"], batch["own"])
            ]
            partitions = pa.array(
                [partition for partition, _ in signatures], pa.int32()
            )
            keys = pa.array([keys for _, keys in signatures], pa.list_(pa.int64()))
            yield pa.record_batch(
                {"item": batch["item"], "partition": partitions, "keys": keys}
            )

    hashed = items.mapInArrow(hash_shingles, "item string, hashes array<long>")
    hashed = hashed.select("item", F.explode("hashes").alias("hash"))
    return (
        splittable_join(hashed, hashed.groupBy("hash").count(), ["hash"])
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "hash")))["hash"].alias(
                "rarest_first"
            ),
            F.count_if(F.col("count") <= _TEMPLATE_ITEM_THRESHOLD).alias("own"),
        )
        .mapInArrow(compute_signatures, "item string, partition int, keys array<long>")
    )


def _verify(
    candidates: DataFrame, suspects: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Compute exact containment per candidate pair, joining each text to bounded item groups."""
    n_groups = items.count() // _ITEMS_PER_ROW + 1
    item_groups = (
        splittable_join(candidates, items, ["item"], "inner")
        .groupBy("text_digest", F.pmod(F.xxhash64("item"), F.lit(n_groups)))
        .agg(F.collect_list(F.struct("item", "item_text")).alias("items"))
        .select("text_digest", "items")
    )
    schema = pa.schema(
        {"text_digest": pa.string(), "item": pa.string(), "containment": "float64"}
    )

    def compute_containment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for digest, text, group in zip(
                batch["text_digest"], batch["text"], batch["items"]
            ):
                shingles_by_item = {
                    item["item"]: set(_iter_shingles(item["item_text"], width))
                    for item in group.as_py()
                }
                matched = set().union(*shingles_by_item.values())
                matched.intersection_update(_iter_shingles(text.as_py(), width))
                rows += [
                    dict(
                        zip(
                            schema.names,
                            (
                                digest.as_py(),
                                item,
                                len(shingles & matched) / len(shingles),
                            ),
                        )
                    )
                    for item, shingles in shingles_by_item.items()
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = suspects.select("text_digest", "text").distinct()
    pairs = splittable_join(item_groups, texts, ["text_digest"], "inner")
    return pairs.mapInArrow(
        compute_containment, "text_digest string, item string, containment double"
    )


def _iter_shingle_chunks(text: str, width: int) -> Iterator[Iterable[bytes]]:
    def tokenize(chunk: str) -> list[bytes]:
        normalized = chunk if chunk.isascii() else _NON_ASCII_SEPARATORS.sub(" ", chunk)
        return normalized.casefold().encode().translate(_SEPARATORS_TO_SPACES).split()

    return generate_shingles(map(tokenize, stretches(text)), width)


def _iter_shingles(text: str, width: int) -> Iterator[bytes]:
    return chain.from_iterable(_iter_shingle_chunks(text, width))


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the 64-bit shingle hashes."""
    return hashes_of(b"%d" % seed for seed in range(count)) | np.uint64(1)


def _keys(minhashes: np.ndarray, partition: int) -> np.ndarray:
    return minhashes.view(np.int64) ^ partition


def _compute_signature(
    hashes_by_rarity: np.ndarray, n_rare: int, threshold: float, miss_rate: float
) -> tuple[int, np.ndarray]:
    """Compute the partition and LSH keys of an item with ``n_rare`` non-template shingles.

    Template shingles would make every document with that template a candidate for all items that
    share it. They are excluded as long as any document containing the item still has at least half
    of the retained shingles. For one hash function, the retained shingle with the minimum hash is
    in such a document with probability ``presence_prob``. If so, it is also its window's minimum
    with probability at least the item's size divided by the size of their union.
    """
    max_missing = (1 - threshold) * len(hashes_by_rarity)
    hashes = hashes_by_rarity[: max(1, n_rare, math.ceil(2 * max_missing))].view(
        np.uint64
    )
    presence_prob = 1 - max_missing / len(hashes)
    partition = ((len(hashes) - 1) // _MIN_PARTITION_SIZE).bit_length()
    window_size = 2 * _MIN_PARTITION_SIZE << partition
    collision_prob = presence_prob * len(hashes) / (len(hashes) + window_size)
    hash_count = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    minhashes = np.array(
        [(hashes * factor).min() for factor in _minhash_multipliers(hash_count)]
    )
    return partition, _keys(minhashes, partition)


def _find_candidate_keys(
    texts: pa.Array, width: int, hash_counts: dict[int, int], bloom_filter: BloomFilter
) -> dict[int, set[int]]:
    """Return the LSH keys of each text's windows that pass the Bloom filter, by row index."""
    hits = {}
    if not hash_counts:
        return hits
    for row_indices, runs in _iter_hash_batches(texts, width):
        for partition, run_ids, minhashes in _compute_window_minhashes(
            runs, hash_counts
        ):
            keys = _keys(minhashes, partition).ravel()
            hit_indices = bloom_filter.passing(keys)
            window_indices = hit_indices // minhashes.shape[1]
            for run_id, key in zip(
                run_ids[window_indices].tolist(), keys[hit_indices].tolist()
            ):
                hits.setdefault(row_indices[run_id], set()).add(key)
    return hits


def _iter_hash_batches(
    texts: pa.Array, width: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield row indices and their runs of shingle hashes, in batches that fit in a CPU cache."""
    row_indices, runs, batch_size = [], [], 0
    for row_index, text in enumerate(texts):
        for run in map(hashes_of, _iter_shingle_chunks(text.as_py(), width)):
            row_indices.append(row_index)
            runs.append(run)
            batch_size += max(len(run), _MIN_PARTITION_SIZE)
            if batch_size >= _SHINGLES_PER_BATCH:
                yield row_indices, runs
                row_indices, runs, batch_size = [], [], 0
    if runs:
        yield row_indices, runs


def _compute_window_minhashes(
    runs: list[np.ndarray], hash_counts: dict[int, int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each partition with the run index and MinHash signature of each of its windows.

    Shingles are hashed once and aggregated into blocks. A window spans two adjacent blocks, and
    every second window becomes a block of the next partition.
    """
    lengths = np.array([len(run) for run in runs])
    ends = np.cumsum(lengths)
    block_counts = -(-lengths // _MIN_PARTITION_SIZE)
    run_ids = np.repeat(np.arange(len(runs)), block_counts)
    block_ids = ragged_range(np.zeros_like(block_counts), block_counts)
    block_starts = (ends - lengths)[run_ids] + block_ids * _MIN_PARTITION_SIZE
    indices = np.minimum(
        block_starts + np.arange(_MIN_PARTITION_SIZE)[:, None], ends[run_ids] - 1
    )
    hashes = np.concatenate(runs)[indices]
    factors = _minhash_multipliers(max(hash_counts.values()))
    minhashes = np.stack([(hashes * factor).min(axis=0) for factor in factors], axis=1)
    for partition in range(max(hash_counts) + 1):
        adjacent = np.arange(len(run_ids)) + np.append(
            run_ids[1:] == run_ids[:-1], False
        )
        minhashes = np.minimum(minhashes, minhashes[adjacent])
        if partition in hash_counts:
            yield partition, run_ids, minhashes[:, : hash_counts[partition]]
        even = block_ids % 2 == 0
        minhashes = minhashes[even]
        run_ids = run_ids[even]
        block_ids = block_ids[even] // 2
