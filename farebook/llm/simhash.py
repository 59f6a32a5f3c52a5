"""Group near-duplicate documents by their 64-bit SimHash, using pivot-based pruning.

For every distinct fingerprint, compute its Hamming distances to a fixed set of pivot fingerprints.
By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their Hamming distance. Pairs whose largest lower bound exceeds the threshold are
pruned, and the exact distance is computed only for the remaining candidates.

To distribute the work, rows are assigned to cells (buckets) of bounded size such that every close
pair shares a cell: of ``d + 1`` disjoint bands of bits, two fingerprints within ``d`` bits match on
at least one.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.llm.selection import set_apart
from farebook.llm.tasks import id_type, select_texts, sanitize_text
from farebook.llm.words import hashes_of, generate_shingles, stretches
from farebook.operators.clusters import connected_components
from farebook.operators.joins import splittable_join
from farebook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_ROWS = 2_000

# Rows of a Hadamard matrix: any two differ in half their bits, so their distances are uncorrelated.
PIVOTS = tuple(
    sum(((row & bit).bit_count() % 2) << bit for bit in range(64))
    for row in range(1, 64, 2)
)

_CELL_COLUMNS = ["mask", "masked"]
_SINGLE_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64)


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with no words hashes
    to zero.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    words = (segment.encode().lower().split() for segment in stretches(text))
    for hashes in map(hashes_of, generate_shingles(words, shingle_words)):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Fingerprints within ``max_distance`` bits are linked, and each connected component is labeled
    with its smallest id. ``is_first`` flags the component's representative rows, and ``text_hash``
    distinguishes rows with the same id. Null texts and texts with no words have fingerprint zero
    and are linked like any other. Duplicate rows are preserved, and null ids sort last.
    Fingerprints are deduplicated before comparison. Texts are never truncated, other columns are
    ignored, and empty input returns an empty result.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            keys = batch.drop_columns("text")
            yield keys.append_column("fingerprint", pa.array(fingerprints, pa.int64()))

    hashed_docs = materialize(
        select_texts(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(
            compute_fingerprints,
            f"doc_id {id_type(docs)}, text_hash long, fingerprint long",
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_fingerprints(nodes.select("fingerprint"), max_distance, cell_rows)
    roots = connected_components(edges).toDF("fingerprint", "root")
    labeled_nodes = nodes.join(roots, "fingerprint", "left")
    labeled_nodes = labeled_nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = labeled_nodes.groupBy("root").agg(F.min("first").alias("first"))
    components = splittable_join(labeled_nodes.drop("first"), representatives, ["root"])
    return splittable_join(hashed_docs, components, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the first row by id, unchanged, from each of the ``near_duplicate_groups``.

    Rows are keyed by id and text, so null or duplicate ids never cause another group's document to
    be dropped. Ties on both are broken by the smallest JSON representation of the row.
    """
    duplicate_keys = materialize(
        near_duplicate_groups(docs, **options)
        .groupBy("doc_id", "text_hash", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
        .select(F.concat_ws("/", "text_hash", "doc_id").alias("key"), "is_first")
    )
    key = F.concat_ws("/", F.xxhash64(sanitize_text()), "doc_id")
    unique_docs, _ = set_apart(docs, key, duplicate_keys.select("key"))
    tied_keys = duplicate_keys.filter("is_first").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    _, tied_docs = set_apart(docs, key, tied_keys)
    deduplicated = (
        tied_docs.select(key.alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning the components of near-duplicate fingerprints.

    Input fingerprints must be distinct. Each task returns a spanning forest of the matches it
    finds, so it never emits more edges than rows.
    """
    if not 0 <= max_distance < 64 or cell_rows < 2**max_distance:
        raise ValueError("cell_rows must be at least 2 to the power of max_distance")
    signed_pivots = np.array(PIVOTS, np.uint64).view(np.int64).tolist()
    distances = [
        F.expr(f"tinyint(bit_count(fingerprint ^ {pivot}L))") for pivot in signed_pivots
    ]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*carryover, batch])
            boundaries = reduce(
                np.logical_or,
                (np.diff(rows[name].to_numpy()) for name in _CELL_COLUMNS),
            )
            cell_ids = np.append(0, np.cumsum(boundaries))
            hashes = rows["fingerprint"].to_numpy()
            pivot_distances = (
                rows["distances"].flatten().to_numpy().reshape(len(rows), -1)
            )
            roots = _sweep_components(
                cell_ids, pivot_distances, hashes.view(np.uint64), max_distance
            )
            is_child = roots != np.arange(len(rows))
            yield pa.record_batch(
                {"node": hashes[is_child], "other": hashes[roots[is_child]]}
            )
            carryover = [rows[int(np.searchsorted(cell_ids, cell_ids[-1])) :]]

    # The distances are several times larger than the fingerprint, so add them after all shuffles.
    return (
        _assign_bounded_cells(
            fingerprints.select("fingerprint"), max_distance + 1, cell_rows
        )
        .repartition(*_CELL_COLUMNS)
        .sortWithinPartitions(*_CELL_COLUMNS, distances[0])
        .withColumn("distances", F.array(*distances))
        .mapInArrow(find_edges, "node long, other long")
    )


def _assign_bounded_cells(
    fingerprints: DataFrame, num_bands: int, cell_rows: int
) -> DataFrame:
    """Replicate rows into cells of bounded size, in which ``fingerprint & mask == masked``.

    Oversized cells are split recursively on the bits that still vary within them.
    """
    bands = np.array(
        [np.bitwise_or.reduce(_SINGLE_BITS[i::num_bands]) for i in range(num_bands)]
    )
    rows = _split_cells(
        fingerprints.withColumn("varying", F.lit(-1).cast("long")), F.lit(bands)
    )
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    bounded_cells = []
    while True:
        oversized = materialize(
            rows.groupBy(*_CELL_COLUMNS)
            .agg(F.count("*").alias("rows"), varying_bits)
            .filter(F.col("rows") > cell_rows)
            .select(
                *_CELL_COLUMNS,
                "varying",
                _split_bits_round_robin(F.col("varying"), num_bands).alias("groups"),
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_cells, rows)
        bounded_cells.append(
            splittable_join(rows, oversized, _CELL_COLUMNS, "left_anti")
        )
        subcells = _split_cells(
            splittable_join(rows, oversized, _CELL_COLUMNS, "inner"), F.col("groups")
        )
        rows = materialize(subcells.distinct())


def _split_bits_round_robin(bits: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_bands`` masks."""
    set_bits = F.filter(F.lit(_SINGLE_BITS), lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band)
        return F.reduce(
            band_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_bands)))


def _split_cells(df: DataFrame, bands: Column) -> DataFrame:
    mask = F.bitwise_not("varying").bitwiseOR(F.col("group"))
    return df.withColumn("group", F.explode(bands)).select(
        mask.alias("mask"),
        mask.bitwiseAND(F.col("fingerprint")).alias("masked"),
        "fingerprint",
    )


def _sweep_components(
    cell_ids: np.ndarray,
    pivot_distances: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    Rows must be sorted by cell and first pivot distance. Each row is compared with later rows only
    while their first pivot distances differ by at most ``max_distance``.
    """
    roots = np.arange(len(cell_ids))
    sort_keys = np.append(
        cell_ids * 128 + pivot_distances[:, 0], np.iinfo(np.int64).max
    )
    left, offset = roots.copy(), 1
    while len(left := left[sort_keys[left + offset] - sort_keys[left] <= max_distance]):
        lower_bound = np.abs(
            pivot_distances[left] - pivot_distances[left + offset]
        ).max(axis=1)
        candidates = left[lower_bound <= max_distance]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= max_distance]
        _union_components(roots, matches, matches + offset)
        offset += 1
    return roots


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while (roots != (ancestors := roots[roots])).any():
            roots[:] = ancestors
