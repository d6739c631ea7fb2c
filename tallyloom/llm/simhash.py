"""Near-duplicate detection using SimHash and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. A
posting list keyed on a single byte would hold 1/256 of the corpus, so the index is keyed on up to
three byte positions at a time: a pair with enough matching bytes always shares the posting list
for its first three. A task counts the matching bytes of each candidate pair, filters on the
guaranteed minimum, and verifies the Hamming distance. There are no false negatives.

Fingerprints are deduplicated before indexing, and tasks emit spanning forests instead of pairs.
Near-duplicates of one text land in the same posting lists, so skewed lists take two passes. The
first compares pairs within small slices, which already connects most of such a group into the
list's largest component, its core. The second compares the remaining postings with the whole list,
in tiles of bounded size. Only pairs within the core are skipped, as they are already connected.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tallyloom.llm.batches import bounded_slices, map_texts, concat_ranges
from tallyloom.llm.corpus import (
    uniform_hash,
    repeat_rows,
    row_key,
    get_shuffle_partitions,
)
from tallyloom.operators.components import component_roots
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import stage

HASH_SEED = 42
# Posting lists are split into slices of about this many fingerprints; a tile pairs two slices.
SLICE_ROWS = 2_048
# Slice size for the first pass, which finds the largest component of a skewed posting list.
SCOUTING_ROWS = 128
_SIZING_SAMPLE_FRACTION = 1 / 32
_SHINGLE_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**17


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles, with
    A-Z lowercased. A text with fewer than ``shingle_words`` words is a single shingle; a text that
    is null or has no words hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = (
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(hashes), np.int64))

    return map_texts(hash_batch, text, "long")


def _byte_position_sets(max_distance: int) -> list[tuple[int, ...]]:
    """Return every set of positions that can be a near-duplicate pair's first matching bytes."""
    min_matches = 8 - max_distance
    key_size = min(3, min_matches)
    return list(combinations(range(8 - min_matches + key_size), key_size))


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each row into one posting per ``list``, keyed by position set index and bytes."""
    key_exprs = [
        " | ".join(
            [f"{set_index << 24}"]
            + [
                f"shiftleft(fingerprint >> {8 * p} & 255, {8 * n})"
                for n, p in enumerate(positions)
            ]
        )
        for set_index, positions in enumerate(_byte_position_sets(max_distance))
    ]
    list_keys = array(*(F.expr(expr).cast("int") for expr in key_exprs))
    return fingerprints.withColumn("list", explode(list_keys))


def _find_skewed_lists(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each posting ``list`` larger than one slice, with its estimated number of ``rows``.

    Sizes only affect how the work is partitioned, so an estimate is enough.
    """
    sampled = _build_postings(
        fingerprints.filter(uniform_hash(0, "fingerprint") < _SIZING_SAMPLE_FRACTION),
        max_distance,
    )
    sizes = sampled.groupBy("list").agg(
        (count("*") / _SIZING_SAMPLE_FRACTION).alias("rows")
    )
    return stage(sizes.filter(col("rows") > SLICE_ROWS))


def _slice_id(n_slices: Column | str) -> Column:
    return pmod(F.hash("list", "fingerprint"), n_slices).cast("int")


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Assign each posting to the tile ``low, high`` that pairs its ``own`` and ``other`` slices."""
    return postings.select(
        "list",
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
        (col("own") > col("other")).cast("byte").alias("side"),
        "fingerprint",
    )


def _first_pass_tiles(postings: DataFrame, skewed_lists: DataFrame) -> DataFrame:
    """Build one tile per non-skewed posting list, and one per small slice of a skewed list."""
    slice_id = _slice_id(coalesce(ceil(col("rows") / SCOUTING_ROWS), lit(1)))
    return _assign_tiles(
        skew_join(postings, skewed_lists, ["list"]).withColumns(
            {"own": slice_id, "other": slice_id}
        )
    )


def _remaining_tiles(postings: DataFrame) -> DataFrame:
    """Build tiles for all pairs in a posting list, except those within its largest component.

    That component, the core, has the most frequent ``root``. Non-core slices are numbered first.
    """
    component_sizes = postings.groupBy("list", "root").count()
    non_core_rows = F.sum("count") - F.max("count")
    core_rows = F.max("count")
    layouts = component_sizes.groupBy("list").agg(
        F.max(struct("count", "root"))["root"].alias("core"),
        ceil(non_core_rows / SLICE_ROWS).cast("int").alias("n_loose"),
        ceil(core_rows / SLICE_ROWS).cast("int").alias("n_core"),
    )
    unresolved = skew_join(
        postings, stage(layouts.filter("n_loose > 0")), ["list"], "inner"
    )
    in_core = col("root") == col("core")
    n_non_core = col("n_loose")
    slice_id = when(in_core, n_non_core + _slice_id("n_core")).otherwise(
        _slice_id(n_non_core)
    )
    n_paired_slices = when(in_core, n_non_core).otherwise(n_non_core + col("n_core"))
    paired_slice_id = explode(sequence(lit(0), n_paired_slices - 1))
    return _assign_tiles(
        unresolved.withColumn("own", slice_id).withColumn("other", paired_slice_id)
    )


def _tile_starts(postings: pa.Table) -> np.ndarray:
    keys = [postings[name].to_numpy() for name in ("list", "low", "high")]
    return np.flatnonzero(np.any([np.diff(key, prepend=-1) for key in keys], axis=0))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        postings = pa.Table.from_batches([*pending, batch])
        last_tile_start = _tile_starts(postings)[-1]
        pending = postings[last_tile_start:].to_batches()
        if last_tile_start:
            yield postings[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_candidate_pairs(
    postings: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's candidate pairs, in batches of bounded size."""
    starts = _tile_starts(postings)
    sizes = np.diff(starts, append=len(postings))
    rows = np.arange(len(postings))
    ends = np.repeat(starts + sizes, sizes)
    side = postings["side"].to_numpy()
    cross_counts = np.repeat(np.add.reduceat(side, starts, dtype=int), sizes) * (
        side == 0
    )
    is_single_slice = postings["low"].to_numpy() == postings["high"].to_numpy()
    pair_counts = np.where(is_single_slice, ends - rows - 1, cross_counts)
    for chunk in bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
        counts = pair_counts[chunk]
        yield np.repeat(rows[chunk], counts), concat_ranges(
            ends[chunk] - counts, counts
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union edges into ``roots``, which maps each node index to its component's minimum index."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _spanning_links(postings: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Filter and verify the tiles' candidate pairs, and return a spanning forest of the matches."""
    masks = np.array(
        [
            sum(1 << p for p in positions)
            for positions in _byte_position_sets(max_distance)
        ]
    )
    first_set_index = (np.arange(256)[:, None] & masks == masks).argmax(axis=1)
    fingerprints = postings["fingerprint"].to_numpy()
    set_indices = postings["list"].to_numpy() >> 24
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _iter_candidate_pairs(postings):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        equal_bytes = diff_bits.astype("<i8", copy=False).view(np.uint8) == 0
        equal_masks = np.packbits(equal_bytes, bitorder="little")
        matches = np.flatnonzero(np.bitwise_count(equal_masks) >= 8 - max_distance)
        matches = matches[
            np.bitwise_count(diff_bits[matches].view(np.uint64)) <= max_distance
        ]
        matches = matches[
            first_set_index[equal_masks[matches]] == set_indices[left[matches]]
        ]
        _union_components(
            roots, node_indices[left[matches]], node_indices[right[matches]]
        )
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _links_within(tiles: DataFrame, max_distance: int) -> DataFrame:
    tile_keys = ["list", "low", "high"]
    sorted_tiles = tiles.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "side"
    )
    return sorted_tiles.mapInArrow(
        lambda batches: (
            _spanning_links(table, max_distance) for table in _rebatch_by_tile(batches)
        ),
        "node long, parent long",
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Return ``node, parent`` edges spanning each near-duplicate group of distinct fingerprints."""
    if not 0 <= max_distance < 8:
        raise ValueError("A byte index can only guarantee distances from 0 to 7 bits")
    skewed_lists = _find_skewed_lists(fingerprints, max_distance)
    # Fingerprints are small but expensive to process, so file splits alone yield too few tasks.
    repartitioned = fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    edges = _links_within(
        _first_pass_tiles(_build_postings(repartitioned, max_distance), skewed_lists),
        max_distance,
    )
    if skewed_lists.isEmpty():
        return edges

    roots = component_roots(edges).toDF("fingerprint", "root")
    with_roots = stage(_with_root(repartitioned, roots))
    postings = skew_join(
        _build_postings(with_roots, max_distance), skewed_lists, ["list"], "left_semi"
    )
    return _links_within(_remaining_tiles(postings), max_distance).union(roots)


def _with_root(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each fingerprint's ``root`` from ``roots``, defaulting to the fingerprint itself."""
    joined = fingerprints.join(roots, "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _cluster_fingerprints(
    hashed_docs: DataFrame, member_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum member (``least``) and cluster ``root``."""
    fingerprints = stage(
        hashed_docs.groupBy("fingerprint").agg(F.min(member_col).alias("least"))
    )
    roots = component_roots(fingerprint_links(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    return _with_root(fingerprints, roots)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Texts that are null or
    have no words hash to 0 and so form one group. Duplicate rows are preserved. Rows with a null
    ``doc_id`` are still matched, but ``component_id`` is null only if the group has no other id.
    """
    hashed_docs = stage(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    clustered = stage(_cluster_fingerprints(hashed_docs, "doc_id", max_distance))
    component_ids = clustered.groupBy("root").agg(F.min("least").alias("component_id"))
    component_lookup = skew_join(clustered.drop("least"), component_ids, ["root"]).drop(
        "root"
    )
    return skew_join(hashed_docs, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group found by ``near_duplicate_groups``, with all columns.

    The row with the lowest ``doc_id`` is kept (nulls last); ties are broken by a hash of the row.
    """
    sort_key = struct(isnull("doc_id").alias("unnamed"), row_key())
    fingerprint = simhash("text", shingle_words)
    hashed_docs = stage(
        docs.select(sort_key.alias("member"), fingerprint.alias("fingerprint"))
    )
    groups = _cluster_fingerprints(hashed_docs, "member", max_distance).groupBy("root")
    canonical_keys = groups.agg(F.min("least")["row_key"].alias("row_key"))
    return repeat_rows(
        docs, stage(canonical_keys.select("row_key", lit(1).alias("copies")))
    )
