"""Near duplicates by word shingles: banded MinHash, Bayesian pruning and an exact check."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.storage import settings, stored
from gridcast.llm.word_hashing import hash_runs, hash_words, mix, slices, split_words

SHINGLE_WORDS = 5
# 32 bands of 6 hashes: documents 80 percent alike share no band in 6 of 100,000 cases, 85 percent alike in 3 of 10 million.
BANDS, BAND_HASHES = 32, 6
# Documents and shingles that one task compares with each other; larger groups of candidates are split.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 2_000_000
# Documents of a split group that every block is compared with, so that most copies are connected before blocks meet.
PIVOTS = 8
# Candidates are a small part of most corpora: a Bloom filter of their ids, 8 MB whatever their number, keeps most other
# texts out of the shuffle that joins the two.
EARLY_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**26),
}
# Hashes compared before the next look at a pair, and the chance at which a pair over the threshold may be given up.
BATCH_HASHES, MISS_PROBABILITY = 32, 1e-7

_rng = np.random.default_rng(5)
_FACTORS = (_rng.integers(0, 2**31, BANDS * BAND_HASHES, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, BANDS * BAND_HASHES, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after another, and where each text's begin.

    A text of fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, n_words = hash_words(words), np.diff(words.bounds)
    runs = hash_runs(hashes, size)
    full = np.flatnonzero(np.arange(len(runs)) + size <= words.document_ends()[: len(runs)])
    found, docs = [runs[full]], [np.repeat(np.arange(len(texts)), np.maximum(n_words - size + 1, 0))]
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        if len(short):
            found.append(mix(hash_runs(hashes, n)[words.bounds[short]] + np.uint64(n)))
            docs.append(short)
    found, docs = np.concatenate(found), np.concatenate(docs)
    order = np.lexsort((found, docs))
    found, docs = found[order], docs[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (docs[1:] != docs[:-1])
    return found[new], np.searchsorted(docs[new], np.arange(len(texts) + 1))


def min_hashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row for each hash function, one column for each set; ``starts`` marks where the non-empty sets begin."""
    short = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    out = np.empty((len(_FACTORS), len(starts)), np.uint32)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        out[i] = np.minimum.reduceat(short * factor + shift, starts)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit identity and band keys of each document's shingle set."""
    for batch in batches:
        for part in slices(batch):
            shingles, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            identity, keys = np.zeros((2, part.num_rows), np.uint64), np.empty((0, BANDS), np.uint64)
            if len(filled):
                starts = bounds[filled]
                identity[0, filled] = np.add.reduceat(shingles, starts)
                identity[1, filled] = np.add.reduceat(mix(shingles), starts)
                bands = min_hashes(shingles, starts).astype(np.uint64).reshape(BANDS, BAND_HASHES, -1)
                key = np.arange(BANDS, dtype=np.uint64)[:, None] + np.uint64(1)
                for i in range(BAND_HASHES):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
                keys = key.T
            offsets = np.zeros(part.num_rows + 1, np.int32)
            offsets[1:] = np.cumsum(sizes > 0) * BANDS
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes.astype(np.int64)), *(pa.array(x.view(np.int64)) for x in identity),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(keys).reshape(-1).view(np.int64)))],
                ["doc_id", "n_shingles", "identity_1", "identity_2", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the shingle sets in the place of the texts."""
    for batch in batches:
        for part in slices(batch):
            shingles, bounds = shingle_sets(part.column("text"))
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield part.set_column(part.schema.get_field_index("text"), "shingles", pa.array(sets, pa.binary()))


def fewest_matches(percent: int, miss: float = MISS_PROBABILITY) -> list[tuple[int, int]]:
    """After how many hashes at least how many must agree for a pair to stay a candidate.

    With a uniform prior, k agreements of n leave a similarity of at least t
    the posterior probability that n + 1 draws at chance t succeed at most k
    times.  A pair stays while that is at least ``miss``.
    """
    t, out = percent / 100, []
    for n in range(BATCH_HASHES, len(_FACTORS) + 1, BATCH_HASHES):
        total, k = 0.0, -1
        while total < miss:
            k += 1
            total += comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k)
        out.append((n, k))
    return out


def similar_pairs(sets: list[np.ndarray], known: np.ndarray, second: np.ndarray, crossing: bool, percent: int) -> list[tuple[int, int]]:
    """Links between sets at least ``percent`` alike, enough of them to connect all that are linked.

    Sets with equal ``known`` are connected already.  ``second`` tells the
    second block's sets; if ``crossing``, only pairs between the blocks are
    compared.  Connected pairs are passed over.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    joined = np.concatenate(sets)
    signatures = np.ascontiguousarray(min_hashes(joined, starts).T)
    values, local = np.unique(joined, return_inverse=True)
    marked, group, links, looks = np.zeros(len(values), bool), np.unique(known, return_inverse=True)[1], [], fewest_matches(percent)
    for i in range(1, len(sets)):
        others = np.flatnonzero(group[:i] != group[i])
        if crossing:
            others = others[second[others] != second[i]]
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        matches, seen = np.zeros(len(others), np.int64), 0
        for n, fewest in looks:
            matches += (signatures[others, seen:n] == signatures[i, seen:n]).sum(1)
            others, matches, seen = others[matches >= fewest], matches[matches >= fewest], n
        if not len(others):
            continue
        marked[local[starts[i] : starts[i] + sizes[i]]] = True
        for j in others:
            if group[j] != group[i]:
                common = int(np.count_nonzero(marked[local[starts[j] : starts[j] + sizes[j]]]))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
        marked[local[starts[i] : starts[i] + sizes[i]]] = False
    return links


def _blocks(where: Column) -> Column:
    """Aggregate: how many blocks the documents that meet ``where`` fill."""
    return F.greatest(F.ceil(F.count_if(where) / BLOCK_DOCUMENTS), F.ceil(F.sum(F.when(where, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int")


def _links(docs: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` among documents that meet in a pair of blocks.

    ``placed`` has ``node, component, n_shingles, known, own`` (block) and
    ``pairs``, the pairs of blocks (``low, high``) that the document is
    compared in.
    """
    # Spark makes a Bloom filter only of a side that has a condition, so the one that always holds is stated.
    texts = docs.join(placed.where("n_shingles > 0"), docs.doc_id == placed.node).select("doc_id", "text", "component", "known", "own", "pairs")
    sets = texts.mapInArrow(_sets, "doc_id long, shingles binary, component long, known long, own int, pairs array<struct<low: int, high: int>>")

    def compare(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        links = similar_pairs(sets, np.asarray(table.column("known")), np.asarray(table.column("own")) == high, low != high, percent)
        ids = np.asarray(table.column("doc_id"))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    paired = sets.select("doc_id", "shingles", "component", "known", "own", F.inline("pairs"))
    with settings(docs.sparkSession, EARLY_FILTER):
        return stored(paired.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"), "similar-pairs")


def _connected_candidates(docs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of the documents that links connect; ``candidates`` has ``node, component, n_shingles``.

    Small groups of candidates are compared in one task each.  A larger one is
    split into blocks, and a few pivots join every block.  After that most
    copies of one text are connected, whichever block they are in.  Only the
    documents outside the group's largest connected part then meet all blocks.
    """
    own = lambda blocks: F.pmod(F.xxhash64("node"), blocks).cast("int")
    pivots = F.array(*[F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(PIVOTS)])
    groups = candidates.groupBy("component").agg(_blocks(F.lit(True)).alias("blocks"), pivots.alias("pivots"))
    members = stored(candidates.join(groups, "component").withColumn("own", own(F.col("blocks"))), "candidates")
    met = F.when(F.array_contains("pivots", F.col("node")), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    pairs = F.transform(met, lambda block: F.struct(block.alias("low"), block.alias("high")))
    found = connected_components(_links(docs, members.select("node", "component", "n_shingles", F.col("node").alias("known"), "own", pairs.alias("pairs")), percent))

    known = found.select("node", F.col("component").alias("known"))
    split = members.where("blocks > 1").select("node", "component", "n_shingles").join(known, "node", "left").withColumn("known", F.coalesce("known", "node"))
    parts = split.groupBy("component", "known").agg(F.count("*").alias("n"))
    largest = parts.groupBy("component").agg(F.max(F.struct("n", "known"))["known"].alias("largest"))
    split = stored(split.join(largest, "component").withColumn("rest", F.col("known") != F.col("largest")), "split-candidates")
    sizes = split.groupBy("component").agg(_blocks(F.col("rest")).alias("rests"), _blocks(~F.col("rest")).alias("others")).where("rests > 0")
    if sizes.isEmpty():
        return found
    # The rest's blocks come first and meet every block; the largest part's blocks meet only those.
    rests, others = F.col("rests"), F.col("others")
    placed = split.join(sizes, "component").withColumn("own", F.when(F.col("rest"), own(rests)).otherwise(rests + own(others)))
    met = F.sequence(F.lit(0), F.when(F.col("rest"), rests + others).otherwise(rests) - 1)
    pairs = F.transform(met, lambda block: F.struct(F.least("own", block).alias("low"), F.greatest("own", block).alias("high")))
    links = _links(docs, placed.select("node", "component", "n_shingles", "known", "own", pairs.alias("pairs")), percent)
    return connected_components(links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups documents whose five-word shingle sets are linked by a Jaccard similarity of ``percent`` or more.

    Returns a row for each row of ``docs`` (``doc_id, text``): ``doc_id,
    n_shingles, component_id, kept``.  ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that has it.  Words
    ignore the case of A-Z.  Texts without words, null included, and rows with
    a null id link with nothing and are kept.  Rows that repeat an id count as
    one document.

    Documents with equal sets are one class.  Classes that share a band of
    MinHashes form groups of candidates; in each, pairs are given up as soon as
    the hashes compared leave too little chance of a link, and the rest are
    compared on their full sets.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands are laid out for a similarity of 80 to 100 percent")
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    schema = "doc_id long, n_shingles long, identity_1 long, identity_2 long, bands array<long>"
    prints = stored(docs.mapInArrow(_fingerprints, schema), "fingerprints")
    identity = ["identity_1", "identity_2"]
    named = prints.where("n_shingles > 0 and doc_id is not null")
    classes = stored(named.groupBy(*identity).agg(F.min("doc_id").alias("class")), "classes")
    first = named.join(classes, identity).where("doc_id = class")
    keys = stored(first.select("class", F.explode("bands").alias("band")).distinct(), "bands")
    shared = stored(keys.groupBy("band").agg(F.min("class").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b"), "shared-bands")
    candidates = connected_components(keys.join(shared, "band").select(F.col("class").alias("a"), "b"))
    candidates = candidates.join(first.select(F.col("class").alias("node"), "n_shingles").distinct(), "node")
    groups = _connected_candidates(docs, candidates, percent).select(F.col("node").alias("class"), "component")
    classes = stored(classes.join(groups, "class", "left").select(*identity, F.coalesce("component", "class").alias("component")), "class-groups")
    found = prints.drop("bands").join(classes, identity, "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keeps one document of each group that ``near_duplicate_groups`` finds, with all columns of ``docs``."""
    others = near_duplicate_groups(docs, percent).where("not kept").select(F.col("doc_id").alias("other_id")).distinct()
    return docs.join(others, F.col("doc_id").cast("long") == F.col("other_id"), "left_anti")
