"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are linked when few of their 64 bits differ.  To find the links, a fingerprint is embedded as the
bit counts of its 32 two-bit segments, written in unary (0, 1 or 2 bits set), so that the Manhattan distance of
two embeddings, the number of bits that differ between them, is a lower bound of the fingerprints' distance.
The segments form blocks; the embedding falls into one grid cell for each choice of some blocks, given by the
counts in them.  Two embeddings within the distance agree in enough blocks to share a cell, so only fingerprints
of one cell are compared, first by Manhattan distance, then exactly.

Only links that join two parts of a cell are returned, never all pairs, and large cells are split into
pairs of tiles, so a large group of near copies costs neither a large result nor a large task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.operators.graph import component_links
from haulstat.sources.session import materialize, release

HASH_SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Blocks that two embeddings within the distance must agree in; each adds selectivity and cells.
SHARED_BLOCKS = 3
TILE = 4096
GROUP_ROWS = 50_000


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number.

    Letters A-Z are lower-cased, words split at ASCII white space and joined by spaces.  A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    data = memoryview(b" ".join(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    last = min(words, len(tokens)) - 1
    hashes = [xxhash.xxh64_intdigest(data[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends[last:].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(n, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, words: int = 5, column: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` to ``docs`` as a signed long; a null text counts as empty.

    An existing column of that name is replaced.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, words) for text in texts], np.uint64).view(np.int64))

    return docs.withColumn(column, fingerprints("text"))


def cell_links(prints: np.ndarray, embedded: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints of one cell as all their links within ``max_bits`` would.

    Each fingerprint reached is compared with those not reached yet.
    """
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(embedded[left] ^ embedded[at]) <= max_bits
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits
            found = left[near]
            yield from ((prints[at], prints[other]) for other in found)
            reached.extend(found)
            left = left[~near]


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links among distinct longs in ``prints(fingerprint)``: ``(src, dst)`` pairs at most ``max_bits`` apart.

    The pairs connect the same fingerprints as all pairs within that distance would.
    """
    blocks = np.array_split(np.arange(SEGMENTS), max_bits + SHARED_BLOCKS)
    masks = [sum(3 << int(2 * segment) for block in chosen for segment in block) for chosen in combinations(blocks, SHARED_BLOCKS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    print_, high = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    low = F.lit(LOW_BITS)
    # Unary bit counts: the low bit of a segment says "one or two bits", the high bit "two bits".
    one = print_.bitwiseOR(high).bitwiseAND(low)
    two = F.shiftleft(print_.bitwiseAND(high).bitwiseAND(low), 1)
    cells = prints.select(print_, one.bitwiseOR(two).alias("embedded")).select(
        "fingerprint", "embedded", F.posexplode(F.array(*[F.col("embedded").bitwiseAND(F.lit(mask)) for mask in signed])).alias("choice", "counts")
    ).select("fingerprint", "embedded", F.xxhash64("choice", "counts").alias("cell"))
    # A cell with over TILE members is compared as pairs of tiles: each member goes to all pairs that its tile is in.
    tiles = F.ceil(2 * F.col("count") / TILE).cast("int")
    large = cells.groupBy("cell").count().where(F.col("count") > TILE).select("cell", tiles.alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("tile")), F.col("tiles"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.xxhash64("cell", F.least(t, own), F.greatest(t, own)))
    members = cells.join(large, "cell", "left").select(
        "fingerprint", "embedded", F.explode(F.when(F.col("tiles").isNull(), F.array("cell")).otherwise(pairs)).alias("cell")
    )
    groups = max(1, prints.count() * len(masks) // GROUP_ROWS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "fingerprint"])
        cell, fp, embedded = rows["cell"].to_numpy(), *(rows[c].to_numpy().view(np.uint64) for c in ("fingerprint", "embedded"))
        starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
        sizes = np.diff(starts, append=len(cell))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(embedded[two] ^ embedded[two + 1]) <= max_bits]
        two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= max_bits]
        found = [np.column_stack([fp[two], fp[two + 1]])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            links = list(cell_links(fp[start : start + size], embedded[start : start + size], max_bits))
            found.append(np.array(links, np.uint64).reshape(-1, 2))
        return pd.DataFrame(np.concatenate(found).view(np.int64), columns=["src", "dst"])

    return (
        members.withColumn("group", F.pmod("cell", F.lit(groups)))
        .groupBy("group")
        .applyInPandas(compare, "src long, dst long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, *, words: int = 5, max_bits: int = 3) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) -> one row for each: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    Documents whose fingerprints are linked, directly or through others, form a component named by its smallest
    ``doc_id``.  Texts without words are alike.  A component whose ids are all null has a null id.
    """
    printed = materialize(add_fingerprints(docs.select("doc_id", "text"), words).drop("text"), "fingerprints")
    distinct = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    links = component_links(link_fingerprints(distinct.select("fingerprint"), max_bits))
    roots = distinct.join(links.select(F.col("src").alias("fingerprint"), F.col("dst").alias("root")), "fingerprint", "left")
    roots = materialize(roots.withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    release(distinct, links)
    named = roots.join(roots.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
