"""Similarity join of texts on the Jaccard similarity of their word n-gram sets.

The join is exact. Two sets that are similar enough must share a token among the rarest few
of each (its prefix), so only texts that share prefix tokens are compared:

1. Tokens that occur in one distinct set alone can be shared with nobody. Looking at a prefix of
   each set first, and at whole sets of what is left, drops all texts that are too unlike
   everything else, which is most of a corpus.
2. The remaining sets are ordered from rare to common tokens. Sets that share prefix tokens,
   directly or through others, form a block; blocks are cut into tiles of bounded size.
3. In a tile, each set gets a longer prefix the more candidates its first one would bring,
   and has to share correspondingly more prefix tokens before a pair is verified. Only such pairs
   are compared in full, and of these only pairs that earlier links have not joined yet.

Texts with equal sets are one node throughout, so copies are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm.components import connected_components
from roadtier.llm.shingles import mix, shingle_sets
from roadtier.llm.storage import documents, stored, text_bytes

_TOKENS_PER_FLUSH = 700_000
_TEXTS_AT_ONCE = 256
_TEXT_BYTES_PER_PART = 4_000_000
_TILE = 1500
_LONGEST_STEP = 8
_PARTNERS_AT_ONCE = 64


def _set_key(tokens: np.ndarray) -> int:
    """A 64-bit name of a set; never 0."""
    folded = np.array([len(tokens)], np.uint64) + mix(tokens).sum(dtype=np.uint64)
    return int(mix(folded).view(np.int64)[0]) or 1


def _text_sets(batch: pa.RecordBatch, column: int, width: int) -> Iterator[np.ndarray]:
    """The shingle sets of a batch, a few texts at a time."""
    texts = batch.column(column)
    for i in range(0, len(texts), _TEXTS_AT_ONCE):
        yield from shingle_sets([b"" if x is None else x for x in texts.slice(i, _TEXTS_AT_ONCE).cast(pa.binary()).to_pylist()], width)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_key(s)) for s in _text_sets(batch, 1, width)]
            columns = [batch.column(0), *(pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node"])

    return run


def _screen_matches(n: int, percent: int) -> int:
    """How many tokens of its screened prefix a set of n must share to have a partner at all."""
    return min(-(-n // 10), -(-n * percent // 100))


def _deal(width: int, parts: int, prefix_percent: int | None):
    """Pack the tokens of many texts by hash range: whole sets, or with ``prefix_percent`` (the
    similarity asked for) only their first tokens in hash order, as many as the screen needs.

    A token that several sets of one flush share is known to be shared: its postings are final
    (part -1), and a single witness (node 0) tells the other tasks. So a phrase that a third of
    the corpus repeats reaches its range once for each flush, not once for each text.
    """

    def pack(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(list(sets.values()))
        nodes = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])
        order = np.argsort(tokens, kind="stable")
        tokens, nodes = tokens[order], nodes[order]
        first = np.concatenate([[True], tokens[1:] != tokens[:-1]])
        alone = first & np.concatenate([first[1:], [True]])
        sent, senders = tokens[first], np.where(alone, nodes, 0)[first]
        # By the low half: prefixes hold the lowest hashes.
        part = (sent & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        sent, senders = sent[order], senders[order]
        cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        rows = [(p, sent[i:j].tobytes(), senders[i:j].tobytes()) for p, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
        if not alone.all():
            rows.append((-1, tokens[~alone].tobytes(), nodes[~alone].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], names=["part", "tokens", "nodes"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for tokens in _text_sets(batch, 0, width):
                if len(tokens) and (node := _set_key(tokens)) not in held:
                    n = len(tokens)
                    if prefix_percent:
                        tokens = tokens[: n - -(-n * prefix_percent // 100) + _screen_matches(n, prefix_percent)]
                    held[node] = tokens
                    size += len(tokens)
                    if size >= _TOKENS_PER_FLUSH:
                        yield pack(held)
                        held, size = {}, 0
        if held:
            yield pack(held)

    return run


def _shared_in_part(table: pa.Table) -> pa.Table:
    """Postings (node, token) of the tokens that more than one set of this hash range holds."""
    tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint64)
    nodes = np.frombuffer(b"".join(table.column("nodes").to_pylist()), np.int64)
    if table.column("part")[0].as_py() >= 0:
        order = np.lexsort((nodes, tokens))
        tokens, nodes = tokens[order], nodes[order]
        new_token = np.concatenate([[True], tokens[1:] != tokens[:-1]])
        new_pair = new_token | np.concatenate([[True], nodes[1:] != nodes[:-1]])
        group = np.cumsum(new_token) - 1
        many = (np.bincount(group[new_pair]) > 1) | (np.bincount(group, nodes == 0) > 0)
        keep = new_pair & many[group] & (nodes != 0)
        tokens, nodes = tokens[keep], nodes[keep]
    return pa.table({"node": nodes, "token": tokens.view(np.int64)})


def _by_hash_range(docs: DataFrame, width: int, parts: int, prefix_percent: int | None = None):
    dealt = docs.select("text").mapInArrow(_deal(width, parts, prefix_percent), "part int, tokens binary, nodes binary")
    # Final postings only pass through; a salt spreads them.
    return dealt.withColumn("salt", F.when(F.col("part") < 0, F.xxhash64("tokens") % 4096).otherwise(0)).groupBy("part", "salt")


def _shared_sets(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, n, tokens): the shared tokens of each set that shares enough to have a partner.

    A similar set shares at least m of the first n - overlap + m tokens, whatever m is. A first
    screen with m of a tenth of the set leaves few texts, and only these are looked at as a whole.
    """
    parts = max(1, text_bytes(docs) // _TEXT_BYTES_PER_PART)
    matches = F.least(F.ceil(F.col("n") / 10), _least_overlap(percent))
    # Prefixes hold about a quarter of all tokens, so their hash ranges can be wider.
    screened = _by_hash_range(docs, width, -(-parts // 4), percent).applyInArrow(_shared_in_part, "node long, token long")
    left = screened.groupBy("node").agg(F.count("*").alias("shared")).join(nodes, "node").where(F.col("shared") >= matches)
    left = stored(left.select("first_id").distinct(), "screened-ids")
    # The list of ids grows with the corpus, so it is never sent to every task.
    texts = docs.join(left.hint("merge"), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    return (
        _by_hash_range(texts, width, parts)
        .applyInArrow(_shared_in_part, "node long, token long")
        .groupBy("node")
        .agg(F.collect_set("token").alias("tokens"))
        .join(nodes.select("node", "n"), "node")
        .where(F.size("tokens") >= _least_overlap(percent))
    )


def _least_overlap(percent: int):
    """Fewest tokens of a set of n that a similar set shares: ceil(n * percent / 100)."""
    return F.ceil(F.col("n") * percent / 100).cast("long")


def _blocks(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sets with their shared tokens from rare to common, and the block each one is in."""
    postings = sets.select("node", "n", F.explode("tokens").alias("token"))
    holders = postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ordered = (
        postings.join(holders, "token")
        .groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))
        .where(F.size("shared") >= _least_overlap(percent))
    )
    ordered = stored(ordered.select("node", "n", F.col("shared.token").alias("tokens"), F.col("shared.df").alias("dfs")), "ordered-sets")
    # The first n - overlap + 1 tokens, of which those that nobody shares are already gone.
    prefix = F.slice("tokens", F.lit(1), (F.size("tokens") - _least_overlap(percent) + 1).cast("int"))
    heads = ordered.select("node", F.explode(prefix).alias("token"))
    meet = heads.groupBy("token").agg(F.min("node").alias("b"), F.count("*").alias("m")).where("m > 1")
    edges = heads.join(meet, "token").select(F.col("node").alias("a"), "b").where("a <> b").distinct()
    return ordered, connected_components(edges)


def _tiles(ordered: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Sets dealt to tiles, so that every pair of a block that can be similar meets in one.

    A small block is one tile. A larger one is cut by set size, in bands so wide that similar
    sets lie in the same or in neighbouring bands, and each band into cells; two cells make a tile.
    """
    blocks = stored(blocks.withColumnRenamed("root", "block"), "blocks")
    band = F.floor(F.log("n") / float(np.log(100 / percent)) + 1e-9).cast("int")
    sizes = blocks.groupBy("block").agg(F.count("*").alias("members"))
    placed = ordered.select("node", "n").join(blocks, "node").join(sizes, "block")
    placed = stored(placed.select("node", "block", F.when(F.col("members") <= _TILE, F.lit(0)).otherwise(band).alias("band")), "bands")
    halves = F.when(F.count("*") <= _TILE, 1).otherwise(F.ceil(F.count("*") * 2 / _TILE))
    cells = stored(placed.groupBy("block", "band").agg(halves.cast("int").alias("cells")), "cells")
    near = (
        cells.select("block", "band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("other"))
        .join(cells.select("block", F.col("band").alias("other"), F.col("cells").alias("others")), ["block", "other"])
        .groupBy("block", "band")
        .agg(F.collect_list(F.struct("other", "others")).alias("near"))
    )
    own = F.struct(F.col("band").alias("band"), F.pmod("node", F.col("cells")).cast("int").alias("cell"))
    partners = F.flatten(
        F.transform("near", lambda x: F.transform(F.sequence(F.lit(0), x["others"] - 1), lambda c: F.struct(x["other"].alias("band"), c.alias("cell"))))
    )
    dealt = placed.join(cells, ["block", "band"]).join(near, ["block", "band"]).select("block", "node", own.alias("own"), F.explode(partners).alias("partner"))
    tiles = dealt.select("block", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"), "node")
    return tiles.join(ordered, "node")


def candidate_pairs(n: np.ndarray, tokens: list[np.ndarray], dfs: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of sets that may have 100 * intersection >= percent * union, the left ones ascending.

    ``n`` holds the sets' full sizes, ``tokens`` the numbers of those they share with others, rare tokens first.
    """
    spare = n - -(-n * percent // 100)  # tokens that a set may lack in a similar one
    gone = n - np.array([len(t) for t in tokens])
    # One more required match for each doubling of the candidates that the first prefix brings.
    cost = np.array([d[: max(s - g + 1, 0)].sum() for d, s, g in zip(dfs, spare, gone, strict=True)])
    step = np.clip(np.log2(cost + 1).astype(int), 1, np.minimum(_LONGEST_STEP, n - spare))
    prefixes = [t[: max(k, 0)] for t, k in zip(tokens, spare - gone + step, strict=True)]
    owner = np.repeat(np.arange(len(n)), [len(t) for t in prefixes])
    _, column = np.unique(np.concatenate(prefixes), return_inverse=True)
    near = _common(owner, column, len(n), int(column.max(initial=-1)) + 1) >= np.minimum.outer(step, step)
    near &= (n[:, None] * 100 >= n[None, :] * percent) & (n[None, :] * 100 >= n[:, None] * percent)
    return np.nonzero(np.triu(near, 1))


def linked_groups(n: np.ndarray, tokens: list[np.ndarray], dfs: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, a number of the group that links between similar sets join it to.

    Only candidate pairs are verified, and none that is in one group already: many near copies of
    one text cost about one comparison each.
    """
    names, column = np.unique(np.concatenate(tokens), return_inverse=True)
    tokens = np.split(column, np.cumsum([len(t) for t in tokens])[:-1])
    left, right = candidate_pairs(n, tokens, dfs, percent)
    group = np.arange(len(n))
    own = np.zeros(len(names), bool)
    bounds = np.searchsorted(left, np.arange(len(n) + 1))
    for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        own[tokens[i]] = True
        for at in range(low, high, _PARTNERS_AT_ONCE):
            partners = right[at : min(at + _PARTNERS_AT_ONCE, high)]
            partners = partners[group[partners] != group[i]]
            if len(partners):
                others = [tokens[j] for j in partners]
                starts = np.cumsum([0, *map(len, others[:-1])])
                both = np.add.reduceat(own[np.concatenate(others)], starts, dtype=np.int64)
                similar = partners[100 * both >= percent * (n[i] + n[partners] - both)]
                group[np.isin(group, group[similar])] = group[i]
        own[tokens[i]] = False
    return group


def _common(owner: np.ndarray, column: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """How many tokens each pair of rows has in common, some thousand token columns at a time."""
    total = np.zeros((rows, rows), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, columns, 4096):
        i, j = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((rows, 4096), np.float32)
        held[owner[i:j], column[i:j] - low] = 1
        used = np.unique(owner[i:j])
        total[np.ix_(used, used)] += held[used] @ held[used].T
    return total


def spanning_links(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the smallest node of its component; ``left`` and ``right`` index ``nodes``."""
    root = nodes.copy()
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        if (after == root).all():
            break
        root = after
    linked = np.unique(np.concatenate([left, right]))
    return nodes[linked], root[linked]


def _compare(percent: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("node")
        groups = tile.node.groupby(linked_groups(tile.n.to_numpy(), list(tile.tokens), list(tile.dfs), percent))
        links = pd.DataFrame({"a": tile.node, "b": groups.transform("min")})
        return links[groups.transform("size") > 1]

    return run


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between similar texts.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Two texts are linked when
    the Jaccard similarity of their sets of ``width``-word shingles is at least ``percent`` / 100.
    Returns one row per input row: doc_id, n_shingles (set size), component_id (the smallest
    doc_id reachable by links, itself included). Null, empty and blank texts have an empty set
    and are linked with nothing; a text with fewer words than ``width`` has one shingle. Repeated
    rows are each returned. A row with a null doc_id is returned and can link others; its own
    component_id is the smallest id of the group, or null when no member has an id.
    """
    docs = docs.select("doc_id", "text")
    described = stored(docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, node long"), "sets")
    nodes = stored(described.where("n_shingles > 0").groupBy("node").agg(F.max("n_shingles").alias("n"), F.min("doc_id").alias("first_id")), "nodes")
    ordered, blocks = _blocks(stored(_shared_sets(docs, nodes, width, percent), "shared-sets"), percent)
    links = _tiles(ordered, blocks, percent).groupBy("block", "low", "high").applyInPandas(_compare(percent), "a long, b long")
    # Only linked sets take part; all others are a group of their own.
    groups = stored(connected_components(links).join(nodes, "node"), "groups")
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = nodes.join(groups.join(firsts, "root").select("node", "component_id"), "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return described.join(found, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, grouped where they share 85 % of their four-word shingles."""
    return jaccard_components(documents(spark, data_dir), width=4, percent=85)
