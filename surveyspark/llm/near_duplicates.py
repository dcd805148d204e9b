"""Near-duplicate texts by a chosen-path set similarity join on word shingles.

Each text is a set of shingles, summarised by minwise tokens. Independent trees
branch the texts by a few selected minwise tokens per level: similar texts keep
choosing the same branches, others part. Nodes that have become small are compared
exhaustively, larger ones branch further. Texts that meet this way are only
candidates; their full shingle sets then decide every link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.batches import release_model, small_batches
from surveyspark.llm.graph import connected_components, smallest_reachable
from surveyspark.llm.shingles import mix, shingle_sets
from surveyspark.session import save_table

TOKENS = 128  # minwise tokens per text
TREES = 10
LEVELS = 3  # levels a text descends between two looks at node sizes
MAX_LEVELS = 9
NODE_ROWS = 128  # nodes up to this size are compared exhaustively
BLOCK_ROWS = 200  # texts of one group of candidates whose full sets are compared in one task
BLOCK_BYTES = 16_000_000
HUBS = 32

FILTER_BITS = 1 << 26

_SUMMARY = "id bigint, bytes bigint, n_shingles bigint, set_a bigint, set_b bigint, tokens binary"


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per text: `id_col`, n_shingles, component_id, kept.

    Two texts are linked when 100 * |A & B| >= percent * |A | B| for their sets of
    distinct `words`-word shingles (words end at ASCII white space, A-Z count as a-z; a
    shorter text is one shingle). component_id is the smallest id reachable by links and
    kept marks the row that carries it. Null, empty and blank texts have no shingle and no
    link. Ids must be unique and not null. Other columns are ignored; an empty table
    gives an empty result. Every reported link is exact; a pair at the threshold is missed
    with a probability of about 0.1%, a closer pair less often.
    """
    texts = small_batches(docs).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    summaries = save_table(_summaries(texts, words), "shingle-summaries")
    classes = summaries.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    members = save_table(
        summaries.join(classes, ["set_a", "set_b"], "left").select(
            "id", "n_shingles", F.coalesce("first", "id").alias("first")
        ),
        "equal-sets",
    )
    distinct = summaries.join(members.where("id = first and n_shingles > 0").select("id"), "id", "left_semi")
    distinct = save_table(distinct.select("id", "bytes", "tokens"), "distinct-sets")
    candidates = connected_components(_candidate_links(distinct, percent / 100))
    roots = candidates.select(F.col("component").alias("id"), F.col("component").alias("grp")).distinct()
    grouped = candidates.select("id", F.col("component").alias("grp")).unionAll(roots)
    grouped = grouped.join(distinct.select("id", "bytes"), "id")
    linked = connected_components(_exact_links(texts, grouped, words, percent))
    linked = linked.select(F.col("id").alias("first"), "component")
    component = F.coalesce("component", "first")
    return members.join(linked, "first", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


# Summaries --------------------------------------------------------------------------


def _summaries(texts: DataFrame, words: int) -> DataFrame:
    def summarise(batches):
        release_model()
        rng = np.random.default_rng(7)
        factors = rng.integers(0, 2**31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        offsets = rng.integers(0, 2**32, TOKENS, dtype=np.uint32)
        for batch in batches:
            for part in _slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                tokens = [_minwise(s, factors, offsets).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pc.cast(pc.fill_null(pc.binary_length(part.column("text")), 0), pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(
                            np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)
                        ),
                        pa.array(tokens, pa.binary()),
                    ],
                    names=["id", "bytes", "n_shingles", "set_a", "set_b", "tokens"],
                )

    return texts.mapInArrow(summarise, _SUMMARY)


def _slices(batch: pa.RecordBatch, column: str, rows: int = 256):
    """Pieces of a batch, so that working arrays stay small beside the texts."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _minwise(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each of the hash functions, 16 bits that name the set's smallest shingle."""
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        hashed = factors[:, None] * short[None, at : at + 4096]
        hashed ^= offsets[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


# Candidates: the trees --------------------------------------------------------------


def _candidate_links(distinct: DataFrame, similarity: float) -> DataFrame:
    """Links (id, id) between texts that met in a node and look similar there."""
    nodes = save_table(_descend(distinct, similarity, seeds=True), "tree-nodes")
    found, level = None, LEVELS
    while True:
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("leader"))
        shared = save_table(nodes.join(sizes.where("size > 1"), "node"), "shared-nodes")
        small = shared.where(F.col("size") <= NODE_ROWS).select("node", "id").join(distinct, "id")
        links = _compare_small_nodes(small, similarity)
        large = shared.where(F.col("size") > NODE_ROWS)
        last = level >= MAX_LEVELS or large.isEmpty()
        if last:
            links = links.unionAll(large.where("id <> leader").select("id", F.col("leader").alias("root")))
        links = save_table(links.distinct(), "candidate-links")
        found = links if found is None else found.unionAll(links)
        if last:
            return found
        nodes = save_table(_descend(large.select("node", "id").join(distinct, "id"), similarity), "tree-nodes")
        level += LEVELS


def _descend(rows: DataFrame, similarity: float, seeds: bool = False) -> DataFrame:
    """Move texts `LEVELS` levels down: (node, id), with 1 / similarity branches per node on average."""
    extra = 1 / similarity - 1

    def walk(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            if not len(ids):
                continue
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS)
            if seeds:
                row = np.tile(np.arange(len(ids)), TREES)
                node = np.repeat(mix(np.arange(1, TREES + 1, dtype=np.uint64)), len(ids))
            else:
                row = np.arange(len(ids))
                node = batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
            for _ in range(LEVELS):
                draw = mix(node ^ np.uint64(0xA5A5A5A5))
                second = (draw >> np.uint64(32)).astype(float) < extra * 2**32
                at = draw.astype(np.int64) & (TOKENS - 1)
                other = (at + 1 + ((draw >> np.uint64(8)).astype(np.int64) & 0xFFFF) % (TOKENS - 1)) % TOKENS
                row, node, at = (
                    np.concatenate([x, y[second]]) for x, y in ((row, row), (node, node), (at, other))
                )
                chosen = (at.astype(np.uint64) << np.uint64(16)) | tokens[row, at].astype(np.uint64)
                node = mix(node + mix(chosen + np.uint64(1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), pa.array(ids[row])], names=["node", "id"]
            )

    return rows.mapInArrow(walk, "node bigint, id bigint")


def _compare_small_nodes(rows: DataFrame, similarity: float) -> DataFrame:
    """Compare the minwise tokens of all texts in a node; (id, root) joins those that look similar."""
    margin = 4 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    least = (similarity - margin) * TOKENS

    def nodes(batches):
        """Runs of rows with the same node; a run may continue in the next batch."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            node = table.column("node").to_numpy()
            cuts = np.flatnonzero(node[1:] != node[:-1]) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            if last:
                yield table.slice(0, last), np.append(0, cuts)
            rest = table.slice(last)
        if rest is not None and rest.num_rows:
            yield rest, np.array([0, rest.num_rows])

    def compare(batches):
        for table, cuts in nodes(batches):
            ids = table.column("id").to_numpy()
            tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS)
            found, roots = [], []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                own = tokens[a:b]
                alike = (own[:, None] == own[None]).sum(axis=2) >= least
                root = smallest_reachable(alike, ids[a:b])
                moved = root != ids[a:b]
                found.append(ids[a:b][moved])
                roots.append(root[moved])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate(roots))], names=["id", "root"]
            )

    ordered = rows.select("node", "id", "tokens").repartition("node").sortWithinPartitions("node")
    return ordered.mapInArrow(compare, "id bigint, root bigint")


# Exact links on full sets -------------------------------------------------------------


def _exact_links(texts: DataFrame, grouped: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (id, id) confirmed on full sets, enough to join all texts that links connect.

    A group of candidates is cut into blocks of bounded size. Every block is compared
    within itself and with some hubs, texts drawn from the whole group. What is then
    still apart from the largest part of its group is compared with every block, so no
    link between two parts is missed. Places are dealt out before the texts are read.
    """
    sizes = grouped.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")).select(
        "grp",
        F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"),
    )
    rows = grouped.join(sizes, "grp").withColumn("draw", F.xxhash64("id"))
    rows = save_table(rows.withColumn("block", F.pmod("draw", "blocks").cast("int")), "candidate-groups")
    single, split = rows.where("blocks = 1"), rows.where("blocks > 1")
    single = single.withColumn("chunk", F.lit(0))
    links = save_table(_compare_blocks(texts, single, words, percent), "exact-links")
    if split.isEmpty():
        return links

    hub = F.pmod(F.xxhash64("draw"), F.col("blocks") * BLOCK_ROWS) < HUBS
    first = save_table(_compare_blocks(texts, _with_hubs(split, split.where(hub)), words, percent), "exact-links")
    parts = split.select("grp", "id").join(connected_components(first), "id", "left")
    parts = parts.select("grp", "id", F.coalesce("component", "id").alias("part"))
    counts = parts.groupBy("grp", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("grp").agg(F.max(F.struct("n", "part")).getField("part").alias("largest"))
    apart = save_table(parts.join(largest, "grp").where("part <> largest").select("id"), "apart")
    links = links.unionAll(first)
    if apart.isEmpty():
        return links
    hubs = split.join(apart, "id", "left_semi")
    again = _compare_blocks(texts, _with_hubs(split, hubs), words, percent)
    return links.unionAll(save_table(again, "exact-links"))


def _with_hubs(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    """Every block of a group beside every chunk of the group's hubs; each such pair has a bounded size."""
    chunks = hubs.groupBy("grp").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("chunks")
    )
    columns = ["grp", "block", "chunk", "id"]
    up_to = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    blocks = rows.join(chunks, "grp", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    blocks = blocks.withColumn("chunk", up_to("chunks")).select(columns)
    hubs = hubs.join(chunks, "grp").withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(1)), "chunks").cast("int"))
    hubs = hubs.withColumn("block", up_to("blocks")).select(columns)
    return blocks.unionAll(hubs)


def _possibly_in(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """`texts` without most rows whose id is not in `ids`, so that they need not be shuffled.

    `ids` become a bitmap of `FILTER_BITS` hashed places, 8 MB whatever their number; the
    join that follows is exact.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    marked = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bitmaps = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "bucket")
    is_set = F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))).cast("int") % 2 == 1
    return found.where(is_set).select(texts.columns)


def _compare_blocks(texts: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
        sets = shingle_sets(table.column("text").take(pa.array(first)), words)
        sizes = np.array([len(s) for s in sets], np.int64)
        common = _intersections(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
        root = smallest_reachable(linked & (sizes > 0) & (sizes > 0)[:, None], ids)
        return pa.table({"id": ids[root != ids], "root": root[root != ids]})

    rows = _possibly_in(texts, places).join(places.select("grp", "block", "chunk", "id"), "id")
    grouped = rows.select("grp", "block", "chunk", "id", "text").groupBy("grp", "block", "chunk")
    return grouped.applyInArrow(compare, "id bigint, root bigint")


def _intersections(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices over shared shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.diag([len(s) for s in sets]).astype(np.int64)
    shared = uses > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [at, at + columns])
        present = np.zeros((len(sets), columns), np.float32)
        present[owner[a:b], column[a:b] - at] = 1
        total += (present @ present.T).astype(np.int64)
    np.fill_diagonal(total, 0)
    return common + total
