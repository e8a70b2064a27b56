"""Documents with almost the same word n-grams, joined in prefix trees.

A document is the set of its word n-grams (shingles), each a 64-bit hash. Two
documents are linked when their sets have a Jaccard similarity of at least
``percent``. No such pair is missed:

1. Equal sets are merged, so copies cost nothing further.
2. Every shingle is counted. A document with too few shingles that occur
   elsewhere cannot have a partner and drops out; this leaves few documents.
3. Shingles are ordered globally, rare ones first. A linked pair has its first
   common shingle near the start of both sets, so documents are brought
   together by those shingles alone. Everything connected this way is a group.
4. The sets of a group are stored in a prefix tree, common shingles first, and
   the tree is walked once: all sets below a node share the overlaps counted up
   to it, and a subtree is left as soon as what remains of its sets is too short
   to reach the similarity. Documents already connected are not compared again.

A group too large for one task is dealt into blocks that share some documents;
only what these blocks leave unconnected is then compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespanel.llm.components import connected_components
from salespanel.llm.parts import tidy
from salespanel.llm.saved import saved
from salespanel.session import new_state_dir

#: shingles that one task looks at together, about
TASK_SHINGLES = 1_500_000
#: shingles of a group that are joined in one tree
BLOCK_SHINGLES = 1_000_000
#: a shingle in more than one of so many documents is frequent; there are at most as many times the mean set size
FREQUENT_ONE_IN = 1000
LEAST_FREQUENT = 8
#: stands for the count of a frequent shingle, so that these come last in the global order
VERY_OFTEN = 1 << 40
#: documents of a large group that all of its blocks share, about
SHARED_BY_BLOCKS = 16


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct hashes of a text's shingles in ascending order.

    Words are separated by ASCII white space and lower-cased in A-Z. A text
    with fewer words than a shingle is one shingle; without words it has none.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    joined = b" ".join(found)
    digests = b"".join([xxhash.xxh64_digest(joined[i:j]) for i, j in zip(starts, ends[min(words, len(found)) - 1 :].tolist())])
    return np.unique(np.frombuffer(digests, np.uint64))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, the first bytes of all before the second, which compresses well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    columns = [np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(8, -1).T).reshape(-1).view(kind) for p in parts]
    return np.concatenate([np.empty(0, kind), *columns])


def _mixed(numbers: np.ndarray, parts: int) -> np.ndarray:
    """A part for each number, spread evenly whatever the pattern of the numbers."""
    mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _dealt(parts: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The columns split by part, each packed."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    cuts = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1]))).tolist() if len(parts) else []
    for i, j in zip(cuts, [*cuts[1:], len(parts)]):
        yield int(parts[i]), [_packed(c[order[i:j]]) for c in columns]


def _measured(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and digest; some rows also carry shingles that are frequent around them."""
    names = ["doc_id", "n_shingles", "digest", "n_docs", "often", "times"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sets, size = [], [], 0

        def flush() -> pa.RecordBatch:
            shingles, times = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            often = times >= max(LEAST_FREQUENT, len(sets) // (2 * FREQUENT_ONE_IN))
            tail = [(None, None, None, len(rows), _packed(shingles[often]), _packed(times[often].astype(np.int64)))]
            columns = zip(*[(*r, None, None, None) for r in rows], *tail)
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingle_set(text.as_py(), words)
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes())))
                sets.append(found)
                size += len(found)
                if size >= TASK_SHINGLES:
                    yield flush()
                    rows, sets, size = [], [], 0
        yield flush()

    schema = "doc_id long, n_shingles long, digest binary, n_docs long, often binary, times binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(measure), schema)


def _frequent(reports: DataFrame) -> np.ndarray:
    """Shingles found in at least one of ``FREQUENT_ONE_IN`` documents; a bounded number, whatever the corpus."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, times = (_unpacked(batch.column(c).to_pylist(), np.int64) for c in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(times)], ["shingle", "times"])

    n_docs = reports.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    counts = reports.select("often", "times").mapInArrow(tidy(unpack), "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("n"))
    often = counts.where(F.col("n") >= max(LEAST_FREQUENT, n_docs // FREQUENT_ONE_IN)).select("shingle").toArrow()
    return np.sort(often["shingle"].to_numpy().view(np.uint64))


def _possible(docs: DataFrame, own: DataFrame, special: DataFrame, often: np.ndarray, words: int, percent: int, parts: int) -> DataFrame:
    """The sets that could have a partner, in global order and without shingles of no other set.

    Columns: ``node`` (a doc_id), ``n`` (size of the whole set), ``shingles``
    and ``n_routes``, how many of the first ones a partner may share first.
    """
    context = docs.sparkSession.sparkContext
    held = context.broadcast(often)
    names = ["part", "nodes", "shingles", "counts"]
    schema = "part long, nodes binary, shingles binary, counts binary"

    def record(rows: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*rows)] or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.binary()] * 3])], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rare shingles go to the part of their hash; frequent ones need no counting."""
        ids, sets, size = [], [], 0

        def flush() -> pa.RecordBatch:
            shingles = np.concatenate([np.empty(0, np.uint64), *sets])
            nodes = np.repeat(np.array(ids, np.int64), [*map(len, sets)])
            frequent = np.isin(shingles, held.value)
            rare = ~frequent
            rows = [(p, n, s, None) for p, (n, s) in _dealt(_mixed(shingles[rare], parts), nodes[rare], shingles[rare])]
            counts = np.full(frequent.sum(), VERY_OFTEN, np.int64)
            direct = _dealt(_mixed(nodes[frequent], parts), nodes[frequent], shingles[frequent], counts)
            return record(rows + [(p, *columns) for p, columns in direct])

        for batch in batches:
            for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if wanted == b"":
                    continue
                found = shingle_set(text.as_py(), words)
                if wanted is not None and wanted != xxhash.xxh3_128_digest(found.tobytes()):
                    continue
                ids.append(doc_id)
                sets.append(found)
                size += len(found)
                if size >= TASK_SHINGLES:
                    yield flush()
                    ids, sets, size = [], [], 0
        yield flush()

    def count(table: pa.Table) -> pa.Table:
        """Keep shingles of more than one document, with their counts, and deal them by document."""
        counted = table["counts"].is_valid()
        fresh = table.filter(pc.invert(counted))
        nodes, shingles = (_unpacked(fresh[c].to_pylist(), k) for c, k in (("nodes", np.int64), ("shingles", np.uint64)))
        order = np.lexsort((nodes, shingles))
        nodes, shingles = nodes[order], shingles[order]
        new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])))[: len(nodes)]
        nodes, shingles = nodes[new], shingles[new]
        _, group, times = np.unique(shingles, return_inverse=True, return_counts=True)
        times = times[group] if len(group) else times
        kept = times > 1
        rows = _dealt(_mixed(nodes[kept], parts), nodes[kept], shingles[kept], times[kept].astype(np.int64))
        return pa.concat_tables([table.filter(counted), pa.Table.from_batches([record([(p, *c) for p, c in rows])])])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, n = (batch.column(c).to_numpy() for c in (0, 1))
            yield record([(p, a, b, b"") for p, (a, b) in _dealt(_mixed(nodes, parts), nodes, n)])

    def choose(table: pa.Table) -> pa.Table:
        is_size = np.array([c == b"" for c in table["counts"].to_pylist()], bool)
        of_size, of_sets = table.filter(pa.array(is_size)), table.filter(pa.array(~is_size))
        known, n = (_unpacked(of_size[c].to_pylist(), np.int64) for c in ("nodes", "shingles"))
        order = np.argsort(known)
        known, n = known[order], n[order]
        nodes, counts = (_unpacked(of_sets[c].to_pylist(), np.int64) for c in ("nodes", "counts"))
        shingles = _unpacked(of_sets["shingles"].to_pylist(), np.uint64)
        order = np.lexsort((shingles, counts, nodes))
        nodes, shingles = nodes[order], shingles[order]
        first, last = np.searchsorted(nodes, known), np.searchsorted(nodes, known, side="right")
        needed = -(-percent * n // 100)
        rows = [
            (node, size, shingles[i:j].tobytes(), int(j - i - least + 1))
            for node, size, i, j, least in zip(*(c[last - first >= np.maximum(needed, 1)].tolist() for c in (known, n, first, last, needed)))
        ]
        columns = [*zip(*rows)] or [()] * 4
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["node", "n", "shingles", "n_routes"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(special, "doc_id", "left").select("doc_id", "text", "wanted")
    counted = texts.mapInArrow(tidy(deal), schema).groupBy("part").applyInArrow(count, schema)
    measured = own.select("doc_id", "n_shingles").mapInArrow(tidy(sizes), schema)
    return counted.unionByName(measured).groupBy("part").applyInArrow(choose, "node long, n long, shingles binary, n_routes long")


def _meeting_points(possible: DataFrame) -> DataFrame:
    """Edges that connect all sets which share one of the shingles that partners may share first."""

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.int64)[:n] for s, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            nodes = np.repeat(batch.column(0).to_numpy(), [*map(len, sets)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *sets])), pa.array(nodes)], ["shingle", "node"])

    met = possible.select("node", "shingles", "n_routes").mapInArrow(tidy(routes), "shingle long, node long")
    firsts = met.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z")
    return met.join(firsts.select("shingle", "a"), "shingle").where("node <> a").select("a", F.col("node").alias("b")).distinct()


def join_in_tree(sets: list[np.ndarray], sizes: np.ndarray, percent: int, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between sets of at least ``percent`` similarity, as few as connect all that are linked.

    ``sets`` hold distinct shingles; ``sizes`` count also those of no other
    set. Sets with equal numbers in ``known`` count as connected already.
    """
    m = len(sets)
    values, places, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ranks = np.empty(len(values), np.int64)
    ranks[np.lexsort((np.arange(len(values)), -times))] = np.arange(len(values))  # frequent shingles first
    lengths = np.array([*map(len, sets)])
    owners, ranked = np.repeat(np.arange(m), lengths), ranks[places]
    holders = owners[np.argsort(ranked, kind="stable")]  # the sets that hold each shingle
    begins = np.concatenate(([0], np.cumsum(np.bincount(ranked, minlength=len(values)))))
    ends = np.cumsum(lengths)
    paths = [np.sort(ranked[j - n : j]) for n, j in zip(lengths.tolist(), ends.tolist())]
    order = sorted(range(m), key=lambda i: paths[i].astype(">u4").tobytes())
    connected = np.arange(m) if known is None else np.unique(known, return_inverse=True)[1]
    at = np.array(order)
    links: list[tuple[int, int]] = []
    stack = [(0, m, 0, np.zeros(m, np.int64))]  # sets order[i:j] share their first shingles, which overlap so much
    while stack:
        i, j, depth, overlap = stack.pop()
        below = at[i:j]
        first, last = paths[order[i]], paths[order[j - 1]]
        short = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:short] != last[depth:short])
        shared = depth + int(differ[0]) if len(differ) else short
        if shared > depth:
            spans = [holders[begins[r] : begins[r + 1]] for r in first[depth:shared].tolist()]
            overlap = overlap + np.bincount(np.concatenate(spans), minlength=m)
        rest = np.minimum(lengths[below].max() - shared, lengths - overlap)
        open_ = (100 + percent) * (overlap + rest) >= percent * (sizes[below].min() + sizes)
        groups = connected[below]
        if (groups == groups[0]).all():
            open_ &= connected != groups[0]
        if not open_.any():
            continue
        while i < j and len(paths[order[i]]) == shared:  # these end here
            x = order[i]
            close = np.flatnonzero(open_ & (connected != connected[x]) & ((100 + percent) * overlap >= percent * (sizes[x] + sizes)))
            for y in close[np.unique(connected[close], return_index=True)[1]].tolist():
                links.append((x, y))
                connected[connected == connected[y]] = connected[x]
            i += 1
        if i < j:
            heads = np.array([paths[k][shared] for k in order[i:j]])
            cuts = [0, *(np.flatnonzero(heads[1:] != heads[:-1]) + 1).tolist(), j - i]
            stack += [(i + a, i + b, shared, overlap) for a, b in zip(cuts, cuts[1:])]
    return links


def _tree_links(dealt: DataFrame, percent: int) -> DataFrame:
    """Links within every ``block`` of ``dealt``, which has ``node``, ``n``, ``shingles`` and maybe ``known``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def joined() -> list[tuple[int, int]]:
            _, nodes, sizes, sets, known = zip(*{r[1]: r for r in waiting}.values())
            if len(nodes) < 2:
                return []
            found = join_in_tree([np.frombuffer(s, np.uint64) for s in sets], np.array(sizes), percent,
                                 None if known[0] is None else np.array(known))
            return [(nodes[x], nodes[y]) for x, y in found]

        def record(rows: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in [*zip(*rows)] or [(), ()]], ["a", "b"])

        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and waiting[0][0] != row[0]:
                    found += joined()
                    waiting = []
                waiting.append(row)
            yield record(found)
        if waiting:
            yield record(joined())

    blocks = dealt.repartition("block").sortWithinPartitions("block")
    return blocks.select("block", "node", "n", "shingles", "known").mapInArrow(tidy(link), "a long, b long")


def similar_sets(possible: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are linked to another one."""
    groups = connected_components(_meeting_points(possible))
    sets = possible.join(groups, "node").withColumn("size", F.length("shingles") / 8)
    totals = sets.groupBy("component").agg(F.sum("size").alias("total"), F.count("*").alias("n_sets"))
    totals = totals.withColumn("n_blocks", (F.col("total") / BLOCK_SHINGLES).cast("long") + 1)
    large = saved(totals.where("n_blocks > 1"))
    sets = sets.join(large, "component", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1).cast("long")))
    every = F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    shared = F.pmod(F.xxhash64("node", F.lit(1)), F.greatest(F.col("n_sets") / SHARED_BY_BLOCKS, F.lit(1)).cast("long")) == 0
    spread = F.explode(F.when((F.col("n_blocks") > 1) & shared, every).otherwise(F.array(own)))
    unknown = F.lit(None).cast("long").alias("known")
    dealt = sets.select("component", spread.alias("nth"), "node", "n", "shingles", unknown)
    dealt = dealt.withColumn("block", F.struct("component", "nth"))
    links = saved(_tree_links(dealt, percent))
    found = connected_components(links)
    if large.isEmpty():
        return found

    labelled = sets.where("n_blocks > 1").join(found.withColumnRenamed("component", "label"), "node", "left")
    labelled = labelled.withColumn("known", F.coalesce("label", "node"))
    parts = labelled.groupBy("component", "known").agg(F.sum("size").alias("size"))
    main = parts.groupBy("component").agg(F.max(F.struct("size", "known")).getField("known").alias("main"), F.sum("size").alias("all"),
                                          F.max("size").alias("largest")).where("all > largest")
    rest_blocks = ((F.col("all") - F.col("largest")) / BLOCK_SHINGLES).cast("long") + 1
    across = labelled.join(main.withColumn("rest_blocks", rest_blocks), "component")
    every_rest = F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1)
    columns = ["node", "n", "shingles", "known"]
    all_sets = across.select("component", F.explode(every_rest).alias("i"), own.alias("j"), *columns)
    rest = across.where("known <> main").select(
        "component", F.pmod(F.xxhash64("node"), F.col("rest_blocks")).alias("i"), F.explode(every).alias("j"), *columns)
    more = _tree_links(all_sets.unionByName(rest).select(F.struct("component", "i", "j").alias("block"), *columns), percent)
    return connected_components(links.unionByName(more))


def ngram_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` percent of common shingles of ``words`` words.

    Returns ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest ``doc_id`` of the group. A null, empty or wordless text has no
    shingles and is linked with nothing. Where rows repeat an id with different
    texts, one of them stands for the id when links are sought.
    """
    folder = new_state_dir(docs.sparkSession, "ngram-join")
    _measured(docs, words).write.parquet(f"{folder}/measured")
    measured = docs.sparkSession.read.parquet(f"{folder}/measured")
    rows = measured.where("digest IS NOT NULL").select("doc_id", "n_shingles", "digest")

    ids = rows.groupBy("doc_id").agg(F.min(F.struct("digest", "n_shingles")).alias("r"), F.max("digest").alias("other"))
    ids = ids.select("doc_id", "r.*", (F.col("other") != F.col("r.digest")).alias("differs"))
    firsts = ids.groupBy("digest").agg(F.min("doc_id").alias("node"))
    marked = saved(ids.join(firsts, "digest").select("doc_id", "n_shingles", "digest", "differs", "node"))
    own = marked.where("doc_id = node AND n_shingles > 0")
    left_out = (F.col("doc_id") != F.col("node")) | (F.col("n_shingles") == 0)
    wanted = F.when(left_out, F.lit(b"")).otherwise(F.col("digest")).alias("wanted")
    special = marked.where(left_out | F.col("differs")).select("doc_id", wanted)
    total = own.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]

    often = _frequent(measured.where("digest IS NULL"))
    _possible(docs, own, special, often, words, percent, total // TASK_SHINGLES + 1).write.parquet(f"{folder}/possible")
    groups = similar_sets(docs.sparkSession.read.parquet(f"{folder}/possible"), percent)
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    grouped = marked.join(groups, "node", "left").select("doc_id", component.alias("component_id"))
    return rows.join(grouped, "doc_id").select("doc_id", "n_shingles", "component_id")
