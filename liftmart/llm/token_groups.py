"""Near-duplicate components: an exact Jaccard join over word shingles, by groups of similar documents.

Tokens are shingle hashes in one fixed order, frequent ones last. Two sets with
a Jaccard similarity of 0.8 have some of the first tokens of each in common, the
*probes*: every probe beyond the number of tokens that a set can lose and still
be that similar must be found in the other's.

1. Documents that share probes are partitioned into groups: each goes with the
   document that it has most probes in common with, of those that share more of
   their own. Members of a group are compared in one task, as a matrix of
   documents and tokens; large groups are cut into parts that meet in pairs.
2. The token-group matrix holds which probes the members of a group have. It
   bounds what a document can have in common with a group; only where the bound
   allows a link is the group opened and the document compared with members.

Documents that links connect already are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.llm import blocks
from liftmart.llm.text import LOWER, RangeHash, shingles, slices, utf8, words
from liftmart.session import run_dir

SHINGLE = 5
#: Similarity of linked sets, in percent.
LIKENESS = 80
#: Every so many tokens, a set has one more probe than it needs, and so one more in common with a similar one.
SPARE = 20
#: Documents of a group that are compared at once, about.
PART = 1000
#: Up to so many rows of two or three numbers are sent to every executor.
SENT = 500_000
#: Bytes of text worked on at once, which temporarily takes some twenty times as much memory.
SLICE = 1 << 18
#: So many of the most frequent tokens come last in the order, the most frequent at the end.
FREQUENT = 200_000

PROFILE = "doc_id long, n_shingles long, node long, probes array<long>, tokens binary"
PROFILE_TYPE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("probes", pa.list_(pa.int64())), ("tokens", pa.binary())])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read again."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def token_sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of each text in ascending order, one text after the other, and where each begins."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last, data, bounds in slices(*utf8(texts), size=SLICE):
        data = LOWER[data]
        starts, ends, before = words(data, bounds)
        own, text = shingles(RangeHash(data)(starts, ends), before, SHINGLE)
        order = np.lexsort((own, text))
        own, text = own[order], text[order]
        new = np.ones(len(own), bool)
        new[1:] = (own[1:] != own[:-1]) | (text[1:] != text[:-1])
        keys.append(own[new])
        counts.append(np.bincount(text[new], minlength=last - first))
    return np.concatenate(keys), np.cumsum(np.concatenate(counts))


def set_keys(tokens: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * (tokens >> np.uint64(7) | np.uint64(1)), dtype=np.uint64)])
    return (np.diff(sums[cuts]) * np.uint64(0x9E3779B97F4A7C15) ^ np.diff(cuts).astype(np.uint64)).view(np.int64)


def frequent_tokens(docs: DataFrame) -> np.ndarray:
    """Tokens that many documents have, the most frequent last: at most ``FREQUENT``.

    A batch of documents counts those that more than a thousandth of it has.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, times = np.unique(token_sets(batch["text"])[0], return_counts=True)
            many = times > 2 + len(batch) // 1000
            yield pa.record_batch({"token": seen[many].view(np.int64), "n": times[many]})

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    return top["token"].to_numpy()[::-1].view(np.uint64) if len(top) else np.zeros(0, np.uint64)


def probes_of(tokens: np.ndarray, cuts: np.ndarray, frequent: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probes of each set, and the set of each probe. ``frequent`` ascends; ``places`` has its order."""
    sizes = np.diff(cuts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    rank = np.zeros(len(tokens), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        rank = np.where(frequent[at] == tokens, places[at] + 1, 0)
    order = np.lexsort((tokens, rank, text))
    probed = sizes - (sizes * LIKENESS + 99) // 100 + 1 + sizes // SPARE
    first = np.arange(len(tokens)) - np.repeat(cuts[:-1], sizes) < np.repeat(probed, sizes)
    return tokens[order][first], text[first]


def profiles(docs: DataFrame) -> DataFrame:
    """Each document's set size and key; with one document of each key, its tokens and the probes it shares.

    Equal sets have one key. The lowest block that has a key speaks for it.
    """
    digits = blocks.digits(docs)
    texts = blocks.text_blocks(docs, digits=digits)
    top = frequent_tokens(docs)
    places = np.argsort(top)
    frequent = top[places]

    def ask_keys(table: pa.Table) -> pa.Table:
        keys = np.unique(set_keys(*token_sets(table["text"])).view(np.uint64))
        block = table["block"][0].as_py()
        return blocks.questions(block, digits, keys, np.full(len(keys), block, np.int64))

    def leading_probes(nodes: np.ndarray, tokens: np.ndarray, cuts: np.ndarray, taken: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The probes of the first document of each key that no lower block has, and their documents."""
        leads = np.zeros(len(nodes), bool)
        leads[np.unique(nodes, return_index=True)[1]] = True
        leads &= ~np.isin(nodes.view(np.uint64), blocks.unpack(taken["keys"])[0])
        probes, text = probes_of(tokens, cuts, frequent, places)
        return probes[leads[text]], text[leads[text]]

    def ask_probes(table: pa.Table, taken: pa.Table) -> pa.Table:
        tokens, cuts = token_sets(table["text"])
        probes, _ = leading_probes(set_keys(tokens, cuts), tokens, cuts, taken)
        return blocks.questions(table["block"][0].as_py(), digits, np.unique(probes))

    def describe(table: pa.Table, told: pa.Table) -> pa.Table:
        # answers about probes come without owners
        about_probes = told["owners"].to_pandas().map(len).to_numpy(int) == 0
        tokens, cuts = token_sets(table["text"])
        nodes = set_keys(tokens, cuts)
        probes, text = leading_probes(nodes, tokens, cuts, told.filter(pa.array(~about_probes)))
        told = told.filter(pa.array(about_probes))
        seen, times = np.unique(probes, return_counts=True)
        shared = np.isin(probes, np.union1d(seen[times > 1], blocks.unpack(told["keys"])[0]))
        # too few of them, and no other set can be similar
        common = np.bincount(text[shared], minlength=len(nodes))
        shared &= (common > (np.diff(cuts) * LIKENESS + 99) // 100 // SPARE)[text]
        own = np.split(probes[shared].view(np.int64), np.searchsorted(text[shared], np.arange(1, len(nodes))))
        return pa.table([
            table["doc_id"], np.diff(cuts), nodes,
            pa.array([x if len(x) else None for x in own], pa.list_(pa.int64())),
            pa.array([tokens[a:b].tobytes() if len(x) else None for x, a, b in zip(own, cuts, cuts[1:])], pa.binary()),
        ], schema=PROFILE_TYPE)

    by_block = texts.groupBy("block")
    taken = blocks.first_owners(by_block.applyInArrow(ask_keys, blocks.QUESTIONS))
    told = taken.unionByName(blocks.elsewhere(by_block.cogroup(taken.groupBy("block")).applyInArrow(ask_probes, blocks.QUESTIONS)))
    return by_block.cogroup(told.groupBy("block")).applyInArrow(describe, PROFILE)


def at_hand(nodes: DataFrame) -> DataFrame:
    """``nodes`` marked to be sent to every executor if there are at most ``SENT`` of them; else joins shuffle."""
    return F.broadcast(nodes) if nodes.count() <= SENT else nodes


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that links lead to, for every linked node but the roots.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to the least of its neighbours.
    """
    edges = stored(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("root")).where("node > root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node > root")
        edges = stored(smaller.union(least.select("node", "least")).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges


def similar(n: str, other: str) -> str:
    """SQL: whether sets of these sizes can be linked."""
    return f"100 * least({n}, {other}) >= {LIKENESS} * greatest({n}, {other})"


def compare(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that links lead to."""
    sizes = np.array([len(tokens) for tokens in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[token] > 1
    row, token = row[shared], (np.cumsum(times > 1) - 1)[token[shared]]
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], token[a:b] - first] = 1
        common += held @ held.T
    links = 100 * common >= LIKENESS * (sizes[:, None] + sizes - common)
    least, before = np.arange(len(sets)), None
    while before is None or (least != before).any():
        before, least = least, np.minimum(least, np.where(links, least, len(sets)).min(1))
    return least


def linked_where_met(met: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``node``, ``other`` that connect what is connected among the nodes of each ``meeting`` in ``met``."""
    tasks = 2 * int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("meeting")
        meeting, nodes = table["meeting"].to_numpy(), table["node"].to_numpy()
        sets = [np.frombuffer(tokens, np.uint64) for tokens in table["tokens"].to_pylist()]
        cuts = [*np.flatnonzero(np.diff(meeting)) + 1, len(meeting)]
        roots = np.concatenate([first + compare(sets[first:last]) for first, last in zip([0, *cuts], cuts)])
        changed = roots != np.arange(len(roots))
        return pa.table({"node": nodes[changed], "other": nodes[roots[changed]]})

    sets = sets.join(at_hand(stored(met.select("node").distinct(), "compared")), "node", "left_semi")
    return met.join(sets, "node").groupBy(F.pmod("meeting", F.lit(tasks)).alias("task")).applyInArrow(link, "node long, other long")


def linked_in_groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect what is connected among the ``members`` (``node``, ``group``) of each group."""
    parts = F.ceil(F.col("count") / PART)
    sized = members.join(members.groupBy("group").count(), "group").withColumn("part", F.pmod(F.xxhash64("node"), parts))
    met = sized.select("node", "group", "part", F.explode(F.sequence(F.lit(0), parts - 1)).alias("with"))
    return linked_where_met(met.select("node", F.xxhash64("group", F.least("part", "with"), F.greatest("part", "with")).alias("meeting")), sets)


def linked_across(guests: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between ``guests`` (``node``, ``group``) and the ``members`` (alike) of the group that each visits.

    Guests and members are cut into parts, and each part of guests meets each
    part of members once, however many tokens they share.
    """
    sizes = guests.groupBy("group").agg(F.count("*").alias("guests")).join(members.groupBy("group").agg(F.count("*").alias("hosts")), "group")
    parts = [F.ceil(F.col(name) / PART) for name in ("guests", "hosts")]
    met = []
    for side, (own, others) in zip((guests, members), (parts, parts[::-1])):
        placed = side.join(sizes, "group").select("node", "group", F.pmod(F.xxhash64("node"), own).alias("part"), F.explode(F.sequence(F.lit(0), others - 1)).alias("with"))
        met.append(placed.select("node", F.xxhash64("group", *(("part", "with") if side is guests else ("with", "part"))).alias("meeting")))
    return linked_where_met(met[0].union(met[1]), sets)


def placed_in(held: DataFrame, groups: DataFrame, connected: DataFrame) -> DataFrame:
    """``held`` with the ``group`` and the component's ``root`` of each node; a node without one is its own."""
    placed = held.join(at_hand(groups), "node", "left").join(at_hand(connected), "node", "left")
    return placed.select("token", "node", "n_shingles", F.coalesce("group", "node").alias("group"), F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A document's set has its distinct runs of five words, A-Z in lower case; a
    shorter text is one run. Documents link at a Jaccard similarity of at least
    0.8, and ``component_id`` is the smallest ``doc_id`` that links lead to.
    Texts that are null or have no word link with nothing. Rows with equal sets
    are linked, whatever their ids; null ids are passed over as the smallest.
    Other columns are left out.
    """
    described = stored(profiles(docs), "profiles")
    sharing = described.where("probes is not null")
    sets = sharing.select("node", "tokens")
    held = sharing.select("node", "n_shingles", F.explode("probes").alias("token"))

    # the more of its tokens a document shares, the nearer it is to the middle of its group
    share = (1000 * F.size("probes") / F.col("n_shingles")).cast("int")
    ranked = sharing.select("node", "n_shingles", share.alias("share"), F.explode("probes").alias("token"))
    standing = F.struct("share", "node", "n_shingles")
    leads = ranked.groupBy("token").agg(F.max(standing).alias("lead"))
    choices = ranked.join(leads, "token").where(F.col("lead") > standing).where(similar("n_shingles", "lead.n_shingles"))
    needed = F.floor(F.least("n_shingles", "lead.n_shingles") / SPARE)
    choices = choices.select("node", F.col("lead.node").alias("group"), needed.alias("needed"))
    choices = choices.groupBy("node", "group").agg(F.count("*").alias("count"), F.min("needed").alias("needed")).where("count > needed")
    groups = stored(choices.groupBy("node").agg(F.max_by("group", F.struct("count", "group")).alias("group")), "groups")
    heads = groups.select(F.col("group").alias("node"), "group").distinct()
    links = stored(linked_in_groups(groups.union(heads), sets), "links")

    # only tokens that several groups and components have can lead to more links
    connected = components(links)
    placed = placed_in(held, groups, connected)
    several = placed.groupBy("token").agg(F.min("group").alias("first"), F.max("group").alias("last"), F.min("root").alias("low"), F.max("root").alias("high"))
    several = several.where("first < last and low < high").select("token")
    asking = placed_in(held.join(several, "token"), groups, connected)
    members = asking.select("node", "group").distinct().groupBy("group").agg(F.count("*").alias("members"))
    asking = stored(asking.join(members, "group"), "asking")

    # the token-group matrix: a document without a group is its own; members of smaller groups ask larger ones
    matrix = asking.groupBy("token", F.col("group").alias("other_group"), F.col("members").alias("other_members")).agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.min("root").alias("low"), F.max("root").alias("high"))
    met = asking.join(matrix, "token").where("(members, group) < (other_members, other_group) and (root <> low or root <> high)")
    bound = met.where(f"100 * n_shingles >= {LIKENESS} * least and 100 * most >= {LIKENESS} * n_shingles")
    # the smallest holder of any of the tokens in common sets how many there have to be
    bound = bound.groupBy("node", "n_shingles", "root", "other_group").agg(F.count("*").alias("count"), F.min("least").alias("least")).where(f"count > floor(least(n_shingles, least) / {SPARE})")
    guests = stored(bound.select("node", F.col("other_group").alias("group")).distinct(), "guests")
    grouped = components(links.union(linked_across(guests, asking.select("node", "group").distinct(), sets)))

    rows = described.select("doc_id", "n_shingles", "node").join(grouped, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
