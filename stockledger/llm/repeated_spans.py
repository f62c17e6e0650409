"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.ngram_model import each_text
from stockledger.llm.textbatch import BASE, BYTE_KEYS, INVERSE, mix
from stockledger.session import checkpoint_dir

SPAN = 200
# An anchor is a string of this length.  Every span holds REACH of them.
ANCHOR = 64
REACH = SPAN - ANCHOR + 1
# Suffixes are split by this many symbols of 8 bytes before tries take over.
SHALLOW = 2
# Suffixes that are ordered together; larger groups are split.
GROUP_ROWS = 20_000
CHUNK_ROWS = 4_000


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the string of the given width at every position."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = np.full(len(data), BASE), np.full(n, INVERSE)
    powers[0] = inverses[0] = 1
    powers, inverses = np.cumprod(powers), np.cumprod(inverses)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_KEYS[data] * powers)])
    return mix((sums[width:] - sums[:n]) * inverses)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values, reach = best(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors: the least ones of any span.

    Equal spans have their least anchor at the same place, so two copies of a
    span always meet at one.
    """
    if len(data) < SPAN:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64)
    hashes = window_hashes(data, ANCHOR)
    least = sliding(hashes, REACH, np.minimum)
    edge = np.zeros(REACH - 1, np.uint64)
    places = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), REACH, np.maximum) == hashes)
    return places.astype(np.int32), hashes[places]


def covered_starts(places: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the spans whose least anchor, the first of equal ones, is each given one."""
    first, last = np.maximum(places - REACH + 1, 0), np.minimum(places, size - SPAN)
    for step in range(1, len(places)):
        near = places[step:] - places[:-step] < REACH
        if not near.any():
            break
        left, right = near & (hashes[:-step] <= hashes[step:]), near & (hashes[step:] < hashes[:-step])
        first[step:] = np.where(left, np.maximum(first[step:], places[:-step] + 1), first[step:])
        last[:-step] = np.where(right, np.minimum(last[:-step], places[step:] - REACH), last[:-step])
    return first, last


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


class BlindTrie:
    """Orders strings by the bytes at which they part, comparing each once in full."""

    def __init__(self, first: bytes) -> None:
        self.root: list | bytes = first

    def add(self, text: bytes) -> None:
        node = self.root
        while isinstance(node, list):  # only the branching bytes are looked at
            depth, children = node
            node = children.get(text[depth] if depth < len(text) else -1) or next(iter(children.values()))
        shared, leaf = common_prefix(text, node), node
        if shared == len(text) == len(leaf):
            return
        parent, node = None, self.root
        while isinstance(node, list) and node[0] < shared:
            parent, node = node, node[1][text[node[0]]]
        mine = text[shared] if shared < len(text) else -1
        if isinstance(node, list) and node[0] == shared:
            node[1][mine] = text
            return
        branch = [shared, {mine: text, leaf[shared] if shared < len(leaf) else -1: node}]
        if parent is None:
            self.root = branch
        else:
            parent[1][text[parent[0]]] = branch

    def ordered(self) -> Iterator[bytes]:
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if isinstance(node, bytes):
                yield node
            else:
                waiting += [node[1][b] for b in sorted(node[1], reverse=True)]


def deep_shallow(texts: list[bytes], depth: int = 0) -> list[bytes]:
    """Sort different strings: multikey quicksort first, blind tries below."""
    if len(texts) < 2:
        return texts
    if depth == SHALLOW:
        trie = BlindTrie(texts[0])
        for text in texts[1:]:
            trie.add(text)
        return list(trie.ordered())
    at = slice(8 * depth, 8 * depth + 8)
    pivot = texts[len(texts) // 2][at]
    equal = [t for t in texts if t[at] == pivot]
    if len(pivot) == 8:
        equal = deep_shallow(equal, depth + 1)
    lower, higher = [t for t in texts if t[at] < pivot], [t for t in texts if t[at] > pivot]
    return deep_shallow(lower, depth) + equal + deep_shallow(higher, depth)


def ranked(groups: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Place of every string in the order of its group, and shared bytes with the one before.

    Equal strings of a group have one place.
    """
    rank, shared, start = np.zeros(len(texts), np.int64), [], 0
    for stop in [*np.flatnonzero(np.diff(groups)) + 1, len(texts)]:
        order = deep_shallow(list(set(texts[start:stop])))
        place = {text: len(shared) + k for k, text in enumerate(order)}
        rank[start:stop] = [place[t] for t in texts[start:stop]]
        shared += [-1, *(common_prefix(a, b) for a, b in zip(order[:-1], order[1:], strict=True))]
        start = stop
    return rank, np.array(shared)


def repeated_windows(groups: np.ndarray, before: list[bytes], after: list[bytes], copies: np.ndarray) -> np.ndarray:
    """For every anchor and distance, whether the span that begins so far before it repeats.

    ``before`` holds the bytes before each anchor, last one first, and
    ``after`` those from the anchor on.  Two spans are equal when their parts
    on both sides are, so sorted suffixes and shared prefixes decide it.
    ``copies`` counts the places in a document with the same surroundings.
    """
    left, right = np.array([len(x) for x in before]), np.array([len(x) for x in after])
    rank_a, shared_a = ranked(groups, after)
    rank_b, shared_b = ranked(groups, before)
    found = np.zeros((len(groups), REACH), bool)
    for distance in range(REACH):
        inside = np.flatnonzero((left >= distance) & (right >= SPAN - distance))
        class_a = np.cumsum(shared_a < SPAN - distance)[rank_a[inside]]
        class_b = np.cumsum(shared_b < distance)[rank_b[inside]]
        _, index, count = np.unique(class_a * (len(groups) + 1) + class_b, return_inverse=True, return_counts=True)
        found[inside, distance] = (count[index] > 1) | (copies[inside] > 1)
    return found


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans as sorted ones that don't touch."""
    if len(starts) == 0:
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts elsewhere.

    Texts are UTF-8 bytes and matches end at their borders.  Overlapping
    copies count, and all strings are judged on the input.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the remaining bytes, and ``spans``, the removed runs as
    pairs of start and end.

    Copies of a span share an anchor.  Only the surroundings of anchors that
    occur twice are gathered, as far as spans have them as their least one,
    ordered as suffixes, and compared.  An anchor
    with more than ``group_rows`` places is split, and the different spans of
    its parts are then matched by their hashes.

    A null text is empty, and a text under 200 bytes stays whole.  Rows with
    equal id and text are one document and get equal results.  Other columns are
    ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("doc"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t) for t in each_text(batch.column("text"))]
            sizes = [len(p) for p, _ in found]
            doc = np.repeat(batch.column("doc").to_numpy(), sizes)
            place, key = (np.concatenate([x[k] for x in found]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place), pa.array(key.view(np.int64))], ["doc", "place", "anchor"])

    everywhere = Window.partitionBy("anchor")
    part = F.pmod(F.xxhash64("doc", "place"), F.ceil(F.col("n") / group_rows)).cast("int")
    shared = (
        rows.select("doc", "text")
        .mapInArrow(find, "doc long, place int, anchor long")
        .withColumn("n", F.count(F.lit(1)).over(everywhere))
        .where("n > 1")
        .select("doc", F.struct("place", "anchor", part.alias("part"), (F.col("n") > group_rows).alias("split")).alias("at"))
        .groupBy("doc")
        .agg(F.collect_set("at").alias("at"))
        .checkpoint()
    )

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, data, at in zip(batch.column("doc").to_pylist(), each_text(batch.column("text")), batch.column("at"), strict=True):
                at = at.values
                place = at.field("place").to_numpy()
                whole, contexts = data.tobytes(), {}
                places, hashes = anchors(data)
                first, last = (x[np.searchsorted(places, place)].tolist() for x in covered_starts(places, hashes, len(data)))
                for k, p in enumerate(place.tolist()):
                    if first[k] <= last[k]:
                        contexts.setdefault((p - first[k], whole[first[k] : last[k] + SPAN]), []).append(k)
                one = pa.array([k[0] for k in contexts.values()], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        at.field("anchor").take(one),
                        at.field("part").take(one),
                        at.field("split").take(one),
                        pa.array([doc] * len(contexts), pa.int64()),
                        pa.array([np.sort(place[k]) for k in contexts.values()], pa.list_(pa.int32())),
                        pa.array([left for left, _ in contexts], pa.int32()),
                        pa.array([context for _, context in contexts], pa.binary()),
                    ],
                    ["anchor", "part", "split", "doc", "places", "before", "context"],
                )

    contexts = (
        # With the same columns as at the end, so that texts are shuffled once for both joins.
        rows.join(shared, "doc")
        .mapInArrow(surround, "anchor long, part int, split boolean, doc long, places array<int>, before int, context binary")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "doc")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            if sum(len(t) for t in waiting) >= CHUNK_ROWS:
                table = pa.concat_tables(waiting).combine_chunks()
                keys = np.stack([table["anchor"].to_numpy(), table["part"].to_numpy()])
                last = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
                cut = int(last[-1]) + 1 if len(last) else 0
                waiting = [table.slice(cut)]
                if cut:
                    yield from solve(table.slice(0, cut))
        if waiting and sum(len(t) for t in waiting):
            yield from solve(pa.concat_tables(waiting).combine_chunks())

    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, part, doc = (table[c].to_numpy() for c in ("anchor", "part", "doc"))
        groups = np.cumsum(np.concatenate([[0], (np.diff(anchor) != 0) | (np.diff(part) != 0)]))
        context, left = table["context"].to_pylist(), table["before"].to_pylist()
        places = [np.array(p) for p in table["places"].to_pylist()]
        # Rows with equal id and text arrive once for each repeat.
        same = np.concatenate([[False], (np.diff(groups) == 0) & (np.diff(doc) == 0)])
        seen: set[tuple[int, int]] = set()
        fresh = np.ones(len(doc), bool)
        for k in np.flatnonzero(same | np.append(same[1:], False)):
            name = (int(groups[k]), int(doc[k]), int(places[k][0]))
            fresh[k] = name not in seen
            seen.add(name)
        chosen = np.flatnonzero(fresh)
        before = [context[k][: left[k]][::-1] for k in chosen]
        after = [context[k][left[k] :] for k in chosen]
        found = repeated_windows(groups[chosen], before, after, np.array([len(places[k]) for k in chosen]))
        out_doc, out_start, out_stop, out_hash = [], [], [], []
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, near = np.nonzero(edges == 1)
        far = np.nonzero(edges == -1)[1] - 1
        for k, a, b in zip(chosen[row].tolist(), near.tolist(), far.tolist(), strict=True):
            starts, stops = merge_spans(places[k] - b, places[k] - a + SPAN)
            out_doc += [doc[k]] * len(starts)
            out_start += starts.tolist()
            out_stop += stops.tolist()
        out_hash = [None] * len(out_doc)
        named: set[tuple[int, int]] = set()
        for k in chosen[table["split"].to_numpy(zero_copy_only=False)[chosen]]:
            # One place stands for each different span of this part.
            hashes = window_hashes(np.frombuffer(context[k], np.uint8), SPAN)
            for offset, span_hash in enumerate(hashes.tolist()):
                if (int(groups[k]), span_hash) in named:
                    continue
                named.add((int(groups[k]), span_hash))
                out_doc.append(doc[k])
                out_start.append(int(places[k][0]) - left[k] + offset)
                out_stop.append(out_start[-1] + SPAN)
                out_hash.append(int(hashes[offset].view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_doc, pa.int64()), pa.array(out_start, pa.int32()), pa.array(out_stop, pa.int32()), pa.array(out_hash, pa.int64())],
            ["doc", "start", "stop", "span_hash"],
        )

    compared = contexts.mapInArrow(compare, "doc long, start int, stop int, span_hash long").distinct()
    # Spans of split anchors still need a partner; the others stand alone.
    partners = Window.partitionBy(F.coalesce("span_hash", F.xxhash64("doc", "start", "stop"))).orderBy("span_hash", "doc", "start")
    other = F.coalesce(F.lag("span_hash").over(partners), F.lead("span_hash").over(partners))
    spans = (
        compared.withColumn("other", other)
        .where("span_hash is null or span_hash = other")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "stop")).alias("found"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for data, found in zip(each_text(batch.column("text")), batch.column("found"), strict=True):
                starts, stops = (
                    merge_spans(*(found.values.field(c).to_numpy().astype(np.int64) for c in ("start", "stop")))
                    if found.is_valid
                    else (np.zeros(0, np.int64),) * 2
                )
                edges = [0, *np.stack([starts, stops], 1).ravel().tolist(), len(data)]
                kept = hashlib.sha256(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed = [[int(a), int(b)] for a, b in zip(starts, stops, strict=True)]
                out.append((len(data), int((stops - starts).sum()), len(starts), kept.hexdigest(), removed))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int32())))
            columns = zip(*out, strict=True) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(c), t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<int>>"
    return rows.join(spans, "doc", "left").select("doc_id", "text", "found").mapInArrow(cut, schema)
