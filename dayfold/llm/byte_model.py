"""Probabilities of whole texts under a context-tree model of bytes.

A byte is eight binary decisions.  For each decision, the counts seen after the
last 0, 1, .. ``DEPTH`` bytes give Krichevsky-Trofimov estimates, and context-tree
weighting mixes them: a context's own estimate weighs as much as its count of past
decisions speaks for it against its longer contexts.

The counts are sums over the training texts, and all of them are kept, as a table
in buckets by the last ``SHORT`` bytes.  A bucket has whole branches of the tree, so
it weighs its contexts alone; only the top, shorter contexts, is in one place, and
the alphabet bounds its size.  Texts send their different codes to the buckets and
get the probabilities back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.staging import documents, fold, stage
from dayfold.llm.words import LOWER, SPACE, Block, blocks, distinct, mix

DEPTH = 5
SHORT = 3
FOLDS = 10
END = 10
END_WORD = np.uint64(1)
BUCKET_BYTES = 16 << 20
#: Codes that a task counts in memory before it sends their counts on.
HELD_CODES = 1 << 20
_CACHE_BITS = 18


def packed(values: np.ndarray, kind: str) -> bytes:
    """An array as bytes to send: all first bytes of its values, then all second ones, which compresses far better."""
    return np.ascontiguousarray(values, dtype=kind).view("u1").reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def unpacked(data: bytes | pa.Buffer, kind: str) -> np.ndarray:
    """The array that :func:`packed` was given."""
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all bytes of a block's texts, each with the ``DEPTH`` bytes before it, and each one's text.

    Texts are read as their words in lower case with one blank between and an end
    mark; what comes before a text counts as end marks.
    """
    size = np.diff(block.first)
    last = np.zeros(len(block.start), dtype=bool)
    last[block.first[1:][size > 0] - 1] = True
    ends = np.cumsum(block.end - block.start)
    letters = LOWER[block.data[~SPACE[block.data]]]
    at, marks = np.append(0, ends)[block.first[1:]], np.repeat(np.uint8(END), DEPTH * len(size))
    text = np.insert(letters, np.concatenate([ends[~last], np.repeat(at, DEPTH)]), np.concatenate([np.repeat(np.uint8(32), (~last).sum()), marks]))
    length = np.diff(np.append(0, at)) + np.maximum(size - 1, 0) + DEPTH
    doc = np.repeat(np.arange(len(size)), length)
    place = np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length)
    text = np.append(np.repeat(np.uint8(END), DEPTH), text).astype(np.uint64)
    codes = text[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        codes |= text[DEPTH - k : len(text) - k] << np.uint64(8 * k)
    real = place <= np.repeat(length - DEPTH, length)
    return codes[real], doc[real]


def _log_factorial(n: np.ndarray) -> np.ndarray:
    """log gamma(n + 1/2) or of whole n, by Stirling's series after a shift of 8."""
    shift = sum(np.log(n + k) for k in range(8))
    x = n + 8
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of that many zeros and ones."""
    return _log_factorial(zeros + 0.5) + _log_factorial(ones + 0.5) - _log_factorial(zeros + ones + 1) - np.log(np.pi)


@dataclass
class Tree:
    """For each context length and bit: the known nodes, how likely a 1 is, and the weight of that estimate."""

    keys: list[list[np.ndarray]]
    ones: list[list[np.ndarray]]
    weights: list[list[np.ndarray]]
    weighted: list[np.ndarray] = field(default_factory=list)  # for each bit, of the shortest contexts: log probability of all that followed
    cache: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    def _evaluate(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes))
        for bit in range(8):
            p = np.full(len(codes), np.nan)
            for depth in range(len(self.keys) - 1, -1, -1):
                keys = self.keys[depth][bit]
                if not len(keys):
                    continue
                key = (codes & np.uint64((1 << 8 * (depth + 1)) - 1)) >> np.uint64(8 - bit)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                own, weight = self.ones[depth][bit][at], self.weights[depth][bit][at]
                p = np.where(keys[at] == key, np.where(np.isnan(p), own, weight * own + (1 - weight) * p), p)
            p = np.where(np.isnan(p), 0.5, p)
            out += np.log10(np.where(codes >> np.uint64(7 - bit) & np.uint64(1), p, 1 - p))
        return out

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each byte after those before it; codes met before are looked up."""
        if self.cache is None:
            self.cache = np.full(1 << _CACHE_BITS, np.uint64(1) << np.uint64(63)), np.zeros(1 << _CACHE_BITS)
        known, value = self.cache
        slot = (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        out = value[slot]
        new = np.flatnonzero(known[slot] != codes)
        if len(new):
            different, where = np.unique(codes[new], return_inverse=True)
            found = self._evaluate(different)
            out[new] = found[where]
            value[slot[new]], known[slot[new]] = found[where], codes[new]
        return out


def grow(levels: list[tuple[np.ndarray, np.ndarray]], branches: list[tuple[np.ndarray, np.ndarray]] | None = None) -> Tree:
    """The weighted tree from, for each context length, sorted codes and their counts.

    The first levels may be empty: then these are branches of a larger tree.  For a
    top without its branches, ``branches`` has for each bit the deepest nodes with
    the summed ``weighted`` of what hangs on them.
    """
    tree = Tree(*([[np.zeros(0)] * 8 for _ in levels] for _ in range(3)))
    for bit in range(8):
        below = branches[bit] if branches else None
        for depth in range(len(levels) - 1, -1, -1):
            codes, n = levels[depth]
            if not len(codes):
                continue
            key = codes >> np.uint64(8 - bit)
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            total = np.add.reduceat(n, first)
            ones = np.add.reduceat(np.where(codes >> np.uint64(7 - bit) & np.uint64(1), n, 0), first)
            key, own = key[first], _estimate(total - ones, ones)
            weighted, weight = own, np.ones(len(key))
            if below is not None:
                parent = np.searchsorted(key, below[0] & np.uint64((1 << 8 * depth + bit) - 1))
                weighted = np.logaddexp(own, np.bincount(parent, below[1], minlength=len(key))) - np.log(2)
                weight = np.exp(own - np.log(2) - weighted)
            tree.keys[depth][bit], tree.weights[depth][bit] = key, weight.astype(np.float32)
            tree.ones[depth][bit] = ((ones + 0.5) / (total + 1)).astype(np.float32)
            below = key, weighted
        tree.weighted.append(below[1] if below else np.zeros(0))
    return tree


def shorter(codes: np.ndarray, n: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes with only ``depth`` bytes before them, sorted, and their counts."""
    short, where = np.unique(codes & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
    return short, np.bincount(where, n, minlength=len(short))


def branch(codes: np.ndarray, n: np.ndarray) -> Tree:
    """The part of the tree with contexts of ``SHORT`` bytes and more, from all codes of a bucket."""
    nothing = np.zeros(0, np.uint64), np.zeros(0)
    return grow([nothing] * SHORT + [shorter(codes, n, depth) for depth in range(SHORT, DEPTH + 1)])


def bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each code, the same for all that follow the same ``SHORT`` bytes."""
    return (mix(codes >> np.uint64(8) & np.uint64((1 << 8 * SHORT) - 1)) % np.uint64(buckets)).astype(np.int64)


@dataclass
class Model:
    """The top of the tree, and all counts: for each bucket one row of codes and how often each came."""

    top: Tree
    counts: DataFrame
    buckets: int


def added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different codes of all parts, sorted, and the sums of their counts."""
    codes, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(codes, kind="stable")
    codes, n = codes[order], n[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(n, first)


def n_buckets(docs: DataFrame) -> int:
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES


def train(docs: DataFrame) -> Model:
    """Learn from all given texts."""
    buckets = n_buckets(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for block in blocks(batch["text"]):
                parts.append(np.unique(stream(block)[0], return_counts=True))
                if sum(len(codes) for codes, _ in parts) > HELD_CODES:
                    parts = [added_up(parts)]
                    if 2 * len(parts[0][0]) > HELD_CODES:
                        yield from rows_of(*parts.pop())
        if parts:
            yield from rows_of(*added_up(parts))

    def rows_of(codes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(codes), 1 << 17):
            some = codes[a : a + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket_of(some, buckets)), pa.array(some.astype(np.int64)), pa.array(n[a : a + (1 << 17)])], ["bucket", "code", "n"])

    def gather(rows: pa.Table) -> pa.Table:
        codes, n = (rows[name].to_numpy() for name in ("code", "n"))
        order = np.argsort(codes)
        return pa.table({"bucket": rows["bucket"][:1], "codes": [packed(codes[order], "u8")], "n": [packed(n[order], "i8")]})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, n in zip(batch["codes"], batch["n"], strict=True):
                codes, n = unpacked(codes.as_buffer(), "u8"), unpacked(n.as_buffer(), "i8").astype(float)
                tree, (short, total) = branch(codes, n), shorter(codes, n, SHORT - 1)
                for bit in range(9):
                    key, value = (short, total) if bit == 8 else (tree.keys[SHORT][bit] & np.uint64((1 << 8 * (SHORT - 1) + bit) - 1), tree.weighted[bit])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), bit)), pa.array(key.astype(np.int64)), pa.array(value)], ["bit", "key", "value"])

    counts = docs.select("text").mapInArrow(run, "bucket long, code long, n long").groupBy("bucket", "code").agg(F.sum("n").alias("n"))
    counts = stage(counts.groupBy("bucket").applyInArrow(gather, "bucket long, codes binary, n binary"), "byte-contexts")
    found = counts.select("codes", "n").mapInArrow(weigh, "bit long, key long, value double").groupBy("bit", "key").agg(F.sum("value").alias("value")).toPandas().sort_values("key")
    parts = [(own["key"].to_numpy(dtype=np.int64).astype(np.uint64), own["value"].to_numpy(dtype=float)) for own in (found[found["bit"] == bit] for bit in range(9))]
    return Model(grow([shorter(*parts[8], depth) for depth in range(SHORT)], parts[:8]), counts, buckets)


def probabilities(asked: DataFrame, model: Model) -> DataFrame:
    """``block, codes, scores`` for rows of ``bucket, block, codes``: log10 probability of each byte after those before it.

    The rows of a bucket follow its counts one after the other, so memory holds one
    branch of the tree however many texts ask for it.
    """
    shared = asked.sparkSession.sparkContext.broadcast(model.top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, bucket, tree = shared.value, None, None
        for batch in batches:
            out = []
            for at, block, codes, n in zip(*(batch[name] for name in ("bucket", "block", "codes", "n")), strict=True):
                codes = unpacked(codes.as_buffer(), "u8")
                if at.as_py() != bucket:
                    bucket, cache = at.as_py(), tree and tree.cache
                    tree = replace(top, cache=cache)
                if n.is_valid:
                    deep = branch(codes, unpacked(n.as_buffer(), "i8").astype(float))
                    tree = Tree(*(a[:SHORT] + b[SHORT:] for a, b in ((top.keys, deep.keys), (top.ones, deep.ones), (top.weights, deep.weights))), cache=tree.cache)
                else:
                    out.append((block.as_py(), packed(codes, "u8"), packed(tree.scores(codes), "f4")))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["block", "codes", "scores"])

    rows = model.counts.select("bucket", F.lit(-1).cast("long").alias("block"), "codes", "n").unionByName(asked.withColumn("n", F.lit(None).cast("binary")))
    return rows.repartition("bucket").sortWithinPartitions("bucket", "block").mapInArrow(run, "block long, codes binary, scores binary")


class Known(Tree):
    """Codes with the probabilities that a tree gave them."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.values, self.cache = codes[order], values[order], None

    def _evaluate(self, codes: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.codes, codes)]


def questions(dealt: GroupedData, buckets: int) -> DataFrame:
    """``bucket, block, codes``: the different codes of each block of texts, by the bucket that knows them."""

    def ask(rows: pa.Table) -> pa.Table:
        codes = np.zeros(0, np.uint64)
        for block in blocks(rows["text"]):
            codes = distinct(np.append(codes, distinct(stream(block)[0])))
        bucket = bucket_of(codes, buckets)
        order = np.argsort(bucket, kind="stable")
        codes, bucket = codes[order], bucket[order]
        cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(codes))
        parts = [packed(codes[a:b], "u8") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table({"bucket": bucket[cuts[:-1]], "block": np.full(len(parts), rows["block"][0].as_py()), "codes": parts})

    return dealt.applyInArrow(ask, "bucket long, block long, codes binary")


#: Stands for a missing id where ids travel as plain numbers.
NO_ID = -(1 << 63)
PARTS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("head", pa.bool_()), *((f"x{k}", pa.binary()) for k in range(5))])
PARTS_DDL = "bucket long, block long, head boolean, x0 binary, x1 binary, x2 binary, x3 binary, x4 binary"


def _row(bucket: int, number: int, head: bool, **columns: np.ndarray) -> tuple:
    """A block's arrays as bytes; how they are typed is part of each name below."""
    kept = [packed(x, name[-2:]) for name, x in columns.items()]
    return bucket, number, head, *kept, *[b""] * (5 - len(kept))


def _uses(block: Block, trained: np.ndarray, number: int, buckets: int) -> Iterator[tuple]:
    """For each bucket: the block's words in it, their uses in training texts, and which text has each how often."""
    docs = len(block.rows)
    words, where = np.unique(np.append(block.hash, np.repeat(END_WORD, docs)), return_inverse=True)
    bucket = (words % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pairs, n = np.unique(place[where] * docs + np.append(block.doc, np.arange(docs)), return_counts=True)
    word, doc = pairs // docs, pairs % docs
    used = np.bincount(word, n * trained[doc], minlength=len(words))
    spread = np.bincount(word, minlength=len(words))
    cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(words))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        c, d = np.searchsorted(word, [a, b])
        yield _row(int(bucket[order[a]]), number, False, words_u8=words[order[a:b]], used_i8=used[a:b], spread_i4=spread[a:b], doc_i4=doc[c:d], n_i4=n[c:d])


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket: what its words add to each text, and in one more row the counts over all its words."""
    heads, rows = rows[rows["head"]], rows[~rows["head"]]
    words = [unpacked(x, "u8") for x in rows["x0"]]
    out = [heads]
    if words:
        different, where = np.unique(np.concatenate(words), return_inverse=True)
        count = np.bincount(where, np.concatenate([unpacked(x, "i8") for x in rows["x1"]]), minlength=len(different))
        bounds, found = np.append(0, np.cumsum([len(w) for w in words])), []
        for k, row in enumerate(rows.itertuples()):
            c = np.repeat(count[where[bounds[k] : bounds[k + 1]]], unpacked(row.x2, "i4"))
            doc, n = unpacked(row.x3, "i4"), unpacked(row.x4, "i4")
            texts, at = np.unique(doc, return_inverse=True)
            found.append(_row(row.bucket, row.block, False, texts_i4=texts, sums_f8=np.bincount(at, n * np.log10(c + 0.1)), known_i8=np.bincount(at, n * (c > 0))))
        found.append(_row(int(rows["bucket"].iloc[0]), -1, False, totals_i8=np.array([count.sum(), (count > 0).sum()])))
        out.append(pd.DataFrame(found, columns=PARTS.names))
    return pd.concat(out)


def _by_text(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one block: a row for each text from its head and what the buckets sent back."""
    head = rows[rows["head"]].iloc[0]
    out = pd.DataFrame({"doc_id": unpacked(head.x0, "i8"), "n_tokens": unpacked(head.x1, "i8"), "n_known": 0, "base": 0.0, "score": unpacked(head.x2, "f8")})
    base, known = np.zeros(len(out)), np.zeros(len(out), dtype=np.int64)
    for row in rows[~rows["head"]].itertuples():
        texts = unpacked(row.x0, "i4")
        base[texts] += unpacked(row.x1, "f8")
        known[texts] += unpacked(row.x2, "i8")
    return out.assign(base=base, n_known=known)


def score(docs: DataFrame, model: Model, held_out: Column) -> DataFrame:
    """Score every text with the tree of ``model`` and, to compare, with smoothed word frequencies.

    Word frequencies come from the texts that are not ``held_out``.  Returns
    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, both scores as
    log10 probabilities.  A null or empty text is its end mark alone, and repeated
    rows are scored each time.

    Texts form blocks by their hash.  A block asks the tree for each of its different
    codes once, and adds up over its texts what comes back.

    Word counts never meet in one place: each block of texts sends its different
    words to buckets by their hash, with which text uses them how often; a bucket
    adds up the counts of its words and sends back what they add to each text.
    """
    buckets = n_buckets(docs)

    def read(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = Known(*(np.concatenate([unpacked(part.as_buffer(), kind) for part in answers[name]]) for name, kind in (("codes", "u8"), ("scores", "f4"))))
        ids, trained = texts["doc_id"].to_numpy(), texts["trained"].to_numpy()
        number, found = texts["block"][0].as_py() << 32, []
        for block in blocks(texts["text"]):
            codes, doc = stream(block)
            scores = np.bincount(doc, known.scores(codes), minlength=len(block.rows))
            own = slice(block.rows.start, block.rows.stop)
            rows = [_row(number % buckets, number, True, id_i8=ids[own], tokens_i8=np.diff(block.first) + 1, score_f8=scores)]
            rows += _uses(block, trained[own], number, buckets)
            found.append(pa.RecordBatch.from_arrays([pa.array(x, kind.type) for x, kind in zip(zip(*rows, strict=True), PARTS, strict=True)], schema=PARTS))
            number += 1
        return pa.Table.from_batches(found)

    plain = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), (~held_out).alias("trained"), "text")
    dealt = plain.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets).cast("long"))).groupBy("block")
    answers = probabilities(questions(dealt, model.buckets), model).groupBy("block")
    found = stage(dealt.cogroup(answers).applyInArrow(read, PARTS_DDL).groupBy("bucket").applyInPandas(_add_up, PARTS_DDL), "word-counts")
    totals = np.sum([unpacked(r["x0"], "i8") for r in found.where("block = -1").select("x0").collect()] or [[0, 0]], axis=0)
    each = float(np.log10(totals[0] + 0.1 * (totals[1] + 1)))
    texts = found.where("block >= 0").groupBy("block").applyInPandas(_by_text, "doc_id long, n_tokens long, n_known long, base double, score double")
    return texts.select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_tokens", "n_known", F.lit(int(totals[0])).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * each).alias("base_score"), "score",
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each stored text is to a model learnt from nine tenths of them."""
    docs = documents(spark, folder)
    held_out = fold(FOLDS) == 0
    scored = score(docs, train(docs.where(~held_out)), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
