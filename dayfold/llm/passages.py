"""Passages that repeat across documents, word for word or nearly so, also in the middle of other text.

Texts need not break where a repeated passage begins, so a paragraph is here any
stretch of neighbouring words.  Its MinHash signature has one value, the lowest hash
among its runs of words; neighbouring paragraphs mostly share it, and it is kept once.
``band_size`` tunes paragraphs and runs so that two similar passages always agree in a
value.  Paragraphs that do are joined with the first document that has the value,
followed word by word to both sides, over single edits too, and kept if the exact
Jaccard similarity of their word shingles is high enough.

The first document may have little more than the value, while later ones share a whole
passage.  Where it does not match, documents are therefore compared once more, by
values of whole passages: all that agree in one match each other, so that again the
first stands for all.  Components of the matches are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.llm import bloom
from dayfold.llm.components import components
from dayfold.llm.staging import attach, documents, kept, row_key, stage
from dayfold.llm.words import Block, blocks, mix

WORDS = 50
SHINGLE = 5
#: Changed words that a match is followed over on each side of an unchanged piece.
EDITS = 2
#: Unchanged words that must follow a changed one.
RESUME = 3
_BASE = np.uint64(0xD1342543DE82EF95)


def band_size(words: int, similarity: float) -> tuple[int, int]:
    """Words of a run, and how many neighbouring runs make a paragraph.

    A changed word costs ``SHINGLE`` shingles, so passages of ``n`` words that are
    similar enough differ in few words, and one of the pieces between these is long.
    Paragraphs are as long as the shortest such piece: recall is then complete.
    """
    piece = words
    for n in range(words, 4 * words):
        edits = int((n - SHINGLE + 1) * (1 - similarity) / (1 + similarity) / SHINGLE + 1e-9)
        piece = min(piece, -(-(n - edits) // (edits + 1)))
    reach = piece // 3 + 1
    return piece - reach + 1, reach


def lowest_places(h: np.ndarray, reach: int) -> np.ndarray:
    """Places of the lowest value in every run of ``reach`` neighbours, or of all if there are fewer."""
    if len(h) <= reach:
        return np.array([h.argmin()]) if len(h) else np.zeros(0, np.int64)
    at = np.lib.stride_tricks.sliding_window_view(h, reach).argmin(axis=1) + np.arange(len(h) - reach + 1)
    return at[np.append(True, at[1:] != at[:-1])]


def signatures(docs: DataFrame, run: int, reach: int, least: int) -> DataFrame:
    """``doc_id, row, place, band``: the lowest hashes of all paragraphs, and at which words they lie."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                if len(block.hash) < least:
                    continue
                value = np.zeros(len(block.hash) - run + 1, np.uint64)
                for k in range(run):
                    value = value * _BASE + block.hash[k : k + len(value)]
                value = mix(value)
                doc, place, band = [], [], []
                for row, a, b in zip(block.rows, block.first[:-1], block.first[1:], strict=True):
                    if b - a >= least:
                        at = lowest_places(value[a : b - run + 1], reach)
                        doc.append(np.full(len(at), row))
                        place.append(at)
                        band.append(value[a + at])
                if doc:
                    rows = pa.array(np.concatenate(doc))
                    columns = [batch["doc_id"].take(rows), batch["row"].take(rows), pa.array(np.concatenate(place).astype(np.int32))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(band).view(np.int64))], ["doc_id", "row", "place", "band"])

    return docs.mapInArrow(cut, "doc_id long, row long, place int, band long")


def unchanged_pieces(met: DataFrame, run: int, with_bands: bool = True) -> DataFrame:
    """Stretches of a document that stand in an earlier one word for word, from single values that both have.

    ``doc_id, row, start, end`` and ``first, other, other_start, other_end`` of the earlier document;
    ``bands`` are those values of the piece that further rows have, or empty if they are not wanted.
    """
    leader = met.groupBy("band").agg(F.min(F.struct("doc_id", "row", "place")).alias("one"), F.count(F.lit(1)).alias("rows"))
    leader = leader.select("band", "rows", F.col("one.doc_id").alias("first"), F.col("one.row").alias("other"), F.col("one.place").alias("other_place"))
    pairs = attach(met, stage(leader, "first-places"), "band", "rows").where("row <> other").withColumn("shift", F.col("place") - F.col("other_place"))
    # Two documents mostly agree in many values, several at one place: their places travel as one set.
    band = F.when(F.col("rows") > 2, F.col("band")) if with_bands else F.lit(None).cast("long")
    pairs = pairs.groupBy("row", "other", "shift").agg(F.min("doc_id").alias("doc_id"), F.min("first").alias("first"), F.collect_set(F.struct("place", band.alias("band"))).alias("at"))
    pairs = pairs.select("row", "other", "shift", "doc_id", "first", F.inline("at"))
    line = Window.partitionBy("row", "other", "shift").orderBy("place")
    pairs = pairs.withColumn("opens", F.coalesce(F.col("place") > F.lag("place").over(line) + run, F.lit(True)).cast("int"))
    pairs = pairs.withColumn("piece", F.sum("opens").over(line))
    found = pairs.groupBy("row", "other", "shift", "piece").agg(F.min("doc_id").alias("doc_id"), F.min("first").alias("first"), F.min("place").alias("start"), (F.max("place") + run).alias("end"),
                                                                 F.collect_list("band").alias("bands"))
    return found.select("doc_id", "row", "start", "end", "first", "other", (F.col("start") - F.col("shift")).alias("other_start"), (F.col("end") - F.col("shift")).alias("other_end"), "bands")


def with_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places``, which has one line for each ``row``, with the document's id and text."""
    texts = bloom.within(docs.select("doc_id", "row", "text"), "row", places).dropDuplicates(["row"])
    return texts.join(places, "row")


def surroundings(docs: DataFrame, pieces: DataFrame, reach: int) -> DataFrame:
    """``spot, before, after``: hashes of the ``reach`` words on both sides of each piece, nearest first, 0 beyond the text."""
    ends = pieces.select("row", "start", "end").unionByName(pieces.select(F.col("other").alias("row"), F.col("other_start").alias("start"), F.col("other_end").alias("end"))).distinct()
    places = stage(ends.groupBy("row").agg(F.collect_list(F.struct("start", "end", F.xxhash64("row", "start", "end").alias("spot"))).alias("at")), "piece-places")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["at"]
            for block in blocks(batch["text"]):
                for row, a, b in zip(block.rows, block.first[:-1], block.first[1:], strict=True):
                    start, end, spot = lists[row].values.flatten()
                    around = np.zeros(b - a + 2 * reach, np.int32)
                    around[reach : reach + b - a] = block.hash[a:b].astype(np.uint32).view(np.int32) | 1
                    step = np.arange(reach)
                    for at in range(0, len(start), 4096):
                        part = slice(at, at + 4096)
                        sides = [around[start.to_numpy()[part, None] + reach - 1 - step], around[end.to_numpy()[part, None] + reach + step]]
                        sides = [pa.array(list(side), pa.list_(pa.int32())) for side in sides]
                        yield pa.RecordBatch.from_arrays([spot[part], *sides], ["spot", "before", "after"])

    return with_texts(docs, places).select("text", "at").mapInArrow(read, "spot long, before array<int>, after array<int>")


def _equal_words(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words are equal in each row from ``x[i]`` and ``y[j]`` on."""
    step = np.arange(x.shape[1])
    sides = [np.take_along_axis(np.pad(side, ((0, 0), (0, len(step) + 1))), at[:, None] + step, axis=1) for side, at in ((x, i), (y, j))]
    same = (sides[0] == sides[1]) & (sides[0] != 0)
    return np.where(same.all(axis=1), len(step), same.argmin(axis=1))


def follow(length: np.ndarray, sides: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Words by which equal pieces of some length go on before and after, in the document and in the other one.

    Past the first difference a match goes on over a word that was changed, added or left
    out, as long as the two stretches keep the similarity of their shingles.
    """
    mine, other = ([_equal_words(x, y, np.zeros(len(x), int), np.zeros(len(x), int)) for x, y in sides] for _ in range(2))
    shared = length + mine[0] + mine[1] - SHINGLE + 1
    for _ in range(EDITS):
        for k, (x, y) in enumerate(sides):
            steps = [(1, 1), (1, 0), (0, 1)]
            gains = np.array([_equal_words(x, y, np.minimum(mine[k] + a, x.shape[1]), np.minimum(other[k] + b, x.shape[1])) for a, b in steps])
            best = gains.argmax(axis=0)
            gain = gains.max(axis=0)
            a, b = np.array(steps)[best].T + gain
            more = shared + np.maximum(gain - SHINGLE + 1, 0)
            both = 2 * length + sum(mine) + sum(other) + a + b - 2 * (SHINGLE - 1) - more
            goes = (gain >= RESUME) & (more >= similarity * both)
            mine[k], other[k], shared = mine[k] + a * goes, other[k] + b * goes, np.where(goes, more, shared)
    return mine, other


def whole_matches(pieces: DataFrame, around: DataFrame, least: int, similarity: float) -> DataFrame:
    """The pieces, followed to both sides as far as the documents agree; those of at least ``least`` words."""
    spot = around.select("spot", F.struct("before", "after").alias("mine"))
    pieces = pieces.withColumn("spot", F.xxhash64("row", "start", "end")).withColumn("there", F.xxhash64("other", "other_start", "other_end"))
    often = pieces.groupBy("there").agg(F.count(F.lit(1)).alias("rows"))
    there = often.join(around.withColumnRenamed("spot", "there"), "there").select("there", "rows", F.struct("before", "after").alias("theirs"))
    rows = attach(pieces, stage(there, "other-surroundings"), "there", "rows").drop("rows").join(spot, "spot")
    columns = ["doc_id", "row", "start", "end", "first", "other", "other_start", "other_end", "there"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            at = {name: batch[name].to_numpy() for name in columns}
            side = {(who, k): batch[who].field(k).flatten().to_numpy().reshape(len(batch), -1) for who in ("mine", "theirs") for k in range(2)}
            mine, other = follow(at["end"] - at["start"], [(side["mine", k], side["theirs", k]) for k in range(2)], similarity)
            at |= {"start": at["start"] - mine[0], "end": at["end"] + mine[1], "other_start": at["other_start"] - other[0], "other_end": at["other_end"] + other[1]}
            kept = np.minimum(at["end"] - at["start"], at["other_end"] - at["other_start"]) >= least
            yield pa.RecordBatch.from_arrays([pa.array(at[name][kept].astype(np.int64)) for name in columns], columns)

    return rows.select(*columns, "mine", "theirs").mapInArrow(check, ", ".join(f"{name} long" for name in columns))


def open_places(met: DataFrame, pieces: DataFrame, matches: DataFrame) -> DataFrame:
    """``row, places``: where documents have values in common whose first document does not match one of them."""
    there = F.xxhash64("other", "other_start", "other_end").alias("there")
    failed = pieces.where(F.size("bands") > 0).select("row", there, "bands").join(matches.select("row", "there"), ["row", "there"], "left_anti")
    bands = stage(failed.select(F.explode("bands").alias("band")).distinct(), "open-bands")
    bits = bloom.filter_bits(bands.count())
    return bloom.maybe(met, "band", bloom.build(bands, "band", bits), bits, "open").where("open").groupBy("row").agg(F.collect_list("place").alias("places"))


def both_ways(block: Block, lists: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A block's words forwards and then backwards, with all values of its documents' lists.

    Each value comes with its document's row, first word and end in that order of words.
    """
    lists = lists.slice(block.rows.start, len(block.rows))
    doc = np.repeat(np.arange(len(block.rows)), lists.value_lengths().to_numpy())
    value, first, end = lists.flatten().to_numpy().astype(np.int64), block.first[:-1][doc], block.first[1:][doc]
    yield 0, block.hash, doc + block.rows.start, value, first, end
    yield 1, block.hash[::-1], doc + block.rows.start, value, len(block.hash) - end, len(block.hash) - first


def branches(docs: DataFrame, places: DataFrame, run: int, reach: int) -> DataFrame:
    """``row, at``: where documents that agree in a paragraph with an open place go apart.

    Documents are read forwards and backwards; ``at`` holds twice the number of words up
    to there, and one more if they are counted from the end.  A few others are among them.
    """
    size = run + reach - 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                if len(block.hash) < size:
                    continue
                for backwards, h, doc, place, first, end in both_ways(block, batch["places"]):
                    place = first + (end - first - run - place if backwards else place)
                    at, which = np.unique(place[:, None] + run + np.arange(reach), return_index=True)
                    doc, first, end = (column[which // reach] for column in (doc, first, end))
                    inside = (at - size >= first) & (at <= end)
                    at, doc, first, end = at[inside], doc[inside], first[inside], end[inside]
                    paragraph = np.full(len(at), backwards, np.uint64)
                    for k in range(size):
                        paragraph = paragraph * _BASE + h[at - size + k]
                    following = np.where(at < end, np.append(h, np.uint64(0))[at], np.uint64(0))
                    columns = [pa.array((2 * (at - first) + backwards).astype(np.int32)), pa.array(mix(paragraph).view(np.int64)), pa.array(following.view(np.int64))]
                    yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(doc)), *columns], ["row", "at", "paragraph", "following"])

    ends = stage(with_texts(docs, places).select("row", "text", "places").mapInArrow(read, "row long, at int, paragraph long, following long"), "paragraph-ends")
    apart = ends.groupBy("paragraph").agg(F.min("following").alias("low"), F.max("following").alias("high")).where("low < high").select("paragraph")
    apart = stage(apart, "branching-paragraphs")
    bits = bloom.filter_bits(apart.count())
    found = bloom.maybe(ends, "paragraph", bloom.build(apart, "paragraph", bits), bits, "open").where("open")
    return stage(found.groupBy("row").agg(F.collect_list("at").alias("places")), "branches")


def passage_values(texts: DataFrame, least: int) -> DataFrame:
    """``doc_id, row, place, band``: values of whole passages of ``least`` words around the ``places`` of :func:`branches`.

    A passage has a longer part before the place and a shorter one after it, once from the
    next word on and once from the one after.  Texts that differ there by one word, or
    not at all, thus have a value in common.  Parts have multiples of ``SHINGLE`` words:
    passages of ``SHINGLE`` words more always contain two such parts.  ``place`` is where
    the last :func:`passage_part` words of the longer part begin.
    """
    whole, long_part = least // SHINGLE * SHINGLE, passage_part(least)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                if len(block.hash) < whole:
                    continue
                for backwards, h, doc, at, first, end in both_ways(block, batch["places"]):
                    mine = at % 2 == backwards
                    doc, at, first, end = doc[mine], first[mine] + at[mine] // 2, first[mine], end[mine]
                    few = np.zeros(len(h) - SHINGLE + 1, np.uint64)
                    for k in range(SHINGLE):
                        few = few * _BASE + h[k : k + len(few)]
                    values = {0: np.zeros(len(h) + 1, np.uint64), SHINGLE: mix(few)}  # of so many words from each word on
                    for k in range(SHINGLE, whole, SHINGLE):
                        values[k + SHINGLE] = mix(values[k][:-SHINGLE] * _BASE + values[SHINGLE][k:])
                    for size in range(long_part, whole + 1, SHINGLE):
                        for left_out in range(2 if size < whole else 1):
                            fits = (at - size >= first) & (at + left_out + whole - size <= end)
                            spot = at[fits]
                            band = mix((values[size][spot - size] * _BASE + values[whole - size][spot + left_out]) * _BASE + np.uint64(2 * size + backwards))
                            place = end[fits] - spot if backwards else spot - first[fits] - long_part
                            rows = pa.array(doc[fits])
                            columns = [batch["doc_id"].take(rows), batch["row"].take(rows), pa.array(place.astype(np.int32)), pa.array(band.view(np.int64))]
                            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "place", "band"])

    return texts.select("doc_id", "row", "text", "places").mapInArrow(cut, "doc_id long, row long, place int, band long")


def passage_part(least: int) -> int:
    """Words that the longer part of a passage has at least, in :func:`passage_values`."""
    return (least // SHINGLE + 1) // 2 * SHINGLE


def stretches(matches: DataFrame) -> DataFrame:
    """``doc_id, row, start, end, removed, links``: each document's repeated words as stretches that do not overlap.

    A word is removed if an earlier document has it.  Matching stretches share a link.
    """
    mine = matches.select("doc_id", "row", "start", "end", F.lit(True).alias("removed"), F.col("there").alias("link"))
    first = matches.select(F.col("first").alias("doc_id"), F.col("other").alias("row"), F.col("other_start").alias("start"), F.col("other_end").alias("end"), F.lit(False).alias("removed"), F.col("there").alias("link"))
    spans = mine.unionByName(first).distinct().groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "end", "removed", "link")).alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, spans in zip(batch["doc_id"], batch["row"], batch["spans"], strict=True):
                start, end, removed, link = (column.to_numpy(zero_copy_only=False) for column in spans.values.flatten())
                state = np.zeros(end.max() + 2, np.int8)
                for a, b, gone in zip(start, end, removed, strict=True):
                    np.maximum(state[a + 1 : b + 1], 1 + gone, out=state[a + 1 : b + 1])
                edges = np.flatnonzero(np.diff(state))
                bounds = [(a, b, state[a + 1] == 2) for a, b in zip(edges[:-1], edges[1:], strict=True) if state[a + 1]]
                links = [np.unique(link[(start < b) & (end > a)]) for a, b, _ in bounds]
                columns = [pa.array([x] * len(bounds), pa.int64()) for x in (doc.as_py(), row.as_py())]
                columns += [pa.array([x[k] for x in bounds], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(links, pa.list_(pa.int64()))], ["doc_id", "row", "start", "end", "removed", "links"])

    return spans.mapInArrow(merge, "doc_id long, row long, start long, end long, removed boolean, links array<long>")


def meeting(values: DataFrame) -> DataFrame:
    """The rows whose value another document has too, and a few that met nobody: these are their own first places."""
    often = values.groupBy("band").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high").select("band")
    often = stage(often, "bands")
    bits = bloom.filter_bits(often.count())
    return stage(bloom.maybe(values, "band", bloom.build(often, "band", bits), bits, "met").where("met").drop("met"), "met-paragraphs")


def followed(docs: DataFrame, pieces: DataFrame, reach: int, least: int, similarity: float) -> DataFrame:
    """The matches that the pieces belong to."""
    around = stage(surroundings(docs, pieces, reach), "surroundings")
    return stage(whole_matches(pieces, around, least, similarity), "matches")


def passage_similarity(words: int, least: int, similarity: float) -> float:
    """The similarity to ask of passages that agree in a value of :func:`passage_values`.

    If passages of ``words`` words may differ in one, those that agree in the ``least``
    words of a value do too, though so few words are a little less similar.
    """
    lowest, full = ((n - 2 * (SHINGLE - 1)) / (n + 2) for n in (least // SHINGLE * SHINGLE, words - 1))
    return min(similarity, lowest) if similarity <= full else similarity


def find_repeats(docs: DataFrame, words: int = WORDS, similarity: float = 0.8) -> DataFrame:
    """Every passage that another document has as well, or nearly so.

    Returns ``doc_id, first_word, n_words, first_doc, removed``: the stretch of words,
    the smallest id of a document with this passage, and whether to remove it here
    because an earlier document has it.  Every word that is removed stays, as it was or
    nearly so, in an earlier document.  Passages that follow each other in one document
    count as one.  Repeats are found from ``words`` words on, and from ``SHINGLE`` words
    less where a change near the end could have cut them short.

    Null, empty and shorter texts have none; a row stored twice counts once, rows
    that share an id but not their text are compared with each other; rows without an id are
    left out.
    """
    run, reach = band_size(words, similarity)
    least = words - SHINGLE
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), "text")
    with kept(signatures(docs, run, reach, least)) as values:
        met = meeting(values)
    pieces = stage(unchanged_pieces(met, run), "pieces")
    matches = followed(docs, pieces, words - run, least, similarity)
    places = stage(open_places(met, pieces, matches), "open-places")
    if not places.isEmpty():
        # There are many values for each text, so they are made twice rather than stored.
        with kept(with_texts(docs, branches(docs, places, run, reach))) as texts:
            met = meeting(passage_values(texts, least))
        pieces = stage(unchanged_pieces(met, passage_part(least), with_bands=False).drop("bands"), "passage-pieces")
        matches = matches.unionByName(followed(docs, pieces, words - run, least, passage_similarity(words, least, similarity)))
    found = stage(stretches(matches), "stretches")
    found = found.withColumn("node", F.xxhash64("row", "start"))
    cluster = components(found.select(F.col("node").alias("a"), F.explode("links").alias("b")))
    named = stage(found.join(cluster, "node"), "clusters")
    first = named.groupBy("component").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("rows"))
    return attach(named, first, "component", "rows").select("doc_id", F.col("start").alias("first_word"), (F.col("end") - F.col("start")).alias("n_words"), "first_doc", "removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words and more that stored documents share."""
    return find_repeats(documents(spark, folder))
