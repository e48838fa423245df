"""Token sequences for training, cut so that none crosses documents.

Each document's tokens are cut into pieces whose lengths are powers of two: as
many of the greatest length as fit, then the binary digits of what is left.
Every piece is a sequence of its own, so nothing is padded, and sequences of
equal length form buckets from which batches can be drawn.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.staging import documents
from dayfold.llm.words import slices

END = 1
CACHE_BYTES = 16 << 20
SLICE_BYTES = 8 << 20
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64())])
#: Characters that stand for bytes in the vocabulary, where they differ from Latin-1.
_AS_CHARACTERS = {byte: 256 + k for k, byte in enumerate((*range(33), *range(127, 161), 173))}
_PLAIN = re.compile(r"([^\W\d_]+)([!-/:-@\[-^`{-~]*)")
_encoders: dict[str, WordEncoder] = {}


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of whole texts, encoding each different word once.

    The vocabulary never joins characters across a blank or a line break, nor
    letters with the marks after them, so a text's ids are those of its words in
    order.  The words met so far are kept for later batches of the same worker, up
    to about ``CACHE_BYTES``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters alone, straight from the merge table."""
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_AS_CHARACTERS)
        return _packed([t.id for t in self.model.tokenize(word)])

    def _any(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _kept(self, part: str, ids: bytes) -> bytes:
        self.size += len(part) + len(ids) + 150
        if self.size > CACHE_BYTES:
            self.known.clear()
            self.size = 0
        self.known[part] = ids
        return ids

    def word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.known.get(word) or self._kept(word, self._letters(word))
        plain = _PLAIN.fullmatch(word)
        # Signs such as the raised 2 count as word characters, but are no letters.
        if not plain or not plain[1].isalpha() or not (word.isascii() or max(word) < "ɐ" and "İ" not in word and unicodedata.is_normalized("NFC", word)):
            return self._any(word)
        letters, marks = plain.groups()
        ids = self.known.get(letters) or self._kept(letters, self._letters(letters))
        if not marks:
            return ids
        return ids + (self.known.get(marks) or self._kept(marks, self._any(marks)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by the end token, and how many each text has."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = [self.word(w) for w in coded.dictionary.to_pylist()] + [_packed([END])]
        table, sizes = np.frombuffer(b"".join(ids), dtype="<u4"), np.array([len(x) // 4 for x in ids])
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        order = np.insert(coded.indices.to_numpy(), bounds[1:], len(ids) - 1)
        counts = sizes[order]
        ends = np.cumsum(counts)
        first = (np.cumsum(sizes) - sizes)[order] - (ends - counts)
        at = ends[bounds[1:] + np.arange(len(texts))]
        return table[np.repeat(first, counts) + np.arange(ends[-1])], np.diff(at, prepend=0)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, falling, none above ``longest``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, vocabulary: str, longest: int = 2048) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` (unique) and ``offset`` in the sequence, always 0.  A document
    is its text's ids and one end token, so a null or empty text is a single piece
    of one token; repeated rows are packed each time.  ``longest`` must be a power
    of two.  ``vocabulary`` is a tokenizer file that every executor can read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(vocabulary) or _encoders.setdefault(vocabulary, WordEncoder(vocabulary))
        for batch in batches:
            texts = batch["text"].fill_null("")
            for rows, _, _ in slices(texts, SLICE_BYTES):
                ids, totals = encoder.encode(texts.slice(rows.start, len(rows)))
                lengths = [binary_lengths(n, longest) for n in totals.tolist()]
                length = np.array([n for pieces in lengths for n in pieces])
                of = np.repeat(np.arange(len(rows)), [len(pieces) for pieces in lengths])
                ends = np.cumsum(length)
                tokens = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(ids)])
                start = ends - length - (np.cumsum(totals) - totals)[of]
                columns = [batch["doc_id"].slice(rows.start, len(rows)).take(pa.array(of)), start, length, tokens.cast(pa.binary()), totals[of]]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], schema=PIECES)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, start long, length long, token_ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed sequences in one folder for each length."""
    pieces.write.partitionBy("length").parquet(path)


def packed_pieces(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pack the stored corpus and return each piece with a checksum in place of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, folder), vocabulary).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
