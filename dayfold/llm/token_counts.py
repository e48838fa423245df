"""Token counts under a unigram vocabulary, without encoding whole texts.

A text's tokens are those of its words.  The different words of a batch are put
in order, which is the depth-first order of their trie: a word takes over the
forward scores of the prefix that it shares with the word before and adds only
its own characters.  Each word's count is kept at its end and summed by text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.staging import documents
from dayfold.llm.words import slices

SLICE_BYTES = 8 << 20
#: Log probability of a byte that no piece covers; each such byte is one token.
BYTE = -20.0
_loaded: dict[str, UnigramPieces] = {}


class UnigramPieces:
    """The pieces of a vocabulary file with log probabilities.

    The file ranks its pieces; their probabilities follow Zipf's law in that rank.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(known.vocab_size()) if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i))]
        total = np.log(sum(1 / (rank + 1) for rank in range(len(ids))))
        self.scores = {known.id_to_piece(i): -np.log(rank + 1) - total for rank, i in enumerate(ids)}
        #: Every ending of a piece, with the score of those that are whole pieces.
        self.endings: dict[str, float | None] = {}
        for piece in self.scores:
            for k in range(1, len(piece)):
                self.endings.setdefault(piece[k:], None)
        self.endings.update(self.scores)

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens in the likeliest split of each word; ``words`` must be in order.

        A word stands with the mark for the blank before it; an empty one has none.
        """
        endings, out, before = self.endings, np.zeros(len(words), dtype=np.int64), ""
        best, tokens = [0.0], [0]
        for place, word in enumerate(words):
            if not word:
                continue
            word = "▁" + word
            shared = len(os.path.commonprefix((word, before)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, count = best[end - 1] + BYTE * size, tokens[end - 1] + size
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    score = endings[piece]
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            out[place], before = tokens[-1], word
        return out


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every document; null and empty texts have 0 of both.

    Words are what white space separates.  ``vocabulary`` is a file of pieces that
    every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded.get(vocabulary) or _loaded.setdefault(vocabulary, UnigramPieces(vocabulary))
        for batch in batches:
            texts = batch["text"].fill_null("")
            for rows, _, _ in slices(texts, SLICE_BYTES):
                words = pc.ascii_split_whitespace(texts.slice(rows.start, len(rows)))
                coded = words.flatten().dictionary_encode()
                order = pc.sort_indices(coded.dictionary).to_numpy()
                counts = np.zeros((len(order), 2), dtype=np.int64)
                distinct = coded.dictionary.take(pa.array(order)).to_pylist()
                counts[order, 0] = [bool(w) for w in distinct]
                counts[order, 1] = pieces.counts(distinct)
                sums = np.vstack([np.zeros((1, 2), dtype=np.int64), np.cumsum(counts[coded.indices.to_numpy()], axis=0)])
                found = np.diff(sums[words.offsets.to_numpy() - words.offsets[0].as_py()], axis=0)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(rows.start, len(rows)), *map(pa.array, found.T)], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of every stored document."""
    return count_tokens(documents(spark, folder), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
