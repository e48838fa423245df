"""Languages of web pages from several kinds of evidence.

A page's text, its declared markup language and its address each say something
about its language.  Bayes' rule combines them: a likelihood of the text under
letter triples, a likelihood of the declaration, and a prior from the other pages
of the same host, which leans on that of the address suffix, and that on all
pages, the more the fewer pages there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.staging import attach, documents, stage
from dayfold.llm.words import LETTERS, LOWER, slices
from dayfold.sources.tables import read_table

TRIPLES = 1 << 16
#: Letter triples of one text depend on each other; each counts as this share of a fact.
WEIGHT = 0.2
DECLARED = 0.9
STRENGTH = 5.0
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def _triples(texts: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """For blocks of texts: the rows, the hashed triples of their lower-case letters, and each one's text."""
    for rows, data, bounds in slices(texts):
        letters = np.where(LETTERS[data], LOWER[data], 32).astype(np.uint32)
        code = (letters[:-2] * 0x9E3B + letters[1:-1] * 0x85EB + letters[2:] * 0xC2B3) & (TRIPLES - 1) if len(data) > 2 else letters[:0]
        doc = np.repeat(np.arange(len(rows)), np.diff(bounds))
        inside = doc[: len(code)] == doc[len(doc) - len(code) :]
        yield rows, code[inside].astype(np.int64), doc[: len(code)][inside]


def train(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Log probability of each hashed triple in each language, counted over all documents marked with one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * TRIPLES, dtype=np.int64)
        for batch in batches:
            lang = batch["place"].to_numpy().astype(np.int64)
            for rows, code, doc in _triples(batch["text"]):
                counts += np.bincount(lang[rows.start : rows.stop][doc] * TRIPLES + code, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["place", "n"])

    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    found = docs.where(F.col("lang").isin(languages)).select(place.alias("place"), "text").mapInArrow(run, "place long, n long")
    counts = np.full(len(languages) * TRIPLES, 0.5)
    sums = found.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts[sums["place"]] += sums["n"]
    counts = counts.reshape(len(languages), TRIPLES)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``likelihood``, the log likelihood of each language up to a constant; 0 for all without text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((len(batch), len(shared.value)))
            for rows, code, doc in _triples(batch["text"]):
                for k, table in enumerate(shared.value):
                    out[rows.start : rows.stop, k] = np.bincount(doc, table[code], minlength=len(rows))
            out = WEIGHT * (out - out.max(axis=1, keepdims=True))
            found = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), out.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([found if name == "text" else batch[name] for name in batch.schema.names], fields)

    fields = ["likelihood" if name == "text" else name for name in pages.columns]
    schema = ", ".join(f"`{new}` " + ("array<double>" if old == "text" else kind) for new, (old, kind) in zip(fields, pages.dtypes, strict=True))
    return pages.mapInArrow(run, schema)


def posterior(evidence: list[Column]) -> Column:
    """Probabilities in proportion to the exponentials of the evidence for each language."""
    top = F.greatest(*evidence) if len(evidence) > 1 else evidence[0]
    shares = F.array(*(F.exp(e - top) for e in evidence))
    return F.transform(shares, lambda x: x / F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The likeliest language of every page, among those that documents are marked with.

    Returns ``page_id, host, declared, language, probability``.  Pages without text,
    declaration or address are judged by what is left, at last by the share of each
    language among all pages.  Repeated rows are judged each time.
    """
    languages = sorted(r["lang"] for r in docs.where(F.col("lang").isNotNull()).select("lang").distinct().collect())
    if not languages:
        nothing = {"host": "string", "declared": "string", "language": "string", "probability": "double"}
        return pages.select("page_id", *(F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()))
    span = range(len(languages))
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    read = pages.select(
        "page_id",
        F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)).alias("host"),
        F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1)).alias("declared"),
        F.regexp_replace(html, HIDDEN, " ").alias("text"),
    )
    rows = text_evidence(read, train(docs, languages)).withColumn("suffix", F.substring_index("host", ".", -1))
    other = (1 - DECLARED) / max(1, len(languages) - 1)
    told = [F.when(F.col("declared") == lang, np.log(DECLARED)).when(F.col("declared").isin(languages), np.log(other)).otherwise(0.0) for lang in languages]
    rows = rows.withColumn("own", F.array(*(F.col("likelihood")[k] + told[k] for k in span))).drop("likelihood")
    rows = stage(rows.withColumn("share", posterior([F.col("own")[k] for k in span])), "page-evidence")

    sums = [F.sum(F.col("share")[k]).alias(f"s{k}") for k in span]
    hosts = stage(rows.groupBy("host", "suffix").agg(F.count(F.lit(1)).alias("pages"), *sums), "hosts")
    whole = hosts.agg(F.sum("pages"), *(F.sum(f"s{k}") for k in span)).first()
    overall = [((whole[k + 1] or 0.0) + 1) / ((whole[0] or 0) + len(languages)) for k in span]
    near = F.array(*((F.sum(f"s{k}") + STRENGTH * overall[k]) / (F.sum("pages") + STRENGTH) for k in span))
    suffixes = hosts.groupBy("suffix").agg(near.alias("around"))
    priors = hosts.join(suffixes, "suffix").select("host", "pages", F.array(*(F.col(f"s{k}") for k in span)).alias("on_host"), "around")
    joined = attach(rows, priors, "host", "pages")
    prior = [(F.greatest(F.col("on_host")[k] - F.col("share")[k], F.lit(0.0)) + STRENGTH * F.col("around")[k]) / (F.col("pages") - 1 + STRENGTH) for k in span]
    judged = joined.withColumn("result", posterior([F.col("own")[k] + F.log(prior[k]) for k in span]))
    best = F.array_max("result")
    return judged.select(
        "page_id", "host", "declared", F.element_at(F.array(*map(F.lit, languages)), F.array_position("result", best).cast("int")).alias("language"), best.alias("probability")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored page, with letter statistics from the stored documents."""
    return identify(read_table(spark, folder, "pages"), documents(spark, folder))
