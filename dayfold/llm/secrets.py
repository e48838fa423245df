"""Passwords, keys and tokens in texts, with a ledger of what was searched before.

Texts are known by their digest.  The ledger keeps, for every text ever searched, the
rules that it was searched with and what they found.  A run searches only texts that
are new or that some rule has not seen yet, each once however many documents have
it, and then looks up all documents in the ledger.  A rule's version is a digest of
its definition, so changing one rule repeats only that rule.  All work is done with
column functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.llm import bloom
from dayfold.llm.staging import attach, documents, stage
from dayfold.session import fresh_folder

LEDGER = "blob string, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A pattern, and the fewest characters that its ``group`` must have for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr((self.kind, self.pattern, self.group, self.least)).encode()).hexdigest()[:16]


#: Values assigned to telling names, access key ids and long hexadecimal numbers.
CORE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Headers of private keys, and addresses with a password.
RULES = (*CORE, Rule("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"), Rule("login", r"://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"))


def _matches(text: Column, rule: Rule) -> Column:
    """Each match of a rule in order: characters since the match before, its own length, and that of its group."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda part: F.length(part).cast("long"))
    sizes, groups = (F.transform(F.regexp_extract_all(text, pattern, F.lit(k)), lambda part: F.length(part).cast("long")) for k in (0, rule.group))
    return F.transform(
        F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), groups.alias("group")),
        lambda m, n: F.struct(F.lit(rule.version).alias("rule"), n.alias("n"), m["gap"].alias("gap"), m["size"].alias("size"), (m["group"] >= rule.least).alias("counts")),
    )


def search(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob, rule, start, end`` of all matches in rows of ``blob, text, due``, where ``due`` lists the versions to search for.

    Places are counted in characters.  A pattern's matches are the leftmost that do
    not overlap; those too short are dropped afterwards.
    """
    none = F.array().cast("array<struct<rule: string, n: int, gap: bigint, size: bigint, counts: boolean>>")
    each = [F.when(F.array_contains("due", r.version) & F.col("text").rlike(r.pattern), _matches(F.col("text"), r)).otherwise(none) for r in rules]
    found = texts.select("blob", F.explode(F.flatten(F.array(*each))).alias("m")).select("blob", "m.*").where("size is not null")
    # A row stored twice may have been read twice.
    found = found.dropDuplicates(["blob", "rule", "n"])
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "rule").orderBy("n"))
    return found.withColumn("end", end).where("counts").select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All entries of a ledger; one that does not exist yet is empty."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def update_ledger(docs: DataFrame, prints: DataFrame, path: str, rules: tuple[Rule, ...]) -> None:
    """Search what the ledger at ``path`` does not cover yet and append the findings.

    ``prints`` has ``blob, place`` for each row of ``docs``, which has ``blob, place, text``.
    Entries are added in one write, so a stopped run leaves the ledger as it was.
    """
    spark = docs.sparkSession
    known = read_ledger(spark, path).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
    versions = F.array(*[F.lit(r.version) for r in rules])
    blobs = prints.groupBy("blob").agg(F.min("place").alias("place")).join(known, "blob", "left")
    due = blobs.select("blob", "place", F.array_except(versions, F.coalesce("known", F.array().cast("array<string>"))).alias("due"))
    due = stage(due.where(F.size("due") > 0), "unsearched-texts")
    waiting = due.count()
    if not waiting:
        return
    bits = bloom.filter_bits(waiting)
    near = bloom.maybe(docs, "place", bloom.build(due, "place", bits), bits, "_wanted").where("_wanted").drop("_wanted")
    found = search(near.join(due, ["blob", "place"]), rules)
    found = found.groupBy("blob").agg(F.collect_list(F.struct("rule", "start", "end")).alias("findings"))
    entries = due.join(found, "blob", "left").select("blob", F.col("due").alias("rules"), F.coalesce("findings", F.array()).alias("findings"))
    entries.write.mode("append").parquet(path)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, blob, spans`` for every row: all findings as ``(start, kind, end)`` in the order of the text.

    Matches that start together stand in the order of ``rules``.  ``ledger`` is a
    folder that all executors can reach; runs on the same folder share their work.
    A null text counts as empty, and every stored row gets its own result.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    docs = docs.withColumn("place", F.xxhash64("doc_id", "blob"))
    prints = stage(docs.select("doc_id", "blob", "place"), "text-digests")
    update_ledger(docs, prints, ledger, rules)
    order = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.version, k)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = read_ledger(docs.sparkSession, ledger).select("blob", F.explode("findings").alias("f")).select("blob", "f.*")
    found = found.withColumn("order", order[F.col("rule")]).where("order is not null").dropDuplicates(["blob", "order", "start"])
    found = found.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "order", "end"))).alias("spans"))
    named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["order"]).alias("kind"), s["end"].alias("end")))
    copies = prints.groupBy("blob").agg(F.count(F.lit(1)).alias("copies")).join(found, "blob", "left")
    copies = copies.select("blob", "copies", F.coalesce(named, F.array()).alias("spans"))
    return attach(prints.select("doc_id", "blob"), stage(copies, "findings"), "blob", "copies").select("doc_id", "blob", "spans")


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Where the stored documents hold secrets; give the same ``ledger`` again to search only what is new.

    ``base_sha256`` is a digest of the findings of the core rules alone, so it stays
    comparable when other rules are added.
    """
    found = find_secrets(documents(spark, folder), ledger or fresh_folder(spark, "secret-ledger"))
    counts = [F.size(of_kinds(r.kind)).cast("long").alias(f"n_{r.kind}") for r in CORE]
    core = of_kinds(*[r.kind for r in CORE])
    return found.select("doc_id", *counts, F.sha2(written(core), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
