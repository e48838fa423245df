"""Resampling, secret search and conversation repair against plain versions."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest

from dayfold.llm import resampling, secrets

SCHEMA = "doc_id long, text string, rank string, weight string, blob string"
WORDS = ["alpha", "Beta", "gamma9", "Élan", "d-e", "ſ", "x"]


def texts(seed: int, n: int) -> list[tuple]:
    """Made-up texts, with null, empty, very long and repeated ones."""
    r = random.Random(seed)
    rows = [(i, " ".join(r.choices(WORDS, k=r.randrange(5, 60)))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, " ".join(r.choices(WORDS, k=30_000))), rows[0], rows[1], (None, rows[2][1])]


def runs(text: str | None, longest: int) -> tuple[int, list[str]]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_a_plain_version(spark, longest):
    rows, target = texts(1, 80), [("alpha Beta alpha",), (None,), ("gamma9, x!",)]
    docs = spark.createDataFrame([(*r, "1", "2", None) for r in rows], SCHEMA).repartition(3)
    got = resampling.resample(docs, spark.createDataFrame(target, "text string"), share=10, buckets=50, longest=longest).collect()

    def bucket(run):
        return zlib.crc32(run.encode()) % 50

    s, t = (Counter(bucket(run) for text in corpus for run in runs(text, longest)[1]) for corpus in ([r[1] for r in rows], [r[0] for r in target]))
    total_s, total_t = sum(s.values()) + 50, sum(t.values()) + 50
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(50)]
    expected, able = [], []
    for doc, text in rows:
        words, found = runs(text, longest)
        weight = sum(gain[bucket(run)] for run in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc, len(found), weight, score))
        if words >= 20:
            able.append((-score, math.inf if doc is None else doc))
    assert sorted((tuple(r)[:4] for r in got), key=str) == sorted(expected, key=str)
    drawn = sorted((r.rank, -r.score, r.doc_id) for r in got if r.rank)
    assert [(score, doc) for _, score, doc in drawn] == sorted(able)[: len(able) // 10]
    assert [rank for rank, _, _ in drawn] == list(range(1, len(able) // 10 + 1))


def test_resampling_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(nothing, nothing).count() == 0


# Credentials below are made up for the test.
SECRETS = [
    (1, 'password = "hunter22" and Token:abc then secret=token=abcdef'), (2, "AKIA" + "A1" * 8 + " AKIASHORT " + "ab12" * 6 + "x" + "ab12" * 5), (3, None), (4, ""),
    (5, "𝒳é API_KEY: 'aaaaaa' 𝒳 apikey=bbbbbbb"), (6, 'password = "hunter22" and Token:abc then secret=token=abcdef'), (6, "secret: token: abcdefgh"),
    (7, "token=" + "a" * 100_000 + " " + "passwd=123456 " * 3000), (8, "-----BEGIN RSA PRIVATE KEY-----\n ftp://me:pass@host"), (None, "passwd:xxxxxx"), (9, "ſecret=abcdefg toKen=abcdefg"),
]


def plain_spans(text: str) -> list[tuple]:
    found = []
    for order, rule in enumerate(secrets.RULES):
        pattern = {"access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}.get(rule.kind, rule.pattern)
        least = {"access": 20, "hex": 24}.get(rule.kind, rule.least)
        found += [(m.start(), order, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[rule.group]) >= least]
    return [(start, secrets.RULES[order].kind, end) for start, order, end in sorted(found)]


def test_secrets_are_found_where_a_plain_search_finds_them(spark, scratch):
    docs = spark.createDataFrame([(*r, "1", "2", None) for r in SECRETS], SCHEMA).repartition(3)
    got = secrets.find_secrets(docs, f"{scratch}/ledger").collect()
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in got), key=str) == sorted(((i, plain_spans(t or "")) for i, t in SECRETS), key=str)
    assert secrets.find_secrets(spark.createDataFrame([], SCHEMA), f"{scratch}/empty").count() == 0


def test_the_ledger_searches_only_new_texts_and_changed_rules(spark, scratch):
    ledger = f"{scratch}/ledger"
    docs = spark.createDataFrame([(*r, "1", "2", None) for r in SECRETS], SCHEMA)
    entries = [len({r[1] or "" for r in SECRETS[:5]})]
    secrets.find_secrets(docs.where("doc_id <= 5"), ledger).collect()
    for rules, new in ((secrets.RULES, 5), (secrets.RULES, 0), ((*secrets.RULES[:4], secrets.Rule("login", "ftp://.")), 9)):
        got = secrets.find_secrets(docs, ledger, rules).collect()
        entries.append(new)
        stored = secrets.read_ledger(spark, ledger).collect()
        assert len(stored) == sum(entries)
    assert sorted(len(r.rules) for r in stored) == [1] * 9 + [5] * 9
    assert next(r.spans[1]["end"] for r in got if r.doc_id == 8) == 40


def plain_repair(codes: str) -> tuple[int, str]:
    """The best of all edits with up to three turns inserted in each place."""
    best = []
    options = {c: ["D"] if c == "d" else ["D", "R"] + (["K"] if c.lower() in "sua" else []) for c in codes}
    for edits in itertools.product(*[options[c] for c in codes]):
        for gaps in itertools.product(range(4), repeat=len(codes) + 1):
            roles, cost, audit = "", 3 * sum(gaps), ""
            for edit, code, gap in zip((*edits, ""), codes + "-", gaps, strict=True):
                roles += "?" * gap + {"K": code.lower(), "R": "?"}.get(edit, "")
                audit += "I" * gap + edit
                cost += {"D": 4, "R": 3}.get(edit, 0) + (3 if edit in ("K", "R") and code.isupper() else 0)
            if not roles or re.fullmatch("s?([u?][a?])+", roles):
                best.append((cost, audit))
    return min(best)


# Made-up turns: sound, damaged, repeated, of unknown roles, with nulls, and one very long conversation.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"), (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut o"),
    (3, None, None, None), (3, 1, "tool", "result."), (3, 1, "assistant", "Yes. \n"), (4, 5, "assistant", " "), (None, 1, "user", "No id."),
    *[(5, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3000) if k != 1500],
]
