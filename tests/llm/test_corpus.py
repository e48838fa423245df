"""Corpus operators on small invented texts, against plain Python versions."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from dayfold.llm import byte_model, decontamination, exact_copies, language, packing, passages, quality, shingle_join, token_counts, toxicity

SCHEMA = "doc_id long, text string, kept string, n string, hash string"
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "r", "st")]


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


BASE = prose(1, 120)
#: Null, empty, blank and one-word texts, copies, near copies, a repeated row, one long text and one row without an id.
ROWS = [
    (1, BASE), (2, BASE.replace(" ", " \n", 5)), (3, edited(BASE, [60])), (4, edited(BASE, [0, 30, 60, 90])), (5, None), (6, ""), (7, " \t\n"),
    (8, "word"), (9, "WORD"), (10, prose(2, 90)), (10, prose(2, 90)), (11, prose(3, 30_000)), (12, prose(4, 40) + " " + " ".join(BASE.split()[20:80]) + " " + prose(5, 40)),
    (None, "no id"), (13, "Élan é ﬁ don't <|endoftext|> 12a3!! x"), (14, prose(6, 60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra", "1", None) for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]


def test_exact_copies(docs, nothing):
    digest = {(i, t): hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t in ROWS}
    groups = {}
    for (i, t) in ROWS:
        groups.setdefault(digest[i, t], []).append(i)
    expected = sorted(((i, min((x for x in groups[digest[i, t]] if x is not None), default=None), len(groups[digest[i, t]]), digest[i, t]) for i, t in ROWS), key=str)
    found = exact_copies.find_copies(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14]
    assert exact_copies.find_copies(nothing).count() == 0


def test_copies_are_dropped_by_text_also_where_ids_repeat(spark):
    # Made-up rows: a text under two ids, another under one of them, one stored twice, and copies without an id.
    rows = [(1, "same text"), (7, "same text"), (7, "a unique text"), (8, "twice"), (8, "twice"), (None, "no id"), (None, "no id"), (None, "twice")]
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r) for r in kept.collect()), key=str) == [(1, "same text"), (7, "a unique text"), (8, "twice"), (None, "no id")]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(docs, nothing, size, percent):
    sets = {}
    for i, t in ROWS:
        w = words(t)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets if i is not None}
    for _ in label:
        for a in label:
            for b in label:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = shingle_join.similar_documents(docs, size, percent).collect()
    assert len(found) == len(ROWS)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label.get(r.doc_id)) for r in found)
    assert shingle_join.similar_documents(nothing, size, percent).count() == 0


def test_packing_gives_every_token_once(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, pieces = Tokenizer.from_file(path), {}
    rows = packing.pack(docs.dropDuplicates(["doc_id"]), path, longest=256).collect()
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length & (r.length - 1) == 0 and r.length <= 256 and r.offset == 0 and r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    assert pieces == {i: whole.encode(t or "", add_special_tokens=False).ids + [packing.END] for i, t in ROWS}
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert packing.pack(nothing, path).count() == 0


def test_words_of_letters_and_signs_have_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, encoder, rng = Tokenizer.from_file(path), packing.WordEncoder(path), random.Random(3)
    strings = ["20 m²", "km³ of water", "x² + y²", "note¹", "½ or ¼"] + ["".join(rng.choices("aBzéßñªºİΩж²³¹½Ⅷ٣7'.,!-_ \n", k=rng.randrange(1, 9))) for _ in range(20_000)]
    strings += [chr(code) + "a" for code in range(0xA1, 0x250)]
    ids, sizes = encoder.encode(pa.array(strings))
    ends = np.cumsum(sizes)
    assert [ids[b - n : b - 1].tolist() for b, n in zip(ends, sizes, strict=True)] == [e.ids for e in whole.encode_batch(strings, add_special_tokens=False)]


def test_token_counts_match_a_unigram_model(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = token_counts.UnigramPieces(path).scores
    model = models.Unigram([("<unk>", -100.0), *((f"<0x{b:02X}>", token_counts.BYTE) for b in range(256)), *scores.items()], 0, True)
    expected = {i: sum(len(model.tokenize("▁" + w)) for w in (t or "").split()) for i, t in ROWS}
    assert all(r.n_tokens == expected[r.doc_id] for r in token_counts.count_tokens(docs, path).collect())
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_leaks_are_found_with_other_numbers_and_names(spark, nothing):
    # Invented questions; the documents change their values, once inconsistently.
    items = spark.createDataFrame([(1, "A train leaves with 40 people and Anna counts 40 people again after 15 minutes near the river"), (2, None), (3, "")], "item_id long, text string")
    told = "before it a train leaves with {} people and {} counts {} people again after 25 hours near the river and more"
    texts = [told.format(40, "Anna", 40), told.format(72, "Boris", 72), told.format(72, "Boris", 99), "nothing of the kind here at all today", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    assert {0, 1} <= set(found) and 3 not in found and not found[1].verbatim
    assert 2 not in found or found[2].coverage < found[1].coverage
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} >= {3, 4}
    capitals = spark.createDataFrame([(5, "TOLD ALOUD: UN TRÈS LONG VOYAGE À L'ÉCOLE DU VILLAGE VOISIN !!"), (6, "UN TRÈS LONG HIVER")], "doc_id long, text string")
    school = spark.createDataFrame([(4, "Un très long voyage à l'école du village voisin")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in decontamination.find_leaks(capitals, school).collect()] == [(5, 4, 1.0)]
    assert decontamination.find_leaks(nothing, items).count() == 0 == decontamination.find_leaks(docs, items.limit(0)).count()


def test_leaks_with_names_that_open_sentences_and_with_many_numbers(spark):
    # Invented questions; the first is retold with other names and numbers, the second is copied.
    told = "{} has {} apples and buys {} more today. {} then gives {} apples to {}. How many are left?"
    series = "Sort 4 9 2 7 5 1 8 3 in rising order"
    items = spark.createDataFrame([(1, told.format("Anna", 12, 7, "Anna", 5, "Ben")), (2, series)], "item_id long, text string")
    texts = [told.format("Tom", 30, 4, "Tom", 9, "Eve"), f"Now try this. {series} please.", "Sort 1 2 3 4 5 6 7 8 in rising order", "Tom has no apples. Eve has 3."]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(0, 1, 1.0), (1, 2, 1.0)]


def test_passages_shared_by_documents(docs, nothing):
    found = {r.doc_id: r for r in passages.find_repeats(docs).collect()}
    assert set(found) == {1, 2, 3, 4, 12}
    assert not found[1].removed and found[12].removed and found[12].first_doc == 1
    assert found[12].first_word >= 40 and found[12].first_word + found[12].n_words <= 100
    assert passages.find_repeats(nothing).count() == 0


def test_every_removed_word_stays_in_another_document(spark):
    text = prose(21, 170).split()
    parts = {2: range(70, 170), 5: range(170), 9: range(100)}
    rows = [(i, " ".join(text[k] for k in part)) for i, part in parts.items()]
    found = passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r.doc_id: set(parts[r.doc_id][r.first_word : r.first_word + r.n_words]) for r in found if r.removed}
    assert removed == {5: set(range(70, 170)), 9: set(range(100))}
    assert set().union(*(set(part) - removed.get(i, set()) for i, part in parts.items())) == set(range(170))
    assert {r.first_doc for r in found} == {2}


def test_passages_are_found_where_earlier_documents_have_parts_of_them(spark):
    # Made-up passages: early documents have 40 words of each, too few to count; two later ones share it whole, or but for a word.
    rows, planted = [], {}
    for number, (edit, place) in enumerate([("none", 0), *itertools.product(("changed", "added", "left out"), (3, 12, 27, 33, 44))]):
        passage = prose(100 + number, 60 if edit == "none" else 50).split()
        other = passage[:place] + {"none": passage[place : place + 1], "changed": ["other"], "added": ["other", passage[place]], "left out": []}[edit] + passage[place + 1 :]
        for k, part in enumerate((passage[:40], passage[-40:], passage[5:45], other[:40], other[-40:], other[5:45])):
            rows.append((10 * number + k, f"{prose(2000 + 10 * number + k, 30)} {' '.join(part)} {prose(3000 + 10 * number + k, 30)}"))
        rows += [(1000 + 2 * number + k, f"{prose(4000 + 2 * number + k, 40)} {' '.join(part)} {prose(5000 + 2 * number + k, 40)}") for k, part in enumerate((passage, other))]
        planted[1001 + 2 * number] = (edit, place, range(40, 40 + len(other)))
    found = {r.doc_id: r for r in passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    for i, (edit, place, span) in planted.items():
        assert i in found and found[i].removed and found[i].first_doc == i - 1, (edit, place)
        assert len(set(span) - set(range(found[i].first_word, found[i].first_word + found[i].n_words))) <= passages.RESUME + 1, (edit, place)
        assert not found[i - 1].removed


def test_texts_that_share_nothing_store_next_to_nothing(spark, monkeypatch):
    stored = []

    def record(frame, name):
        stored.append(stage(frame, name))
        return stored[-1]

    stage = passages.stage
    monkeypatch.setattr(passages, "stage", record)
    rows = [(i, prose(7000 + i, 300)) for i in range(40)]
    assert passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    # The texts have some 2,000 values.
    assert sum(frame.count() for frame in stored) < 100


def test_near_copies_of_passages_are_found_whole(spark):
    # Made-up passages, each in two documents amid other words; the second has every kind of edit at every place.
    rows, planted = [], {}
    for n, edit in itertools.product((50, 54, 60, 70, 94), ("none", "changed", "added", "left out")):
        for place in range(0, n, 7):
            number, passage = 2 * len(planted), prose(1000 + len(planted), n).split()
            other = passage[:place] + {"none": passage[place : place + 1], "changed": ["other"], "added": ["other", passage[place]], "left out": []}[edit] + passage[place + 1 :]
            before = 11 + number % 13
            rows += [(number, f"{prose(5000 + number, 30)} {' '.join(passage)} {prose(6000 + number, 9)}")]
            rows += [(number + 1, f"{prose(7000 + number, before)} {' '.join(other)} {prose(8000 + number, 40)}")]
            planted[number + 1] = (edit, place, range(before, before + len(other)))
    found = passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    removed = {r.doc_id: range(r.first_word, r.first_word + r.n_words) for r in found if r.removed}
    assert set(removed) == set(planted)
    assert {r.doc_id for r in found if not r.removed} == {i - 1 for i in planted}
    for i, (edit, place, span) in planted.items():
        near_end = min(place, len(span) - place - 1) < passages.RESUME
        missing = len(set(span) - set(removed[i]))
        assert missing <= (passages.RESUME + 1 if near_end and edit != "none" else 0), (i, edit, place)
        assert len(set(removed[i]) - set(span)) <= 1


def test_likelihoods(docs, nothing):
    held_out = byte_model.fold(10) == 0
    found = byte_model.score(docs, byte_model.train(docs.where(~held_out)), held_out).collect()
    counts = {}
    for i, t in ROWS:
        if i is None or zlib.crc32(str(i).encode()) % 10 == 0:
            continue
        for w in [*words(t), None]:
            counts[w] = counts.get(w, 0) + 1
    total, different = sum(counts.values()), len(counts)
    text = dict(ROWS)
    assert len(found) == len(ROWS)
    for r in found:
        tokens = [*words(text[r.doc_id]), None]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (different + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert byte_model.score(nothing, byte_model.train(nothing), held_out).count() == 0


def test_tree_probabilities_add_up_to_one():
    codes, n = np.unique(np.frombuffer(b"abracadabra" * 30, np.uint8).astype(np.uint64), return_counts=True)
    tree = byte_model.grow([(codes, n.astype(float))])
    assert (10 ** tree.scores(np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1, abs=1e-5)


def test_tree_in_buckets_keeps_every_context(spark, monkeypatch):
    monkeypatch.setattr(byte_model, "BUCKET_BYTES", 1 << 20)
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=4000)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = byte_model.train(rows)
    codes, doc = map(np.concatenate, zip(*((c, d + b.rows.start) for b in byte_model.blocks(pa.array(texts)) for c, d in [byte_model.stream(b)]), strict=True))
    different, n = np.unique(codes, return_counts=True)
    assert model.buckets > 1 and len(different) > 1 << 20
    assert sum(len(r.codes) for r in model.counts.collect()) == 8 * len(different)
    whole = byte_model.grow([byte_model.shorter(different, n.astype(float), depth) for depth in range(byte_model.DEPTH + 1)])
    expected = np.bincount(doc, whole.scores(codes))
    found = {r.doc_id: r.score for r in byte_model.score(rows, model, byte_model.fold(10) == 0).collect()}
    assert [found[k] for k in range(len(texts))] == pytest.approx(expected, rel=1e-5)


def test_classifiers_on_held_out_rows(spark, docs, nothing):
    # Invented labels: texts with the word "vile" are toxic, texts of marks are of low quality.
    rows = [(k, prose(k, 40) + " vile" * (k % 4 == 0) + " ### $$$" * (20 * (k % 3 == 0)), int(k % 4 == 0), int(k % 3 > 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    model = toxicity.train(labelled, labelled)
    described = quality.describe(labelled)
    discriminant = quality.train(described, labelled)
    truth = {r[0]: r for r in rows}
    held = [k for k in truth if zlib.crc32(str(k).encode()) % 5 == 0]
    toxic = {r.doc_id: r.score for r in toxicity.score(labelled, model).collect()}
    good = {r.doc_id: r.score for r in quality.score(described, discriminant).collect()}
    assert np.mean([(toxic[k] >= 0.5) == truth[k][2] for k in held]) > 0.95
    assert np.mean([(good[k] >= 0.3) == truth[k][3] for k in held]) > 0.95
    for found in (toxicity.score(docs, model), quality.score(quality.describe(docs), discriminant)):
        assert all(0 <= r.score <= 1 for r in found.collect()) and found.count() == len(ROWS)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.score(nothing, toxicity.train(nothing, labelled.limit(0))).count() == 0
    assert quality.train(quality.describe(nothing), labelled).mean.shape == (2, quality.N)


def test_insults_are_known_with_other_endings(spark):
    # Invented texts and labels: toxic ones have a word that begins with "grusel", with an ending of its own.
    rows = [(k, prose(k, 30) + (f" grusel{WORDS[k % len(WORDS)]} " if k % 4 == 0 else " ") + prose(-k, 5), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    unseen = spark.createDataFrame([(1, prose(900, 30) + " gruselzzz"), (2, prose(900, 30))], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score(unseen, toxicity.train(labelled, labelled)).collect()}
    assert found[1] >= 0.5 > found[2]


def test_page_languages(spark):
    # Invented pages and texts in two invented languages.
    docs = spark.createDataFrame([(k, "vrum skorg " * 30 if k % 2 else "lilia nanoa " * 30, "xx" if k % 2 else "yy") for k in range(20)], "doc_id long, text string, lang string")
    pages = [(1, "http://a.test/1", "<html lang='xx'><p>vrum skorg vrum"), (2, "http://a.test/2", "<p>skorg vrum skorg"), (3, "http://a.test/3", None), (4, None, "<html lang=xx>lilia nanoa " + "nanoa lilia " * 50)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.language for r in language.identify(pages, docs).collect()} == {1: "xx", 2: "xx", 3: "xx", 4: "yy"}
    assert language.identify(pages.limit(0), docs).count() == 0
    assert language.identify(pages, docs.limit(0)).where("language is null").count() == 4
