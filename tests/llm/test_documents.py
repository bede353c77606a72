"""Document operators against brute force, exact round trips and held-out labels, on rows made up here."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postaudit.llm import bpe, decision_lists, near_duplicates, packing, private_data, sharding, toxicity
from postaudit.llm.frames import ship_package
from postaudit.llm.jobs import vocabulary_file

ODD = [
    None, "", " ", "\n\t\n", "word", "one two three", "a b c a b c a b c", "línea é😀\nlínea é😀\n\nx", "#*$%&|<>!? ABC", "tie", "tie", " " * 3000, "x" * 5000,
    "see <|endoftext|> here<|endoftext|>", "don't we'll  \x85　 x²", "word " * 3000,
    # Addresses and numbers made up for these tests.
    "a@b.c+d@e.f a@@b.c x@y@z.com 1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111 1111-1111 1111, 4111111111111112, +1 (988) 555-2485)) +44 1",
    "é password=b7db7aa4a5fcc78305 and token = \"0cab398dc11d1a2a11dc6572c8df8bd228c864f3\" end",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, shard int, `Row` string").repartition(3)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_shards_are_even_and_slots_have_no_gaps(spark, odd):
    texts = ["same text"] * 700 + [f"text {i} " * (i % 9) for i in range(1400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sharding.shard_by_size(docs, "doc_id", "text", shards=6).drop("text").collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].encode()) + 8
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and max(size.values()) - min(size.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    finer = sharding.shard_by_size(docs, "doc_id", "text", shards=2, run_bytes=50).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(len(r.s))) for r in finer.collect())
    placed = sharding.shard_by_size(odd, "doc_id", "text")
    assert placed.count() == len(ODD) + 1 and "Row" in placed.columns
    assert sharding.shard_by_size(odd.limit(0), "doc_id", "text").isEmpty()


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = collections.Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_statistics(odd):
    got = by_id(decision_lists.text_statistics(odd), *decision_lists.COUNTS)
    assert got == {i: statistics(t) for i, t in enumerate(ODD)}


def test_rules_are_learned_and_reject_without_labels_nothing(spark):
    rng = random.Random(1)
    clean = lambda: " ".join(rng.choice("abcdefgh") * rng.randint(1, 9) + str(rng.randint(0, 99)) for _ in range(80))
    texts = [clean() if i % 3 else clean().replace(" ", " ## ") for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    measured = decision_lists.text_statistics(docs)
    rules = decision_lists.learn_rules(decision_lists.labelled_rows(measured, labels))
    kept = by_id(decision_lists.judge_quality(measured, rules), "kept")
    assert rules and all(kept[i][0] == (i % 3 > 0) for i in range(600))
    assert decision_lists.learn_rules(decision_lists.labelled_rows(measured, labels.limit(0))) == []


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in m[0].split(".")),
                     "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if valid:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_private_data_is_found_and_masked(odd):
    scanned = private_data.scan(odd)
    assert by_id(scanned.select("doc_id", private_data.spans_text(F.col("base")).alias("b")), "b") == {i: (personal(t),) for i, t in enumerate(ODD)}
    spans = private_data.add_spans(scanned, private_data.train(scanned))
    masked = by_id(private_data.mask(spans), "text")
    assert masked[18][0].startswith("é [SECRET] and [SECRET]") and masked[5][0] == ODD[5]
    assert masked[16][0].startswith("[EMAIL][EMAIL] a@@b.c x@[EMAIL]") and "[CARD]" in masked[17][0] and masked[0][0] is None
    assert private_data.train(scanned.limit(0)).bias < 0


def test_short_secrets_and_those_without_digits_are_masked(spark):
    # Credentials made up for this test.
    secrets = ["password: Summer2024", "password=hunter2", "pwd: qwerty123", "token = abcdefghijklmnop42", "dbPassword='let me in'", '"api-key": "open!sesame"']
    texts = [f"before {s} after" for s in secrets] + [f"The year 2024-01-{i:02d} had {i} days, see page-{i}000." for i in range(1, 29)]
    scanned = private_data.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    masked = by_id(private_data.mask(private_data.add_spans(scanned, private_data.train(scanned))), "text")
    assert [masked[i][0].replace("'", "").replace('"', "") for i in range(len(secrets))] == ["before [SECRET] after"] * len(secrets)
    assert all(masked[i][0] == texts[i] for i in range(len(secrets), len(texts)))


def test_prose_about_secrets_is_left_alone(spark):
    prose = [
        "Session: Welcome everyone to the talk.", "The secret: practice daily and rest.", "Password: required", "He got a token: gratitude.", "Session 3: Questions",
        "Bearer: none. Session: 10:30 to noon", "A pin: small and round",
    ]
    # Credentials made up for this test.
    secrets = ["password: Summer2024", "secret=practice", "token: abcdefghijklmnop42", '"secret": "open sesame"']
    texts = [f"before {s} after" for s in secrets] + prose
    scanned = private_data.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    masked = by_id(private_data.mask(private_data.add_spans(scanned, private_data.train(scanned))), "text")
    assert [masked[i][0] for i in range(len(secrets), len(texts))] == prose
    assert all("[SECRET]" in masked[i][0] for i in range(len(secrets)))


def test_tokens_and_decoded_text_are_the_tokenizers(odd):
    vocabulary = bpe.read_vocabulary(vocabulary_file())
    tokenizer = Tokenizer.from_str(vocabulary)
    rows = by_id(bpe.decode_ids(bpe.encode_texts(odd, vocabulary), vocabulary), "ids", "n_tokens", "decoded")
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i] == (b"".join(x.to_bytes(4, "little") for x in ids), len(ids), text or "")
    both = bpe.round_trip(odd.withColumn("ids", F.lit("old")), vocabulary)
    assert both.columns == [*odd.columns, "ids", "n_tokens", "decoded"] and by_id(both, "ids", "n_tokens", "decoded") == rows
    assert bpe.round_trip(odd.limit(0), vocabulary).isEmpty()


def test_tasks_of_one_process_share_an_encoder(spark):
    vocabulary = bpe.read_vocabulary(vocabulary_file())
    ship_package(spark)

    @F.udf("string")
    def encoder(_):
        return f"{os.getpid()} {id(bpe.encoder_for(vocabulary))}"

    rows = spark.range(0, 40, 1, 40).select(encoder("id").alias("e")).collect() + spark.range(0, 40, 1, 40).select(encoder("id").alias("e")).collect()
    found = {r.e for r in rows}
    assert len(found) == len({e.split()[0] for e in found})


def test_packing_places_every_token_once(odd):
    vocabulary = bpe.read_vocabulary(vocabulary_file())
    rows = packing.pack(packing.cut_documents(odd, vocabulary, length=64), 64).collect()
    places = collections.defaultdict(list)
    for r in rows:
        assert 0 < r.length <= 64 and (r.piece == 0 or r.length == 64)
        places[r.sequence_id].append((r.offset, r.length))
    for place in map(sorted, places.values()):
        ends = [0, *(o + n for o, n in place)]
        assert [o for o, _ in place] == ends[:-1] and ends[-1] <= 64
    assert {r.doc_id for r in rows} == set(range(len(ODD)))
    tokenizer = Tokenizer.from_str(vocabulary)
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    for i, text in enumerate(ODD):
        ids, start = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for piece in range(-(-len(ids) // 64)):
            own = ids[start : start + (64 if piece else len(ids) % 64 or 64)]
            assert pieces.pop((i, piece)) == (start, len(own), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own)))
            start += len(own)
    assert not pieces
    assert packing.pack(packing.cut_documents(odd.limit(0), vocabulary)).isEmpty()


def test_local_search_empties_a_bin():
    sizes = [6, 4, 3, 3, 4]
    assert len(packing.improve([[0, 2], [1, 3], [4]], sizes, 10)) == 2


def test_every_pair_of_a_bin_is_offered():
    rng = random.Random(9)
    size = np.array([rng.randint(1, 30) for _ in range(100)])
    own = np.array(rng.sample(range(100), 60))
    given, gifts = packing.offers(size, own)
    assert given.tolist() == sorted({size[i] for i in own} | {size[i] + size[j] for i, j in itertools.combinations(own, 2)})
    assert all(size[g].sum() == n and len(set(g)) == len(g) and set(g) <= set(own) for n, g in zip(given, gifts))


def shingles(text):
    words = (text or "").lower().split()
    return collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else collections.Counter()


def test_near_duplicates_share_a_class(spark, odd):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = []
    for _ in range(40):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(120)] = word()
            texts.append(" ".join(copy))
    classes = by_id(near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "class_id")
    bags = [shingles(t) for t in texts]
    links = missed = 0
    for i in range(len(texts)):
        for j in range(i):
            shared, total = sum((bags[i] & bags[j]).values()), sum((bags[i] | bags[j]).values())
            if shared >= 0.8 * total:
                links += 1
                missed += classes[i] != classes[j]
            elif not shared:
                assert classes[i] != classes[j]
    assert links > 100 and missed <= 0.02 * links
    rows = near_duplicates.duplicate_classes(odd)
    assert rows.count() == len(ODD) + 1 and by_id(rows, "class_id")[10] == (9,)
    assert near_duplicates.keep_one(odd).columns == odd.columns
    assert near_duplicates.duplicate_classes(odd.limit(0)).isEmpty()


def test_links_far_from_the_middle_of_a_crowd_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base = [word() for _ in range(150)]
    texts = []
    for _ in range(70):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(150)] = word()
        texts.append(" ".join(copy))
    classes = by_id(near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "class_id")
    bags = [shingles(t) for t in texts]
    links = [(i, j) for i in range(70) for j in range(i) if sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values())]
    assert len(links) > 500 and all(classes[i] == classes[j] for i, j in links)


def test_many_pairs_on_one_shared_passage_are_found(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    passage, texts = words(261), []
    for _ in range(200):
        both = passage + words(13)
        texts += [" ".join(both + words(28)) for _ in range(2)]
    classes = by_id(near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "class_id")
    assert [classes[i] for i in range(400)] == [(i - i % 2,) for i in range(400)]


def test_rows_without_an_id_stay(spark):
    texts = [(None, "one text"), (None, "one text"), (None, "another text"), (7, "a third text"), (None, "a third text")]
    kept = near_duplicates.keep_one(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == ["a third text", "another text", "one text"]


def test_toxicity_on_held_out_texts(spark, odd):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=5))
    texts = [" ".join([*(word() for _ in range(60)), *(["blockhead"] if i % 4 == 0 else [])]) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = by_id(toxicity.score_toxicity(docs, model), "score")
    assert sum((scores[i][0] >= 0.3) == (i % 4 == 0) for i in range(400, 800)) >= 390
    assert all(0 <= s <= 1 for (s,) in by_id(toxicity.score_toxicity(odd, model), "score").values())
    assert len(toxicity.train_toxicity(docs, labels.limit(0)).features) == 0


def test_vocabulary_is_an_argument():
    assert vocabulary_file("/some/folder") == os.path.join("/some/folder", "byte_bpe_50k.json")
