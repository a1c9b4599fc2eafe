"""Text operators against plain Python on small invented rows, odd ones included."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import (chunk_table, components, exact_dedup, jaccard_join, license_scan, packing, personal_data,
                          piece_codec, quality_classifier, quality_rules, sharding, token_counts)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, kept string, score string"
WORDS = "alpha Beta gamma, delta épsilon zeta eta theta iota kappa lambda. mu nu xi omikron pi rho sigma tau 中文 &&& 12".split()


def documents(spark, texts, start=0):
    """Rows with null fields, a repeated row and extra columns whose names operators use themselves."""
    rows = [(start + i, t, None if i % 7 == 3 else "en", None if i % 5 == 2 else "web", None, "x", "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, a very long text, repetition, white space, empty and null texts."""
    rnd = random.Random(5)
    prose = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 120))) for _ in range(60)]
    base = [f"w{i}" for i in range(140)]
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base)) for k in range(0, 140, 9)]
    far = [" ".join(w if i % 12 != k else f"new{k}x{i}" for i, w in enumerate(base)) for k in range(6)]
    lines = "\n".join(["one line here", "another line", "one line here", "  ", ""])
    return [*prose, *prose[:20], *near, *far, " ".join(base), lines, None, "", " ", "\n", "word", "WORD", "a b c", "A b C",
            " ".join(rnd.choices(WORDS, k=9000)), "spam " * 80, "tail\n", "\ttabs\tand  spaces "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return chunk_table.tokenizer_bytes(name)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_every_operator_takes_an_empty_table(spark, empty):
    model = tokenizer("piece_bpe_32k.model")
    neutral = quality_classifier.fit_quality(empty, spark.createDataFrame([], "doc_id bigint, quality int"))
    for result in (sharding.shuffled_shards(empty), exact_dedup.exact_copies(empty), quality_rules.quality_rules(empty),
                   jaccard_join.similar_documents(empty), personal_data.personal_data(empty), license_scan.license_notices(empty),
                   packing.packed_documents(empty, tokenizer("word_bpe_49k.json")), piece_codec.piece_round_trip(empty, model),
                   quality_classifier.quality_scores(empty, neutral)):
        assert result.count() == 0


def test_shards_are_equal_reproducible_and_gapless(docs, texts):
    rows = sharding.shuffled_shards(docs, 5).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    again = sharding.shuffled_shards(docs.repartition(7), 5).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


@pytest.mark.parametrize("width", [1, 16])
def test_exact_copies(docs, texts, width):
    """Identifiers of one byte clash, so they must be widened before the groups are right."""
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for r in exact_dedup.exact_copies(docs, width).collect():
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_of_repeated_rows_is_kept(docs, texts):
    kept = exact_dedup.exact_copies(docs.unionAll(docs)).where("kept")
    assert kept.count() == kept.select("doc_id").distinct().count() == len({t or "" for t in texts})


def test_chunks_join_to_the_text(docs):
    assert docs.where("text <> array_join(regexp_extract_all(text, '" + exact_dedup.CHUNK.replace("\\", "\\\\") + "', 0), '')").count() == 0


def test_quality_measures(docs, texts):
    for r in quality_rules.quality_rules(docs).collect():
        text, words = texts[r.doc_id] or "", split(texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if split(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.kept and r.base_failed)


def test_quality_limits_follow_the_group(spark):
    """Signs are usual in the invented source `code` and unheard of in `news`; only there they are outliers."""
    rnd = random.Random(1)
    plain = [" ".join(f"w{rnd.randint(0, 999)}" for _ in range(100)) for _ in range(400)]
    signs = [" ".join(f"w{rnd.randint(0, 999)} {'#' * rnd.randint(1, 4)}" for _ in range(100)) for _ in range(301)]
    rows = [(i, t, "en", "news" if i < 400 or i == 700 else "code") for i, t in enumerate(plain + signs)]
    kept = {r.doc_id for r in quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(700))


def test_quality_limits_hardly_move_with_one_more_document(spark):
    """An invented source of 99 and of 100 documents in a language whose others have no signs."""
    def limit(n):
        rows = [("en", "news", 0.0)] * 300 + [("en", "code", 0.1 + 0.001 * (i % 10)) for i in range(n)]
        shares = spark.createDataFrame(rows, "lang string, source string, share double")
        limits = quality_rules.adaptive_limits(shares.select("lang", "source", *[F.col("share").alias(m) for m in quality_rules.MEASURES]))
        return limits.where("source = 'code'").first()["max_symbol_share"]

    assert abs(limit(99) - limit(100)) < 0.01 * limit(100)


def linked_groups(texts, n, percent):
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("n, percent", [(4, 85), (2, 60)])
def test_similar_documents(docs, texts, n, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, n, percent).collect()}
    assert found == linked_groups(texts, n, percent)


def test_similar_sets_always_share_an_index_key():
    """Whatever n-grams count as frequent, also all of them or none."""
    rnd = np.random.default_rng(3)
    for _ in range(4000):
        size, percent = int(rnd.integers(1, 80)), int(rnd.choice([60, 80, 85, 95]))
        x = rnd.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)
        changed = rnd.random(size) < rnd.choice([0.02, 0.08, 0.15])
        y = np.concatenate([x[~changed], rnd.integers(0, 2**63, int(rnd.integers(0, changed.sum() + 2)), dtype=np.uint64)])
        x, y = np.unique(x), np.unique(y)
        shared = len(np.intersect1d(x, y))
        if np.array_equal(x, y) or not len(y) or 100 * shared < percent * (len(x) + len(y) - shared):
            continue
        bits = (rnd.random((1 << jaccard_join.COUNTER_BITS) >> 3) < rnd.choice([0, 0.5, 1])).astype(np.uint8) * np.uint8(rnd.choice([255, 170]))
        assert np.intersect1d(jaccard_join.index_keys(x, bits, percent), jaccard_join.index_keys(y, bits, percent)).size


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(100, 102), (102, 101), (7, 7)], "a int, b int")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 5 for i in range(6, 61)}, 101: 100, 102: 100}


#: Invented personal data, plain and disguised, with the texts that must be found.
PERSONAL = [
    ("mail jo.doe@example.org, now", [("email", "jo.doe@example.org")]),
    ("jane at example dot com", [("email", "jane at example dot com")]),
    ("x jane(at)example.org", [("email", "jane(at)example.org")]),
    ("from １９２.１６８.０.１ on", [("ip", "１９２.１６８.０.１")]),
    ("call plus one nine eight eight five five five two four eight five ok", [("phone", "plus one nine eight eight five five five two four eight five")]),
    ("card 4565 4101 2566 7261.", [("card", "4565 4101 2566 7261")]),
    ("We met at noon. The dot is red, look at example.com, 300.1.1.1", []),
    (None, []), ("", []),
    ("host one nine two dot one six eight dot zero dot one", [("ip", "one nine two dot one six eight dot zero dot one")]),
    ("call +49 one seven six 555 1234 now", [("phone", "+49 one seven six 555 1234")]),
    ("port one 192 dot 168 dot 0 dot 1", [("ip", "192 dot 168 dot 0 dot 1")]),
    ("from 192.168.zero.one on", [("ip", "192.168.zero.one")]),
    ("one or two, three (four) plus five", []),
    ("ask john dot doe at gmail.com today", [("email", "john dot doe at gmail.com")]),
    ("jane at mail.example dot com", [("email", "jane at mail.example dot com")]),
    ("or jane @ example . com maybe", [("email", "jane @ example . com")]),
    ("to jane&#64;example.com and x", [("email", "jane&#64;example.com")]),
    ("𝐣ane@example.com", [("email", "𝐣ane@example.com"), ("email", "ane@example.com")]),
    ("Meet @ noon. The bus is @ 9. Then look at the dot at home & see at www.example.org, fish &amp; chips", []),
]


def test_personal_data_spans_refer_to_the_source(spark):
    docs = documents(spark, [t for t, _ in PERSONAL])
    for r in personal_data.personal_data(docs).collect():
        text, expected = PERSONAL[r.doc_id]
        assert [(s.kind, text[s.start:s.end]) for s in r.spans] == expected
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "mail <EMAIL>, now" and masked[6] == PERSONAL[6][0] and masked[7] is None


def test_long_white_space_costs_no_time():
    start = time.process_time()
    assert len(personal_data.find_spans("a dot b at c dot org" + " " * 1_000_000 + "x")[1]) == 1
    assert personal_data.find_spans("one @ (" + "\t" * 1_000_000 + "+1 " + " " * 1_000_000)[1] == []
    assert time.process_time() - start < 3


def test_plain_cards_and_phones_equal_plain_patterns():
    rnd = random.Random(8)
    for _ in range(20000):
        text = "".join(rnd.choices("0123456789945  -+().x", k=rnd.randint(8, 60)))
        expected = []
        for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c.isdigit()]
                doubled = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
                if low <= len(digits) <= high and (kind == "phone" or doubled % 10 == 0):
                    expected.append((kind, *m.span()))
        assert [s for s in personal_data.plain_spans(text) if s[0] in ("card", "phone")] == expected


def test_plain_identifiers_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rnd = random.Random(2)
    for _ in range(20000):
        text = "".join(rnd.choices("aab1129...@@_-  +x%é", k=rnd.randint(1, 50)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if k == "email" or max(map(int, m[0].split("."))) < 256]
        assert [s for s in personal_data.plain_spans(text) if s[0] in patterns] == expected


def test_license_notices(spark):
    docs = documents(spark, [
        "CC-BY cc by", "All rights, reserved!", "the GNU General Public License", "cc", None, "rights reserved all", "by cc by",
        "Permission is hereby granted, free of charge, to any person who obtains a copy of this software and associated documentation files"])
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.license_notices(docs).collect()}
    assert found == {0: (2, 0, 2, "cc-by", "cc-by"), 1: (1, 0, 0, "reserved", "reserved"), 2: (1, 2, 2, "gpl", "gpl"), 3: (0, None, None, "", ""),
                     4: (0, None, None, "", ""), 5: (0, None, None, "", ""), 6: (1, 1, 1, "cc-by", "cc-by"), 7: (0, None, None, "", "mit")}


def test_license_passages_from_any_part(spark):
    """Parts of whole licenses, also with changed or shuffled words."""
    def part(name, start, end):
        return " ".join((license_scan.LICENSES / f"{name}.txt").read_text().split()[start:end])

    warranty = part("mit", 102, 160)
    changed = " ".join("changed" if i % 12 == 6 else w for i, w in enumerate(part("gpl-3", 3000, 3200).split()))
    mixed = warranty.split()
    random.Random(1).shuffle(mixed)
    rows = [("Some prose before. " + warranty, "mit"), (part("bsd-3", 130, 200), "bsd"), (changed, "gpl"), (" ".join(mixed), ""),
            (part("apache-2.0", 700, 800), "apache"), (part("mpl-2.0", 1000, 1100), "mpl"), (part("mit", 0, 170), "mit")]
    found = license_scan.license_notices(documents(spark, [text for text, _ in rows])).collect()
    assert {r.doc_id: r.labels for r in found} == {i: label for i, (_, label) in enumerate(rows)}


def test_scattered_word_pairs_are_no_license_notice(spark):
    """All pairs of a notice in their order, each three words further off than the one before."""
    words = next(iter(n for n in license_scan.NOTICES if n.startswith("redistribution"))).split()
    scattered = " ".join(f"{x} {y} other text" for x, y in zip(words, words[1:]))
    found = license_scan.license_notices(documents(spark, [scattered, " ".join(words)])).collect()
    assert {r.doc_id: r.labels for r in found} == {0: "", 1: "bsd"}


def test_license_notices_belong_to_rows(spark):
    """Invented rows without an id or with a shared one."""
    rows = [(None, "all rights reserved"), (None, "nothing"), (1, "cc by"), (1, "nothing")]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.labels, r.n_base) for r in found) == [(0, "", 0), (0, "reserved", 1), (1, "", 0), (1, "cc-by", 1)]


def test_groups_are_compared_by_one_pair_for_each_key(spark):
    met = spark.createDataFrame([(key, node) for key in range(3) for node in range(40)], "key bigint, node bigint")
    groups = spark.createDataFrame([(node, node // 20 * 20) for node in range(40)], "node bigint, component bigint")
    sketches = spark.createDataFrame([(node, 50, [0] * jaccard_join.PARITY_WORDS) for node in range(40)], "node bigint, size bigint, parity array<bigint>")
    pairs = jaccard_join.group_pairs(met, groups, sketches, 80).collect()
    assert 1 <= len(pairs) <= 3 and all(r.a < 20 <= r.b for r in pairs)


def strange_texts():
    """Invented strings of characters that tokenizers treat specially."""
    rnd = random.Random(1)
    parts = [*"abzAZ019'  \n\t.,!▁éÉßñ«µ²½\xa0\x85\x1c\x00İΣσς中😀ﬁ", "'s", "'LL", "<|endoftext|>", "<s>", "<0x0A>", "é"]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 25))) for _ in range(5000)] + ["", " ", "  ", "▁", "a" * 500]


def test_chunk_tables_equal_the_libraries(texts):
    import sentencepiece
    import tokenizers

    strings = strange_texts() + [t or "" for t in texts]
    model, words = tokenizer("piece_bpe_32k.model"), tokenizer("word_bpe_49k.json")
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(strings)
    assert chunk_table.sentencepiece_table(model).ids(strings) == [chunk_table.packed(i) for i in expected]
    expected = tokenizers.Tokenizer.from_buffer(words).encode_batch(strings, add_special_tokens=False)
    assert chunk_table.word_bpe_table(words).ids(strings) == [chunk_table.packed(e.ids) for e in expected]


def test_a_word_is_encoded_once_whatever_stands_around_it():
    table = chunk_table.word_bpe_table.__wrapped__(tokenizer("word_bpe_49k.json"))
    table.ids(["Word, WORD! (word)", "word\nword, 中word"])
    assert set(table.known.young) == {"word", ",", "!", "(", ")", "中word"}


def test_pieces_decode_to_the_text(docs, texts):
    rows = piece_codec.piece_round_trip(docs, tokenizer("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_token_counts_encode_only_what_the_cache_lacks(spark, docs, texts, tmp_path):
    import sentencepiece

    model, cache = tokenizer("piece_bpe_32k.model"), str(tmp_path / "counts")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = {i: (len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(texts)}
    for _ in range(2):
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, model, cache).collect()}
        assert found == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_packing_keeps_every_token_once(docs, texts):
    import tokenizers

    model, size = tokenizer("word_bpe_49k.json"), 64
    library, pieces, room = tokenizers.Tokenizer.from_buffer(model), {}, {}
    for r in packing.packed_documents(docs, model, size).collect():
        ids = np.frombuffer(r.ids, np.uint32).tolist()
        assert len(ids) == r.length
        pieces.setdefault(r.doc_id, []).append((r.start, ids))
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts):
        assert sum((ids for _, ids in sorted(pieces[i])), []) == library.encode(t or "", add_special_tokens=False).ids + [1]
    for places in room.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= size
    assert set(room) == set(range(len(room)))
    assert len(room) * size < 1.05 * sum(n for places in room.values() for _, n in places) + size


def test_closest_filling_equals_trying_all():
    from itertools import product

    rnd = random.Random(4)
    for _ in range(300):
        counts, capacity = {rnd.randint(1, 20): rnd.randint(1, 3) for _ in range(4)}, rnd.randint(0, 40)
        used = packing.closest_filling(counts, capacity)
        best = max(s for n in product(*[range(c + 1) for c in counts.values()]) if (s := sum(k * v for k, v in zip(counts, n))) <= capacity)
        assert sum(k * n for k, n in used.items()) == best and all(counts[k] >= n for k, n in used.items())


def test_classifier_on_held_out_documents(spark):
    """Tells invented shouting from invented prose that it wasn't trained on; no label is needed for scoring."""
    rnd = random.Random(6)
    rows = []
    for i in range(300):
        text = " ".join(f"{rnd.choice(WORDS)}{rnd.choice('aeiou')}" for _ in range(rnd.randint(20, 80)))
        rows.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, int(i % 4 > 0)))
    all_docs = spark.createDataFrame(rows + [(300, None, None), (301, "", None)], "doc_id int, text string, quality int")
    labels = all_docs.select("doc_id", "quality").where("doc_id < 200")
    model = quality_classifier.fit_quality(all_docs.drop("quality"), labels)
    scores = {r.doc_id: r.score for r in quality_classifier.quality_scores(all_docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in rows[200:]]) > 0.95
    assert scores[300] == scores[301] and 0 <= scores[300] <= 1


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    assert docs.join(good, "doc_id", "left_semi").join(kept, "doc_id", "left_anti").count() <= 2
    once = corpus_pipeline.keep_distinct(spark, docs, folder)
    assert once.columns == docs.columns and once.count() == docs.selectExpr("coalesce(text, '')").distinct().count()


def test_pipeline_stages_decide_by_row(spark):
    """Invented rows that repeat with the same id or have none; a decision on one must not bring back another."""
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    words = [f"w{i}" for i in range(100)]
    near, other = " ".join([*words[:-1], "changed"]), " ".join(f"v{i}" for i in range(100))
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, near), (None, near), (None, other), (None, other), (None, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")

    def found(stage, docs):
        return Counter((r.doc_id, r.text) for r in stage(spark, docs, folder).collect())

    assert found(corpus_pipeline.keep_distinct, docs) == Counter([rows[0], rows[2], rows[4], rows[7]])
    assert found(corpus_pipeline.keep_unlike, docs) == Counter([rows[0], rows[4], rows[6], rows[7]])

    labelled = (spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"))
    without_id = labelled.selectExpr("if(doc_id % 2 = 0, null, doc_id) AS doc_id", "text", "quality")
    kept = corpus_pipeline.keep_good(spark, without_id, folder).where("doc_id IS NULL")
    assert kept.where("quality = 1").count() > 0 and kept.where("quality = 0").count() <= 2


def test_exact_license_phrases_against_plain_search(spark):
    """Invented texts made of the phrases' own words, so that many places match and many almost do."""
    rnd = random.Random(8)
    parts = ["cc", "BY", "General", "public", "license", "all", "rights", "reserved", "é", "7"]
    texts = ["".join(rnd.choice(parts) + rnd.choice([" ", " ", "-", ".\n"]) for _ in range(rnd.choice([3, 40, 3000]))) for _ in range(40)]
    found = {r.doc_id: r for r in license_scan.license_notices(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
