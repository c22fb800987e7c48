"""Corpus operators against brute force, on small made-up texts with nulls, repeats and odd characters."""

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabmart.llm import exact_duplicates, language_model, merge_replay, near_duplicates, packing, pii, repeated_spans
from cabmart.llm import token_counts, toxicity, vector_links
from cabmart.llm.common import components, removed_steps, stored
from cabmart.llm.suffixes import longest_matches, suffix_array
from cabmart.llm.words import word_hashes

random.seed(5)
VOCABULARY = [f"{a}{b}{c}" for a in "btksm" for b in "aeiou" for c in ("n", "r", "st", "ndle")]


def prose(words):
    return " ".join(random.choices(VOCABULARY, k=words))


BASE, PASSAGE = prose(300), prose(60)
EDITED = BASE.split()
EDITED[100] = EDITED[200] = "changed"
TEXTS = [
    None, "", " ", "Don't  stop\t<|endoftext|> it's 42nd's!!", "naıve İstanbul é ΣΣ 你好 \U0001f600 x",
    BASE, BASE.replace(" ", " \n "), " ".join(EDITED), prose(200) + PASSAGE + prose(10), PASSAGE + " " + prose(150), "and " * 300, "x" * 5000,
]
IDS = list(range(3, 3 + len(TEXTS)))
WHOLE = {i: t or "" for i, t in zip(IDS, TEXTS)}


@pytest.fixture(scope="module")
def docs(spark):
    # Columns whose names the operators use themselves must not disturb them.
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", i, "other") for i, t in zip(IDS, TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int, key string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for i, r in by_id(token_counts.token_counts(docs, vocabulary("byte_bpe_50k.json"))).items():
        tokens = len(library.encode(WHOLE[i], add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(WHOLE[i].encode()), tokens, tokens > 512)


def test_merge_replay_matches_the_library_and_decodes(spark, docs):
    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("made-up", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    decode = merge_replay.decoder(spark, path)
    for i, r in by_id(merge_replay.encode(docs, path).withColumn("back", decode("ids"))).items():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(WHOLE[i])
        assert bytes(r["back"]).decode() == WHOLE[i]


@pytest.mark.parametrize("shares", [None, {"s0": 0.7, "s1": 0.1}])
def test_packing_places_every_token_once(docs, shares):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = packing.pack(docs, vocabulary("word_bpe_49k.json"), length=128, window=512, shares=shares).collect()
    whole = {i: library.encode(t, add_special_tokens=False).ids + [1] for i, t in WHOLE.items()}
    found = {i: [] for i in whole}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(found[p["doc_id"]])
        found[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert found == whole
    places = sorted((p["sequence_id"] * 128 + p["offset"], p["length"]) for p in pieces)
    assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
    assert all(p["offset"] + p["length"] <= 128 for p in pieces)


def test_packing_leaves_no_encoder_in_the_workers(spark, docs):
    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(len, packing._KNOWN.values()))])], ["pieces"])

    packing.pack(docs, vocabulary("word_bpe_49k.json")).count()
    workers = spark.range(0, 16, 1, 16).mapInArrow(remembered, "pieces long")
    assert {r["pieces"] for r in workers.collect()} == {0}


def test_exact_duplicates_group_equal_texts(docs):
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in WHOLE.items()}
    for i, r in by_id(exact_duplicates.exact_duplicates(docs)).items():
        group = [j for j, t in same.items() if t == same[i]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(group), len(group), i == min(group))


def test_texts_are_hashed_and_picked_by_one_python_worker(docs):
    plan = exact_duplicates.exact_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_fingerprints_of_parts_combine():
    data = np.random.default_rng(1).integers(0, 256, 20_000, np.uint8)
    parts = exact_duplicates.fingerprint(data[:7_001]), exact_duplicates.fingerprint(data[7_001:])
    assert exact_duplicates.combine(*parts, len(data) - 7_001) == exact_duplicates.fingerprint(data)


def test_near_duplicates_join_edited_copies_only(docs):
    groups = {i: r["group_id"] for i, r in by_id(near_duplicates.near_duplicates(docs)).items()}
    first = IDS[TEXTS.index(BASE)]
    assert groups == {i: first if first <= i <= first + 2 else i for i in IDS}


def test_near_duplicates_join_copies_that_only_resemble_their_original(spark):
    # Made-up edits: each copy is near the original, which comes last, but not near another copy.
    original, rng = prose(300).split(), random.Random(6)
    texts = []
    for i in range(60):
        copy = list(original)
        for part in range(5):
            copy[part * 60 + rng.randrange(5, 55)] = f"edit{i}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(original)])), "doc_id long, text string")
    assert {r["group_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_near_duplicates_match_all_pairs_whatever_the_rounds(spark, monkeypatch):
    # Made-up edits: chains of copies, each near the one before, beside unrelated texts.
    monkeypatch.setattr(near_duplicates, "PARTNERS", 2)
    monkeypatch.setattr(near_duplicates, "WIDER", 3)
    rng, texts = random.Random(8), [prose(150) for _ in range(10)]
    for _ in range(5):
        words = prose(200).split()
        for _ in range(30):
            for _ in range(2):
                words[rng.randrange(200)] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    grams = [near_duplicates.shingles(word_hashes(pa.array([t]))[0]) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.similar(grams[i], grams[j], 0.8):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["group_id"] for i in range(len(texts))] == group and len(set(group)) < 40


def test_bitmaps_rule_out_copies_that_are_just_too_far_apart():
    # Made-up edits: any two copies differ in four places, one more than near copies of this length may.
    original, rng = prose(150).split(), random.Random(9)
    grams = []
    for i in range(100):
        copy = list(original)
        for half in range(2):
            copy[half * 75 + rng.randrange(5, 70)] = f"edit{i}"
        grams.append(near_duplicates.shingles(word_hashes(pa.array([" ".join(copy)]))[0]))
    grams.append(grams[0][:-1])  # and one that is near the first
    rows = [{"id": i, "size": len(g), "component": i, "bits": near_duplicates.marked(near_duplicates.labelled(g)).tobytes()} for i, g in enumerate(grams)]
    texts = pa.array(rows)
    found = set(zip(*(x.tolist() for x in near_duplicates.possible(texts, texts, 0.8))))
    near = {(i, j) for i, a in enumerate(grams) for j, b in enumerate(grams) if i != j and near_duplicates.similar(a, b, 0.8)}
    assert (0, 100) in near and near <= found and len(found - near) < 500
    pairs = pa.RecordBatch.from_arrays([texts.take([i for i in range(101) for _ in range(101)]), texts.take([*range(101)] * 101)], ["left", "right"])
    likely = np.flatnonzero(near_duplicates.likely(pairs, 0.8))
    assert near <= {(i // 101, i % 101) for i in likely.tolist()} and len(likely) < len(near) + 101 + 500


def test_near_duplicates_join_a_text_that_repeats_itself_with_one_that_does_not(spark):
    text, sentence = prose(300), prose(8)
    docs = spark.createDataFrame([(1, f"{sentence} {text} {sentence}"), (2, f"{sentence} {text}")], "doc_id long, text string")
    assert {r["group_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {1}


def test_alignment_counts_the_longest_common_subsequence():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (rng.integers(0, 5, rng.integers(1, 25)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert near_duplicates.aligned(a, b, 50) == best[-1, -1]


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(200):
        text = np.append(rng.integers(1, rng.integers(2, 5), rng.integers(1, 40)), 0).astype(np.uint16)
        suffixes = [text[i:].tolist() for i in range(len(text))]
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
        shared = [max(len(os.path.commonprefix([a, b])) for j, b in enumerate(suffixes) if j != i) for i, a in enumerate(suffixes)]
        assert longest_matches(text, order).tolist() == shared


def test_repeated_passages_are_removed(docs):
    data = {i: t.encode() for i, t in WHOLE.items()}
    count = Counter(t[i : i + 200] for t in data.values() for i in range(len(t) - 199))
    for i, r in by_id(repeated_spans.repeated_spans(docs)).items():
        covered = np.zeros(len(data[i]), bool)
        for at in range(len(data[i]) - 199):
            covered[at : at + 200] |= count[data[i][at : at + 200]] > 1
        assert bytes(r["kept"]) == np.frombuffer(data[i], np.uint8)[~covered].tobytes()
        assert len(r["spans"]) == int(np.count_nonzero(covered & ~np.append(False, covered[:-1])))


def test_language_model_scores_match_a_plain_count(docs, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK", 1000)  # several chunks and count tables
    words = [(i, re.findall(r"[0-9a-z_\x80-\U0010ffff]+", t.lower())) for i, t in [*WHOLE.items(), (5, PASSAGE), (None, "btn unheard")]]
    grams = [Counter(tuple(ws[i : i + n]) for n in (1, 2, 3) for i in range(len(ws) - n + 1)) for _, ws in words]
    everything, expected = sum(grams, Counter()), []
    for (doc_id, ws), own in zip(words, grams):
        total, others = sum(len(x) for _, x in words) - len(ws), everything - own
        score = 0.0
        for i in range(len(ws)):
            context = ws[max(0, i - 2) : i]
            while context and not others[*context, ws[i]]:
                context, score = context[1:], score + np.log(0.4)
            score += np.log((others[*context, ws[i]] or 0.4) / (others[tuple(context)] if context else total))
        expected.append((doc_id or 0, len(ws), pytest.approx(score, rel=1e-6)))
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(5, PASSAGE), (None, "btn unheard")], "doc_id long, text string"))
    rows = language_model.score(more).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["log_score"]) for r in rows) == sorted(expected, key=lambda x: x[:2])
    assert all((r["mean_log_score"] is None) == (r["n_words"] == 0) for r in rows)


def test_gibberish_is_less_usual_than_common_prose(spark):
    # Made-up words that no other text holds.
    texts = [prose(100) for _ in range(100)] + [" ".join(f"zq{i}x" for i in range(100))]
    scores = by_id(language_model.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert scores[100]["mean_log_score"] < min(scores[i]["mean_log_score"] for i in range(100)) - 1
    assert language_model.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_toxicity_learns_words_and_scores_unseen_texts(spark):
    # Made-up insults.
    rows = [(i, prose(40) + (" you glorp " if i % 3 == 0 else " ") + prose(40), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    scores = toxicity.toxicity(docs, toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))
    unseen = [r for r in scores.where("held_out and doc_id < 900").collect()]
    assert len(unseen) > 50 and np.mean([r["predicted"] == (r["doc_id"] % 3 == 0) for r in unseen]) > 0.95
    assert 0 <= scores.where("doc_id = 900").first()["score"] < 0.5


def test_personal_data_and_identifiers_found_by_context(spark):
    # Made-up addresses and numbers.
    texts = [f"{prose(5)} please call +1 555 010 {1000 + i} today" for i in range(30)]
    texts += ["please call 0555-0199 now", "a@b.co_d@e.fg 1.2.3.400 10.0.0.255", None, "4111 1111 1111 1111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: r for i, r in by_id(pii.find_pii(docs)).items()}
    spans = {i: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in r["spans"]] for i, r in found.items() if texts[i]}
    assert spans[30] == [("phone", "0555-0199")] and not found[30]["base"]
    assert spans[31] == [("email", "a@b.co"), ("email", "_d@e.fg"), ("ip", "10.0.0.255")]
    assert spans[33] == [("card", "4111 1111 1111 1111")] and found[32]["spans"] == []
    clean = by_id(pii.redact(docs))
    assert clean[30]["text"] == "please call [phone] now" and clean[32]["text"] is None


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    rows = [(i, (centres[i % 60 if i > 40 else 0] + 0.03 * rng.standard_normal(16)).tolist()) for i in range(300)]
    odd = [(500, None), (501, [0.0] * 16), (502, [None] + [1.0] * 15), (503, [float("nan")] * 16), (504, [1.0])]
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in vector_links.vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(300)] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


@pytest.mark.parametrize("spread", [0.0, 0.001])
def test_vector_links_join_groups_that_fill_each_others_lists(spark, spread):
    rng = np.random.default_rng(7)
    one, other = np.eye(16)[0], 0.97 * np.eye(16)[0] + (1 - 0.97**2) ** 0.5 * np.eye(16)[1]
    rows = [(i, ((one if i < 12 else other) + spread * rng.standard_normal(16)).tolist()) for i in range(24)]
    got = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(23, 0)}


def test_vector_audit_notices_rare_links_that_were_not_found(spark):
    units = np.random.default_rng(8).standard_normal((1000, 32))
    units[998:] = units[997]
    units /= np.linalg.norm(units, axis=1)[:, None]
    rows = spark.createDataFrame([(i, bytearray(u.tobytes())) for i, u in enumerate(units)], "id long, unit binary")
    none = spark.createDataFrame([], "id long, component long")
    assert vector_links._recall(rows, none, 0.95) == 0
    assert vector_links._recall(rows, spark.createDataFrame([(i, 997) for i in range(997, 1000)], none.schema), 0.95) == 1


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in components(links).collect()} == {1}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
def test_only_the_rows_that_are_copies_are_dropped(spark, stage):
    a, b, c, d = (prose(80) for _ in range(4))
    rows = [(1, a), (None, a), (None, b), (2, c), (2, a), (2, d), (None, b)]
    left = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (None, b), (2, c), (2, d)])


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
def test_dropping_copies_leaves_only_their_keys_on_disk(spark, stage):
    texts = [prose(80) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[3]])), "doc_id long, text string")
    with removed_steps(spark) as steps:
        assert stage(spark, docs, "").count() == 20
        assert sum(spark.read.parquet(step).count() for step in steps) == 1


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    model = toxicity.fit_model([np.zeros(0, np.int32)], np.array([0]), np.array([1.0]))
    results = [
        token_counts.token_counts(none, vocabulary("byte_bpe_50k.json")), packing.pack(none, vocabulary("word_bpe_49k.json")),
        exact_duplicates.exact_duplicates(none), near_duplicates.near_duplicates(none), repeated_spans.repeated_spans(none),
        language_model.score(none), toxicity.toxicity(none, model), pii.find_pii(none),
        vector_links.vector_links(none.selectExpr("doc_id as vec_id", "array(1.0D) as embedding")),
        merge_replay.encode(none, vocabulary("byte_bpe_multi_50k.tiktoken")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_steps_are_removed_but_for_results(spark):
    with removed_steps(spark) as steps:
        for name in ("step", "result"):
            kept = stored(spark.range(3), name)
        step, result = steps
        assert os.path.exists(step) and steps.pop() == result
    assert not os.path.exists(step) and kept.count() == 3


def test_counts_stay_compressed_until_they_are_read():
    counts = np.arange(100_000) % 7
    packed = language_model._packed(counts)
    assert len(packed) < 100_000 and (language_model._unpacked(packed) == counts).all()
    assert not len(language_model._unpacked(language_model._packed(counts[:0])))


def test_gaps_between_hashes_take_little_more_than_their_random_bytes():
    gaps = np.random.default_rng(3).exponential(2.0**35.6, 5_000).astype(np.int64)
    packed = language_model._packed(gaps)
    assert len(packed) < 4.8 * len(gaps) and (language_model._unpacked(packed) == gaps).all()
