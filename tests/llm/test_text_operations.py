"""Text operations against plain versions of the same rules. All texts and URLs here are made up for the tests."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillbook.llm import (
    jaccard_join, language_id, mixing, packing, piece_encoder, quality_model, quality_rules, queries, token_counts, token_files,
    url_filter, winnowing)
from tillbook.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, offset long, size long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(rng, n):
    return " ".join("".join(rng.choices("aeioustrn", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Null, empty and blank texts, repeated and tied rows, near copies, a very long text, columns with clashing names."""
    rng = random.Random(3)
    base = _text(rng, 120)
    texts = [None, "", " \n\t", "!!! ###", "a", base, base, base + " end", base.replace(" ", "\n", 2), _text(rng, 30_000),
             "x y z w v " * 30, "eins\nzwei drei\neins\n \nfünf Σας İ é \x1c <|endoftext|>"] + [_text(rng, 60) for _ in range(20)]
    out = [(i, t, None if i % 7 == 0 else "ab"[i % 2], None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 0.5, 1, 2) for i, t in enumerate(texts)]
    return [*out, out[6]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_encoder_gives_the_librarys_ids(name, rows):
    coder = piece_encoder.PieceEncoder(queries.tokenizer_path(name))
    library = Tokenizer.from_file(queries.tokenizer_path(name))
    odd = ["a  b", " a", "a ", "a \n b\n", "don't 'S", "中文 ½² 12a_3", "a b​c", "x  <|endoftext|> y", "a\x00 b", "l'été D'ÉTÉ"]
    rng, signs = random.Random(8), [*"ab é's1½中\n\t \x0b\x85\xa0\u3000   .,\x00\x1c", "<|endoftext|>", " the"]
    odd += ["".join(rng.choices(signs, k=rng.randint(1, 25))) for _ in range(5000)]  # made-up texts, many with runs of white space
    for text in [*odd, *(r[1] for r in rows if r[1])]:
        assert np.frombuffer(coder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(docs, rows, empty):
    path = queries.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = sorted(map(tuple, token_files.read_token_files(token_files.write_token_files(docs, path, 2)).collect()))
    at = 0
    for (doc_id, text, *_), (found, start, n, ids) in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found, start, n, np.frombuffer(ids, "<u4").tolist()) == (doc_id, at, len(expected), expected)
        at += n
    assert token_files.read_token_files(token_files.write_token_files(empty, path, 2)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_and_random_access(bits, tmp_path):
    ids = np.random.default_rng(0).integers(0, 1 << bits, 150_001, np.uint64).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()
    token_files.write_file(f"file://{tmp_path}/x.tok", iter([(1, ids[:7].tobytes()), (2, ids[7:].tobytes())]), bits)
    file = token_files.TokenFile(f"file://{tmp_path}/x.tok")
    for a, b in ((0, 5), (65_530, 65_540), (140_000, 150_001), (9, 9)):
        assert (file.ids(a, b) == ids[a:b]).all()


def test_token_counts_equal_the_library(docs, rows, empty):
    path = queries.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {r[0]: len(library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_places_every_id_once(docs, rows, empty):
    path = queries.tokenizer_path("byte_bpe_50k.json")
    spans = packing.pack_documents(docs, path, 1, 64).collect()
    library, sequences, whole = Tokenizer.from_file(path), {}, {}
    for s in spans:
        sequences.setdefault(s["sequence_id"], []).append((s["offset"], s["length"]))
        whole.setdefault(s["doc_id"], []).append(s)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        copies = sum(r[0] == doc_id for r in rows)
        assert sum(s["length"] for s in whole[doc_id]) == copies * len(ids)
        for s in whole[doc_id]:
            assert s["ids_crc32"] == zlib.crc32(ids[s["start"]:s["start"] + s["length"]].tobytes())
    assert sum(s["length"] for s in spans) > 0.95 * 64 * len(sequences)
    assert packing.pack_documents(empty, path, 1, 64).count() == 0


def test_text_statistics_equal_a_plain_count(docs, rows):
    def plain(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, r in enumerate(runs) if len(runs) < 5000 and runs.count(r) > 1 for k in range(5)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(twice)

    got = {r[0]: tuple(r[1:]) for r in quality_rules.with_text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {r[0]: plain(r[1]) for r in rows}


def test_rule_order_does_not_change_what_is_kept(docs, empty):
    rules = quality_rules.production_rules()
    best = quality_rules.ordered(docs, rules)
    assert sorted(r.name for r in best) == sorted(r.name for r in rules)
    kept = [docs.where(quality_rules.first_failed(r).isNull()).count() for r in (rules, best, rules[::-1])]
    assert len(set(kept)) == 1 and 0 < kept[0] < docs.count()
    assert quality_rules.ordered(empty, rules) == rules


def test_mix_meets_its_targets_and_repeats_nothing_too_often(spark, docs, empty):
    rng = random.Random(5)
    many = spark.createDataFrame([(i, _text(rng, 300), "abcde"[min(4, i % 9)]) for i in range(600)], "doc_id long, text string, source string")
    spans, laid = mixing.mix(many)
    taken = spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    by_source = laid.join(taken, "doc_id", "left").join(many.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("most")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.03 * r["target"] and r["most"] <= 3 for r in by_source)
    assert abs(sum(r["target"] for r in by_source) - 180_000) < 1
    assert sorted(map(tuple, mixing.mix(many)[0].collect())) == sorted(map(tuple, spans.collect()))
    places = spans.groupBy("shard", "slot", "offset").count()
    assert places.agg(F.max("count")).first()[0] == 1
    assert mixing.mix(empty)[0].count() == 0 and mixing.mix(docs)[1].count() == docs.count()


def test_mixed_documents_hold_the_words_taken(docs, rows):
    texts = {r[0]: r[1] for r in rows}
    for r in mixing.mixed_documents(docs).collect():
        assert set(WORD.findall(r["text"])) <= set(WORD.findall(texts[r["doc_id"]])) and r["n_chars"] == len(r["text"])


def test_mixed_parts_that_were_not_neighbours_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 8)
    rows = [(i, " ".join(f"{i}_{k}" for k in range(150 + i)), "ab"[i % 2]) for i in range(60)]
    holes = 0
    for r in mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        for part in r["text"].split("\n\n"):
            places = [int(w.split("_")[1]) for w in part.split()]
            assert places == list(range(places[0], places[0] + len(places)))
            holes += places[0] > 0
    assert holes


def test_mixing_a_long_text_takes_time_in_proportion(spark):
    def seconds(n):
        frame = spark.createDataFrame([(0, "word " * n, "a"), (1, "other " * 50, "b")], "doc_id long, text string, source string")
        began = time.perf_counter()
        assert mixing.mixed_documents(frame).agg(F.sum(F.length("text"))).first()[0] > 0
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(800_000) < 6 * seconds(200_000) + 2


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, empty, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)  # so that the large group is cut into blocks
    rng = random.Random(9)
    base, texts = _text(rng, 200).split(), [None, "", "a b", "a b", "a b c"]
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(200)] = "new" + str(rng.randrange(99))
        texts.append(" ".join(words))
    texts += [_text(rng, 80) for _ in range(30)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := WORD.findall(t or "")) else None for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)]
    least = list(range(len(texts)))
    while (now := [min([least[i], *(least[j] for j in near[i])]) for i in least and range(len(texts))]) != least:
        least = now
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.similar_documents(frame).collect()}
    assert got == {i: (least[i], len(near[i])) for i in range(len(texts))}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_near_duplicates_at_a_lower_threshold(spark):
    assert jaccard_join.bands_for(0.8) == (18, 4)
    rng, texts = random.Random(3), []
    for k in range(40):
        words = [f"w{k}x{rng.randrange(10**6)}" for _ in range(130)]
        texts += [" ".join(words[:100]), " ".join(words[30:])]  # 66 of 126 runs of five words are in both
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.similar_documents(frame, 0.5).collect()}
    assert got == {i: (i - i % 2, 1) for i in range(80)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (None, 3)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)}


def test_fingerprints_choose_the_rightmost_least_hash_of_every_window():
    text = _text(random.Random(1), 300) + "abab" * 60
    for sample in (text, text[:99], text[:5], "a" * 200):
        gram = min(winnowing.GRAM, len(sample))
        hashes = winnowing.gram_hashes(np.frombuffer(sample.encode("utf-32-le"), np.uint32), gram)
        assert len(hashes) == len(sample) - gram + 1
        size = winnowing.WINDOW if len(hashes) > 2 * winnowing.WINDOW else 1  # short texts keep every hash
        plain = {max(range(i, i + size), key=lambda k: (-int(hashes[k]), k)) for i in range(len(hashes) - size + 1)}
        places, own = winnowing.fingerprint(sample)
        assert places.tolist() == sorted(plain) and (own == hashes[places]).all()
    assert winnowing.fingerprint(None)[0].size == 0


def test_fingerprints_of_short_texts_show_what_they_share():
    rng = random.Random(4)
    for n in range(24, 150, 3):
        text, other = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n)) for _ in range(2))
        kept = n - n // 3
        own, edited, foreign = (winnowing.fingerprint(t)[1] for t in (text, text[:kept] + other[kept:], other))
        assert winnowing.likeness(own, edited) > 0.1 and winnowing.likeness(own, foreign) == 0


def test_next_documents_follow_by_descending_id(spark):
    from tillbook.llm.shared import map_with_next
    frame = spark.createDataFrame([(i * 3, f"t{i}") for i in range(50)], "doc_id long, text string").repartition(7)
    got = {r[0]: r[1] for r in map_with_next(frame, lambda rows: ((i, n) for i, _, n in rows), "doc_id long, following string").collect()}
    assert got == {i * 3: f"t{(i - 1) % 50}" for i in range(50)}


def test_url_rules_and_words(spark):
    urls = ["http://a.example.com/en/1", "https://WWW.Example.com/en/2?x", "http://notcom/", "x", None, "http://y.net/es/", "http://example.com",
            "http://freecasinobets.example.org/win", "http://quietgarden.example.org/plants"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
           url_filter.judge(pages, queries.URL_RULES, url_filter.learn(pages)).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block") and got[1] == ("www.example.com", "/en/2", "www.example.com/en/", "allow")
    assert got[2][2] is None and got[3][:3] == got[4][:3] == ("", "", None) and got[5][2:] == ("net/es/", "block") and got[6][1:3] == ("", None)
    assert got[7][3] == "block" and got[8][3] == "allow"


def test_url_words_count_however_many_others_there_are(spark):
    letters = "bcdfghjklm"
    others = "/".join("".join(letters[int(d)] for d in f"{i:05}") for i in range(60_000))
    urls = [f"http://quiet.example.org/{others}/{others}/{others}", *["http://gibbet.example.org/"] * 2, *["http://poker.example.org/"] * 2,
            *["http://quiet.example.org/"] * 10]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge(pages, {}, url_filter.learn(pages)).collect()}
    assert got[1] == "allow" and got[3] == "block"


def test_url_words_of_many_topics_are_unwanted(spark):
    hosts = ["cheap-pills.example.org", "ads-track.example.net", "quietgarden.example.org", "betterroads.example.net"]
    pages = spark.createDataFrame([(i, f"http://{hosts[i % 4]}/en/{i}") for i in range(40)], "page_id long, url string")
    got = {r["host"]: r["verdict"] for r in url_filter.judge(pages, {}, url_filter.learn(pages)).collect()}
    assert got == dict(zip(hosts, ["block", "block", "allow", "allow"]))


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    found = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    found = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95


def test_models_take_odd_rows_and_empty_tables(spark, docs, empty):
    profiles = language_id.learn_profiles(docs)
    found = {r["doc_id"]: r for r in language_id.identify(docs, profiles).collect()}
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in range(4)) and found[5]["lang_pred"] in "ab"
    assert language_id.identify(docs, language_id.learn_profiles(empty)).where("lang_pred != 'und'").count() == 0
    net = quality_model.train(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_model.score(docs, net).where("score between 0 and 1").count() == docs.count()


def test_quality_is_neutral_when_no_label_matches(spark, docs):
    for labels in ([], [(-1, 0), (-2, 1), (-3, 0)]):
        net = quality_model.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert quality_model.score(docs, net).where("score = 0.5 and predicted = 1").count() == docs.count()


def test_pipeline_stages_keep_the_columns(spark, docs, sf0001):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == docs.columns
    assert kept.select("doc_id").distinct().count() == kept.count()
