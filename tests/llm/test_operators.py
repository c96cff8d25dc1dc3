"""Each text operator against a plain version of itself, with odd rows among the input.

All texts, conversations and addresses here are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
import sentencepiece

import corpus_pipeline
from barline.llm import (
    chats, exact_copies, jaccard_join, language, licenses, markov, mixing, pieces, quality, urls)
from barline.llm.components import connected_components

DOCS = "doc_id long, text string, source string, lang string, row string"
SYLLABLES = {"aa": "ka lo mi nu re so ti".split(), "bb": "sch pfe gru zwo kli dru vog".split()}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Plain, edited, repeated, empty and null texts; ids repeat and one is null."""
    rng = random.Random(3)
    rows = [(i, made_up(rng, "aa" if i % 3 else "bb", 120), f"s{i % 4}", "aa" if i % 3 else "bb", "x")
            for i in range(60)]
    for i in range(60, 100):
        words = rows[i % 7][1].split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = "edit" + str(rng.randrange(99))
        rows.append((i, " ".join(words), None if i % 2 else "s0", None, "x"))
    rows += [(200, None, "s1", "aa", None), (201, "", None, None, "x"), (202, "  \n\t ", "s1", "bb", "x"),
             (203, "one two", "s2", None, "x"), (204, "ONE two", "s2", None, "x"), (5, rows[5][1], "s1", "aa", "x"),
             (None, "no id here", "s1", None, "x"), (6, "same id, other text", "s9", None, "x"),
             (205, "a" * 70_000 + " end", "s2", None, "x"), (206, "a" * 70_000 + " End", "s2", None, "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_similar_texts_equal_all_pairs(docs, texts):
    sets = [shingles(t[1], 4) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    got = jaccard_join.similar_texts(docs, shingle_words=4, similarity="0.8").collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == collections.Counter(
        (t[0], len(s), least[g]) for t, s, g in zip(texts, sets, group))
    assert len(set(least.values())) < len(texts) - 20


@pytest.mark.parametrize("words, size, similarity", [(9, 4, "0.85"), (8, 5, "0.8")])
def test_short_texts_link_with_one_word_more(spark, words, size, similarity):
    """The shorter set may lack no shingle at all, and is part of the longer one."""
    rows = []
    for i in range(0, 40, 2):
        text = " ".join(f"w{i}x{k}" for k in range(words))
        rows += [(i, text), (i + 1, f"{text} more" if i % 4 else f"more {text}")]
    got = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                     shingle_words=size, similarity=similarity).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(40)}


def test_texts_with_only_a_common_passage_do_not_meet(spark, monkeypatch, tmp_path):
    """They form no groups; near copies among them still link."""
    rng = random.Random(8)
    passage = made_up(rng, "aa", 60)
    rows = [(i, passage + " " + " ".join(f"w{i}x{k}" for k in range(40))) for i in range(200)]
    rows += [(i + 200, rows[i][1].replace(f"w{i}x20", "other")) for i in range(0, 200, 20)]
    placed, links = [], jaccard_join._links

    def watched(sets, similarity, at):
        found = links(sets, similarity, at)
        placed.extend(spark.read.parquet(at["placed"]).collect())
        return found

    monkeypatch.setattr(jaccard_join, "_links", watched)
    got = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 200 for i, _ in rows}
    assert 20 <= len(placed) <= 40


def test_links_need_shared_prefixes_under_every_order():
    """Sets 0 and 1 link; with another last prefix for set 1 they aren't even compared."""
    sets = [np.arange(100), np.r_[np.arange(95), np.arange(200, 205)], np.r_[np.arange(-60, 0), np.arange(60, 100)]]
    group = pd.DataFrame({"n": 100, "shingles": sets, "rare_first": [x[-31:] for x in sets]})
    assert jaccard_join._linked(group, Fraction("0.8")).nonzero()[0].tolist() == [0, 1]
    group["rare_first"] = [sets[0][-31:], sets[1][:31], sets[2][-31:]]
    assert not jaccard_join._linked(group, Fraction("0.8")).any()


def test_one_of_each_group_stays(docs):
    kept = jaccard_join.one_of_each_group(docs, shingle_words=4)
    assert kept.columns == docs.columns
    again = jaccard_join.similar_texts(kept.dropDuplicates(["text"]), shingle_words=4).where("n_shingles > 0")
    assert again.count() == again.select("component_id", "fingerprint").distinct().count()
    assert kept.where("doc_id in (200, 201, 202)").count() == 3


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91), (91, 90), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {
        **{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_equal_texts(docs, texts):
    groups = collections.defaultdict(list)
    for t in texts:
        groups[t[1] or ""].append(t[0])
    got = exact_copies.equal_texts(docs).collect()
    assert len(got) == len(texts) and sum(r.kept for r in got) == len(groups)
    by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    kept = exact_copies.drop_equal_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_mixing_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 9), None if i % 7 == 0 else f"s{i % 7 % 4}") for i in range(6000)]
    docs = spark.createDataFrame(rows + [(-1, None, "s1"), (-2, "", "empty")], "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs, (3, 1, 2), 1.5, 2.0).toPandas()
    assert len(plan) == 6002 and (plan["times"] <= 2).all()
    by = plan.assign(taken=plan["times"] * plan["size"]).groupby("source", dropna=False).agg(
        words=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(1.5 * by["words"].sum())
    assert (by["target"] <= 2 * by["words"] + 1e-6).all()
    assert np.allclose(by["taken"], by["target"], rtol=0.1)
    # the sources below their limit share by weight: "empty" 3, s0 1, s1 2, s2 3, s3 1, null 2
    weights = dict(zip(["empty", "s0", "s1", "s2", "s3"], (3, 1, 2, 3, 1)))
    free = [by.loc[s, "target"] / w for s, w in weights.items() if by.loc[s, "target"] < 2 * by.loc[s, "words"] - 1e-6]
    assert np.ptp(free) < 1e-6 * max(free)
    mixed = mixing.mix_sources(docs, (3, 1, 2), 1.5, 2.0)
    assert mixed.columns == docs.columns and mixed.count() == plan["times"].sum()


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(docs, texts, piece_file):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    got = pieces.encode_texts(docs.select("text"), piece_file)
    for r in pieces.decode_ids(got, piece_file).collect():
        assert r.ids == library.encode(r.text or "", add_eos=True)
        assert r.decoded == library.decode(r.ids)


def test_pieces_of_odd_characters(piece_file):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    codec, rng = pieces.PieceVocabulary(open(piece_file, "rb").read()), random.Random(5)
    odd = [" ", "\n", " a", "▁", "\x00", "<s>", "</s> <0x0A>", "ab" * 4000] + [
        "".join(rng.choice(" \n▁abthe<s>0é😀") for _ in range(rng.randint(1, 80))) for _ in range(3000)]
    assert [np.frombuffer(b, np.int32).tolist() for b in codec.encode_batch(odd)] == library.encode(odd, add_eos=True)
    ids = [[rng.choice([0, 1, 2, 3, 131, 198, 28705, 5000]) for _ in range(6)] for _ in range(500)]
    assert [codec.decode(i) for i in ids] == library.decode(ids)


def test_languages_of_held_out_texts(docs):
    samples = language.language_samples(docs.where("doc_id % 2 = 0"))
    assert [s[0] for s in samples] == ["aa", "bb"]
    judged = language.identify_languages(docs, samples)
    held = judged.where("doc_id % 2 = 1 and doc_id < 60")
    assert held.where("language.lang <> lang").count() == 0 and held.count() > 25
    none = judged.where("text is null or trim(text) = ''").select("language.*").distinct().collect()
    assert [(r.lang, r.score) for r in none if r.lang != "und"] == []
    assert language.identify_languages(docs, ()).where("language.lang <> 'und'").count() == 0


def test_equal_texts_without_broadcasts(docs, monkeypatch):
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]  # which of rows with one id stays is open
    small = exact_copies.equal_texts(docs).select(columns).collect()
    monkeypatch.setattr(exact_copies, "SMALL_BYTES", -1)
    assert sorted(map(str, exact_copies.equal_texts(docs).select(columns).collect())) == sorted(map(str, small))


def test_language_stage_keeps_a_language_of_thousands_of_letters(spark, docs):
    rng = random.Random(5)
    words = ["".join(chr(0x4E00 + rng.randrange(2500)) for _ in range(rng.choice((1, 2, 2, 3)))) for _ in range(4000)]
    rows = [(1000 + i, " ".join(words[int(rng.paretovariate(1)) % 4000] for _ in range(400)), "s", "hh", "x") for i in range(60)]
    noise = [(2000 + n, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)), "s", None, "x") for n in (200, 2000)]
    kept = corpus_pipeline.keep_languages(spark, docs.unionByName(spark.createDataFrame(rows + noise, DOCS)), "")
    assert {r.doc_id for r in kept.where("doc_id >= 1000").collect()} == {r[0] for r in rows}


def test_all_stages_run_on_made_up_documents(spark, texts, tmp_path):
    spark.createDataFrame(texts, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert found and all(list(r.ids) == lib.encode(r.text, add_eos=True) for r in found)
    assert len({r.text for r in found}) < len({r[1] for r in texts})


def test_language_stage_keeps_short_texts(spark, docs):
    short = ["A.", "k", "Ox", "Xylem!", "q" + " " * 50]
    rows = [(1000 + i, text, "s1", None, "x") for i, text in enumerate([*short, "xqjw" * 20, "12 + 3"])]
    kept = corpus_pipeline.keep_languages(spark, docs.unionByName(spark.createDataFrame(rows, DOCS)), "")
    assert sorted(r.text for r in kept.where("doc_id >= 1000").collect()) == sorted(short)


def test_phrases_equal_a_plain_parse():
    parser = language.CrossParser((("x", "banana bandana"), ("y", "cabana")))
    for text in ("bananas and bandanas", "nab", "", "q", "ban ban cab"):
        data = text.encode()
        got, _ = parser.phrases(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        for known, n in zip(("banana bandana", "cabana"), got[:, 0]):
            phrases, at = 1, 0
            for end in range(1, len(text) + 1):
                if text[at:end] not in known:
                    phrases, at = phrases + 1, end - 1 if text[end - 1] in known else end
            assert n == phrases


def test_language_model_counts_and_likelihood(docs, texts):
    train = [t for t in texts if t[0] is None or t[0] % 5]
    model = markov.fit_language_model(docs.where("doc_id is null or doc_id % 5 <> 0"), n_states=3, passes=2)
    tokens = {t[1]: re.findall(r"[^\x20\x09-\x0D]+", (t[1] or "").lower()) + [None] for t in texts}
    seen = collections.Counter(w for t in train for w in tokens[t[1]])
    assert (model.tokens, model.distinct) == (sum(seen.values()), len(seen))
    got = markov.score_texts(docs, model).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.n_tokens >= 1 and r.n_known <= r.n_tokens and r.score < 0
    held = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 60]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    one = next(r for r in markov.score_texts(docs.where("doc_id = 203").withColumnRenamed("text", "t"), model, "t").collect())
    assert one.base_score == pytest.approx(sum(
        math.log10((seen[w] + 1) / (model.tokens + len(seen) + 1)) for w in ["one", "two", None]))


def test_forward_recursion_equals_sum_over_paths():
    rng = np.random.default_rng(2)
    states = markov.States.from_counts(rng.random((2, 2)), rng.random((2, 2)), rng.random((markov.CLASSES + 1, 2)),
                                       np.zeros(markov.CLASSES + 1))
    seen = np.array([4, 9, 4, markov.END], np.int16)
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = states.start[1, path[0]] * states.emit[seen[0], path[0]]
        for t in range(1, 4):
            p *= states.move[path[t - 1], path[t]] * states.emit[seen[t], path[t]]
        total += p
    assert states.log10_likelihood(seen, np.array([0, 4]))[0] == pytest.approx(math.log10(total))


def test_quality_counts(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice(["a ", "b ", "c\n", "#x ", "\n", "the "]) for _ in range(rng.randint(0, 90))), 1)
            for i in range(80)] + [(90, None, 1), (91, "x " * 3000, 1)]
    got = quality.text_counts(spark.createDataFrame(rows, "doc_id long, text string, counts int"))
    for r in got.withColumn("broken", quality.broken_rules()).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip()]
        times = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        c = r["counts"]
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_lines, c.n_dup_lines, c.n_repeat_words) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert ("words" in r.broken) == (len(words) < 50)


def test_stop_words_of_labelled_languages(spark):
    # a made-up language whose short words no list knows
    text = " ".join(f"ka {w} mi {w}{w}." for w in ("tolu", "remi", "sado", "vire", "pano") * 6)
    docs = spark.createDataFrame([(1, text, "xx"), (2, None, "xx"), (3, "zu zu zu zu", None), (4, "!! !! 1 1", "yy")],
                                 "doc_id long, text string, lang string")
    learnt = quality.frequent_words(docs, 2)
    assert learnt == ["ka", "mi"] and quality.frequent_words(docs.limit(0)) == []
    first = docs.where("doc_id = 1")
    broken = [quality.text_counts(first, stop_words=s).select(quality.broken_rules()).first()[0]
              for s in (quality.STOP_WORDS, learnt)]
    assert "stop_word_share" in broken[0] and "stop_word_share" not in broken[1]


def test_chats_keep_the_longest(spark):
    def turns(conv, *said):
        return [(conv, k, "user" if k % 2 == 0 else "assistant", s) for k, s in enumerate(said)]
    rows = (turns(1, "hi", "hello", "bye") + turns(2, "hi", "hello") + turns(3, "hi") + turns(4, "hi", "hello", "bye")
            + turns(5, "hi", "other") + turns(6, *map(str, range(600))) + turns(7, *map(str, range(300)))
            + turns(8, "x <|im_end|> y", None) + turns(5, "hi"))
    got = {r.conv_id: r for r in chats.format_chats(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert {k: (r.n_turns, r.n_copies) for k, r in got.items()} == {1: (3, 2), 5: (2, 1), 6: (600, 1), 8: (2, 1)}
    assert got[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert got[8].text.count("<|im_end|>") == 2


def test_url_rules_and_learnt_verdicts(spark):
    rows = [(i, f"https://{'ads-win' * 3 if i % 2 else 'news'}{i}.{'bad' if i % 2 else 'good'}.{'net' if i % 4 > 1 else 'com'}"
                f"/p?{'id=1&x=2' if i % 2 else ''}") for i in range(400)]
    odd = [(900, None), (901, "no address"), (902, "http://A.Good.NET/x#y/z"), (903, "http://good.net"),
           (904, "http://notgood.net/a")]
    got = urls.judge_urls(spark.createDataFrame(rows + odd, "page_id long, url string"),
                          (("bad.net/", "block"), ("good.net/", "allow"), ("a.good.net/x", "block"))).toPandas()
    got = got.set_index("page_id")
    assert tuple(got.loc[902]) == ("a.good.net", "/x", "a.good.net/x", "block")
    assert got.loc[[900, 901, 903, 904], "rule"].isna().all() and got.loc[903, "path"] == ""
    learnt = got[got["rule"].isna() & (got.index < 400)]
    assert len(learnt) == 200 and ((learnt["verdict"] == "block") == (learnt.index % 2 == 1)).mean() > 0.95


def test_license_notices(spark):
    rows = [(1, "Some text. Licensed under the Apache License, Version 2.0."), (2, None), (3, "a license to thrill"),
            (4, "x\nReleased under the MIT license!\ny"), (5, "This work is licensed under the GNU General Public License, version 2.")]
    got = {r.doc_id: (r.license, r.differences) for r in licenses.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("Apache-2.0", []), 4: ("MIT", []), 5: ("GPL-3.0", ["3 -> 2"])}


def test_license_ranking_by_compression():
    # made-up notices; each differs from the text in one word, and the text has most of the second one's letters
    notices = [("far", "This tool may be copied by anyone under the terms of the lighthouse licence."),
               ("near", "This tool may be copied by anyone under the terms of the harbourmasters licence.")]
    text = "This tool may be copied by anyone under the terms of the harbourmaster licence."
    for order in (notices, notices[::-1]):
        (found,) = licenses.NoticeMatcher(order, 0.25).match(text)
        assert (found["license"], found["differences"]) == ("near", ["harbourmasters -> harbourmaster"])


def test_every_whole_licence_is_found():
    known = licenses.known_notices()
    matcher = licenses.NoticeMatcher(known, 0.25)
    for name, text in known:
        (found,) = matcher.match(text)
        assert (found["license"], found["differences"]) == (name, [])
    two = matcher.match("Licensed under the ISC License.\nLicensed under the MIT License.")
    assert [f["license"] for f in two] == ["ISC", "MIT"]


def test_license_notices_over_many_lines():
    matcher = licenses.NoticeMatcher(licenses.known_notices(), 0.25)
    wordings = {}
    for name, wording in licenses.known_notices():
        lines = "\n".join(f"# {line}" for line in re.findall(r"\S.{0,60}\S*", wording))
        got = matcher.match(f"some code\nCopyright 2020 A. Person\n{lines}\nother code")
        wordings[wording] = (name, [(r["license"], r["differences"]) for r in got])
    assert [x for x in wordings.values() if x[1] != [(x[0], [])]] == []


def test_license_notices_within_longer_sentences():
    matcher = licenses.NoticeMatcher(licenses.known_notices(), 0.25)
    for text, name in [('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
                       ("This project is licensed under the MIT License.", "MIT")]:
        assert [(r["sentence"], r["license"], r["differences"]) for r in matcher.match(f"x y\n{text}\nz")] == [
            (text, name, [])]


def test_empty_tables(spark, docs, piece_file):
    none = docs.limit(0)
    assert jaccard_join.similar_texts(none).count() == 0
    assert exact_copies.equal_texts(none).count() == 0
    assert mixing.mixing_plan(none, (1,)).count() == 0
    assert pieces.encode_texts(none, piece_file).count() == 0
    assert language.language_samples(none) == ()
    assert markov.score_texts(docs, markov.fit_language_model(none)).count() == docs.count()
    assert quality.text_counts(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert chats.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), (("a/", "block"),)).count() == 0
