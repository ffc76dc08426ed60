"""Operators over documents against plain Python, on small made-up texts with odd rows."""

import hashlib
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import language_filter, packing, parity_join, repeated_passages, source_mix, token_counts, toxicity
from tablewright.llm.storage import stored
from tablewright.llm.tokens import default_folder, encode

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, rank int"
SYLLABLES = ["ba", "ko", "mi", "tu", "re", "sa", "no", "li"]


def _text(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=3)) for _ in range(n))


def _texts() -> list[str | None]:
    """Near copies with a few words changed, exact copies, shared passages and odd texts."""
    draw = random.Random(4)
    base, passage = _text(draw, 120).split(), _text(draw, 30)
    texts: list[str | None] = [None, "", " \n ", "a", "A", "one two", "\u00e9\u00e8 \u4e2d\u6587 <|endoftext|>", "ab" * 400]
    for i in range(60):
        words = list(base)
        for at in draw.sample(range(len(words)), i % 6):
            words[at] = _text(draw, 1)
        texts.append(" ".join(words))
    texts += [f"{_text(draw, 40)}\n{passage}\n{_text(draw, draw.randrange(1, 60))}" for _ in range(20)]
    return texts + [texts[20], texts[70], _text(draw, 5000)]


def _frame(spark, texts):
    # Extra columns carry names that the results use too.
    return spark.createDataFrame([(i * 3, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "x", 1)
                                  for i, t in enumerate(texts)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def docs(spark):
    return _frame(spark, _texts())


@pytest.fixture(scope="module")
def rows(docs):
    return sorted((r["doc_id"], r["text"] or "") for r in docs.collect())


def test_near_duplicates_lose_no_link(docs, rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    got = parity_join.near_duplicates(docs, 4, 85).collect()
    assert sorted(map(tuple, got)) == sorted((d, len(sets[d]), group[d]) for d in sets)


def test_copies_of_other_lengths_link(spark):
    # Copies cut to five sixths, at lengths around those where sketches get wider, beside texts half alike.
    draw = random.Random(12)
    texts, want = [], {}
    for n in (540, 600, 1100, 2100, 5000):
        base = _text(draw, n).split()
        first = 3 * len(texts)
        for words in (base, base[:n * 5 // 6], [*base[n // 10:], *base[:n // 10]]):
            want[3 * len(texts)] = first
            texts.append(" ".join(words))
        want[3 * len(texts)] = 3 * len(texts)
        texts.append(" ".join([*base[:n // 2], *_text(draw, n // 2).split()]))
    got = {r["doc_id"]: r["component_id"] for r in parity_join.near_duplicates(_frame(spark, texts)).collect()}
    assert got == want


def test_repeats_go_to_the_byte(docs, rows):
    seen, want = set(), []
    for doc, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"x" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"x+", bytes(gone)))
        want.append((doc, len(data), gone.count(b"x"), runs, hashlib.sha256(kept).hexdigest()))
    got = [(*r[:4], hashlib.sha256(r["kept"]).hexdigest()) for r in repeated_passages.without_repeats(docs).collect()]
    assert sorted(got) == want


def test_mix_keeps_to_targets(docs, rows):
    got = source_mix.mix_sources(docs).collect()
    size = {r["doc_id"]: r["size"] for r in got}
    assert size == {d: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for d, t in rows}
    assert all(0 <= r["copies"] <= 3 and r["target"] <= 3 * r["source_size"] + 1e-6 for r in got)
    targets = {r["source_size"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    total, weight = {}, {}
    for i, name in enumerate(sorted(set(source.values()), key=lambda x: (x is None, x or ""))):
        total[name], weight[name] = sum(n for d, n in size.items() if source[d] == name), (5, 2, 1)[i % 3]
    low, high = 0.0, 1e9  # the level at which weights, cut at three times a source, share all words
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(level * weight[x], 3 * total[x]) for x in total) < sum(total.values()) else (low, level)
    for name in total:
        own = [r for r in got if source[r["doc_id"]] == name]
        assert {r["source_size"] for r in own} == {total[name]}
        assert own[0]["target"] == pytest.approx(min(high * weight[name], 3 * total[name]))
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 0.05 * own[0]["target"] + max(r["size"] for r in own) / 2
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


@pytest.mark.parametrize("copies", [1, 1000])
def test_cut_sequences_are_packed_again(copies):
    # Full sequences cut at random: they show the least number there can be.
    draw = np.random.default_rng(4)
    cuts = [np.diff([0, *np.sort(draw.choice(np.arange(1, 256), draw.integers(1, 6), replace=False)), 256]) for _ in range(2000)]
    histogram = {int(k): int(n) * copies for k, n in zip(*np.unique(np.concatenate(cuts), return_counts=True))}
    plan = packing.configurations(histogram, 256)
    packed = {}
    for group, n in plan:
        assert n > 0 and sum(group) <= 256
        for length in group:
            packed[length] = packed.get(length, 0) + n
    assert packed == histogram
    assert 2000 * copies <= sum(n for _, n in plan) <= 2002 * copies


@pytest.mark.parametrize("histogram, least", [({150: 1000}, 1000), ({5: 100}, 2), ({256: 7, 1: 3}, 8), ({200: 50, 100: 50, 56: 10}, 75), ({}, 0)])
def test_lengths_that_fill_no_sequence(histogram, least):
    plan = packing.configurations(histogram, 256)
    assert sum(n for _, n in plan) == least
    assert sum(n * sum(group) for group, n in plan) == sum(k * n for k, n in histogram.items())


def test_packing_is_gapless_and_whole(docs, rows):
    got = packing.pack(docs, default_folder(), 256).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    for doc, text in rows:
        pieces = sorted((r["piece"], r["start"], r["length"]) for r in got if r["doc_id"] == doc)
        assert [p[1] for p in pieces] == [0, *itertools.accumulate(p[2] for p in pieces)][:-1]
        assert sum(p[2] for p in pieces) == len(encode(default_folder(), text)) + 1
        assert all(p[2] == 256 for p in pieces[1:])
    total = sum(r["length"] for r in got)
    assert len(sequences) <= -(-total // 256) * 1.05 + 1


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_section_counts_add_up(docs, rows, rule):
    got = token_counts.count_by_line(docs, default_folder(), rule).collect()
    for doc, text in rows:
        lines = sorted((r["section"], r["start"], r["n_chars"], r["n_tokens"]) for r in got if r["doc_id"] == doc)
        assert [text[a:a + n] for _, a, n, _ in lines] == (text.splitlines(keepends=True) or [""])
        assert sum(x[3] for x in lines) == len(encode(default_folder(), text))


def test_border_tokens_go_by_the_rule(spark):
    # Blank lines and indents make tokens that reach over line ends.
    draw = random.Random(8)
    texts = ["".join(draw.choice(["\n", "\n\n", "\n\n\n", "    ", "word ", "def f(x):", "\t"]) for _ in range(60)) for _ in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoding = Tokenizer.from_file(os.path.join(default_folder(), "byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)
    crossing = 0
    for rule in ("first", "last", "most"):
        want = {}
        for doc, (text, tokens) in enumerate(zip(texts, encoding)):
            line = [text[:i].count("\n") for i in range(len(text))]
            want |= {(doc, i): 0 for i in range(len(text.splitlines()))}
            end = 0
            for token in tokens.tokens:  # one character of a token stands for each byte
                held = line[end:end + len(token)]
                end += len(token)
                crossing += held[0] != held[-1]
                want[doc, {"first": held[0], "last": held[-1], "most": max(sorted(set(held)), key=held.count)}[rule]] += 1
        got = {(r["doc_id"], r["section"]): r["n_tokens"] for r in token_counts.count_by_line(table, default_folder(), rule).collect()}
        assert got == want
    assert crossing > 100


def test_languages_of_held_out_texts(spark):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = source.where("doc_id % 4 = 0")
    found = language_filter.predict(held, language_filter.train(source.where("doc_id % 4 <> 0")))
    assert found.where("lang = lang_pred").count() >= 0.98 * held.count()


def test_more_languages_than_one_mask_holds(spark):
    # 70 made-up languages, each with eight letters of its own; the first ones have more texts.
    draw = random.Random(6)
    texts = [(" ".join("".join(chr(0x4E00 + 8 * i + draw.randrange(8)) for _ in range(3)) for _ in range(200)), f"l{i}")
             for i in range(70) for _ in range(3 if i < 64 else 2)]
    table = spark.createDataFrame(texts, "text string, lang string")
    found = language_filter.predict(table, language_filter.train(table)).collect()
    assert len(found) == len(texts) and all(r["lang"] == r["lang_pred"] and r["known"] > 0.25 for r in found)


def test_odd_texts_have_a_language_result(spark, docs):
    model = language_filter.train(spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr")],
                                                        "text string, lang string"), least_uses=1)
    found = {r["text"]: r["lang_pred"] for r in language_filter.predict(docs, model).collect()}
    assert found[None] == found[""] == "und" and set(found.values()) <= {"en", "de", "fr", "und"}


def test_toxic_words_are_learned_in_context(spark):
    # Made-up texts: every third one holds one of two made-up insults.
    draw = random.Random(8)
    texts = [f"{_text(draw, 30)} {draw.choice(['zorgle', 'vexpit']) if i % 3 == 0 else ''} {_text(draw, 30)}" for i in range(600)]
    docs = _frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i * 3, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r["doc_id"] // 3: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600))
    assert right >= 190


def test_toxic_words_are_learned_from_all_texts(spark):
    # Made-up texts: each of 1500 made-up insults stands in six of 9000 toxic ones.
    draw = random.Random(9)
    insults = ["zorg" + "".join(x) for x in itertools.islice(itertools.product("abcdefghijkl", repeat=3), 1500)]
    rows = [(i, f"{_text(draw, 4)} {insults[i % 1500]}", 1) for i in range(9000)]
    rows += [(9000 + i, _text(draw, 5), 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(docs, toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))
    right = docs.join(found, "doc_id").where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.95 * len(rows)


def test_learning_toxic_words_leaves_no_shuffle_files(spark):
    # Made-up texts: every third one holds a made-up insult.
    draw = random.Random(10)
    docs = _frame(spark, [f"{_text(draw, 20)} {'zorgle' if i % 3 == 0 else ''}" for i in range(300)])
    labels = spark.createDataFrame([(i * 3, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffles()
    assert toxicity.train(docs, labels).learned
    for _ in range(100):  # they are removed in the background
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before


def test_nothing_is_toxic_without_toxic_labels(spark, docs):
    for rows in ([], [(3 * i, 0) for i in range(20)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert {r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()} == {0.0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert parity_join.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    assert packing.pack(none, default_folder()).count() == 0
    assert token_counts.count_by_line(none, default_folder()).count() == 0
    assert language_filter.predict(none, language_filter.train(none)).count() == 0
    assert toxicity.score(none, toxicity.train(none, labels)).count() == 0


@pytest.mark.parametrize("run", [" " * 1_000_000, "\n" * 1_000_000, "a" * 1_000_000], ids=["spaces", "newlines", "letters"])
def test_long_runs_are_counted_and_packed(spark, run):
    table = spark.createDataFrame([(1, f"start{run}end")], "doc_id long, text string")
    want = Tokenizer.from_file(os.path.join(default_folder(), "byte_bpe_50k.json")).encode(f"start{run}end", add_special_tokens=False).ids
    assert encode(default_folder(), f"start{run}end").tolist() == want
    assert token_counts.count_by_line(table, default_folder()).groupBy().sum("n_tokens").first()[0] == len(want)
    crcs = {r["piece"]: r["ids_crc32"] for r in packing.pack(table, default_folder()).collect()}
    ids = np.array([*want, 0], "<u4")
    cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
    assert crcs == {i: zlib.crc32(ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))}


def test_copies_of_a_text_do_not_crowd_out_its_language(spark):
    # 40 made-up texts in one language against 3000 copies of a single one.
    draw = random.Random(9)
    texts = [_text(draw, 60) for _ in range(40)]
    table = spark.createDataFrame([(t, "a") for t in texts + ["zz yy xx " * 20] * 3000], "text string, lang string").repartition(4)
    model = language_filter.train(table, texts_per_language=50)
    known = {r["text"]: r["known"] for r in language_filter.predict(table, model).distinct().collect()}
    assert min(known[t] for t in texts) > 0.8


def test_python_gets_few_rows_at_a_time(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    sizes = spark.range(5000, numPartitions=1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches), "n long")
    got = [r["n"] for r in stored(sizes, "sizes").collect()]
    assert sum(got) == 5000 and max(got) <= 1000
    assert spark.conf.get(setting) == before
