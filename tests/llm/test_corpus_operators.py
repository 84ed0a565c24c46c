"""Each corpus operator against a plain-Python version of its rule, on small made-up rows with odd ones among them."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldsales.llm import (contamination, embeddings, mixing, quality, records, sharding, simhash, storage, substrings, tokencount,
                            toxicity)

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, shard string, size long, n long"


def made_up_texts() -> list[str | None]:
    """Texts over few words, so that passages repeat; with nulls, blanks, copies and one long text."""
    rnd = random.Random(4)
    words = ["Tea", "élan", "x1", "river,", "of", "STONE", "low", "a-b", "日本", "end."]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(40)]
    passage = " ".join(rnd.choices(words, k=30))
    texts += [f"one {passage}  two", f"{passage}\tthree four", texts[3], texts[3], None, "", " \n ", "Tea",
              " ".join(rnd.choices(words, k=20_000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], "en", "mine", -1, -2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, column):
    return {r["doc_id"]: r[column] for r in df.select("doc_id", column).collect()}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_benchmark_text_is_found_wherever_a_window_occurs(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    items = [("long", " ".join(words(texts[0])[:25])), ("short", "STONE tea low"), ("none", "?!"), ("null", None),
             ("twice", "STONE tea low"), (None, "日本 日本 a")]
    windows = defaultdict(set)
    for item, text in items:
        ws = words(text)
        size = min(10, len(ws))
        for i in range(len(ws) - size + 1 if size else 0):
            windows[tuple(ws[i:i + size])].add(item)
    expected = {}
    for doc, text in enumerate(texts):
        ws, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(ws) - size + 1):
                if tuple(ws[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(ws[i:i + size])]
        expected[doc] = (len(ws), len(hit), sorted(found - {None}))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 40):  # in one block, and in several
        got = by_id(contamination.find_benchmark_text(docs, benchmark, block_bytes=block_bytes), "leak")
        assert {d: (r["n_words"], r["n_hit"], r["items"]) for d, r in got.items()} == expected
    kept = contamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, e in expected.items() if not e[1]}


def test_a_longer_window_does_not_shorten_a_span_it_starts_in():
    tables = contamination.build_tables([("a", b"tea"), ("b", b"green"), ("c", b"tea green")], 10)
    spans, found = contamination.search([b"tea", b"green", b"tea"], tables)
    assert (contamination.merge_spans(spans), found) == ([[0, 3]], {"a", "b", "c"})


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 7), f"s{i % 3}" if i % 10 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s0", 50.0), ("s1", 2.0), ("s2", 1.0), (None, 1.0)], "source string, weight double")
    mixed = [r.asDict() for r in mixing.mix_sources(docs, weights).collect()]
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r["source"]] += r["mix"]["size"]
        taken[r["source"]] += r["mix"]["size"] * r["mix"]["epochs"]
        assert r["mix"]["size"] == len(r["text"].split()) and 0 <= r["mix"]["epochs"] <= 3
    targets = {r["source"]: r["mix"]["target"] for r in mixed}
    assert targets["s0"] == 3 * sizes["s0"]  # held at its maximum; the others share the rest 2 : 1 : 1
    rest = sum(sizes.values()) - targets["s0"]
    assert [targets[s] for s in ("s1", "s2", None)] == pytest.approx([max(rest, 0) / 2, max(rest, 0) / 4, max(rest, 0) / 4])
    assert all(abs(taken[s] - targets[s]) <= 7 for s in targets)
    again = mixing.mix_sources(docs.repartition(5), weights)
    assert by_id(again, "mix") == {r["doc_id"]: r["mix"] for r in again.sparkSession.createDataFrame(mixed, again.schema).collect()}
    assert mixing.repeat_documents(again).count() == sum(r["mix"]["epochs"] for r in mixed)


def fingerprint(text):
    words = SPACE.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_are_those_within_three_bits(docs, texts):
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads over links
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    groups = simhash.near_copy_groups(docs).collect()
    assert {r["doc_id"]: r["fp"] % 2**64 for r in groups} == prints
    assert {r["doc_id"]: r["component_id"] for r in groups} == component
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component.values()))


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_anchors_miss_no_link(spark, max_bits):
    rnd = random.Random(max_bits)
    prints = {rnd.getrandbits(64) for _ in range(20)}
    for fp in list(prints):
        for flips in range(1, max_bits + 3):
            prints.add(fp ^ sum(1 << b for b in rnd.sample(range(64), flips)))
    signed = [p - (p >> 63 << 64) for p in prints]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits).distinct().collect()
    assert {tuple(r) for r in found} == expected


def test_rows_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash.near_links(spark.range(100).select(F.xxhash64("id").alias("fp"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_token_counts_equal_the_tokenizer(spark, docs, texts):
    library = Tokenizer.from_file(tokenizer_path())
    counts = by_id(docs.withColumn("tokens", tokencount.token_count(spark, F.col("text"), tokenizer_path())), "tokens")
    assert counts == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_token_counts_do_not_depend_on_the_chunks():
    with open(tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    library, rnd = Tokenizer.from_str(definition), random.Random(9)
    counter = tokencount.TokenCounter(definition, chunk_bytes=5)
    parts = ["the", "ing", "'s", " ", "\n", "12", "é", "日本", "<|endoftext|>", "<|", "!", " ", "😀", "_"]
    for _ in range(800):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 12)))
        assert counter.count(text.encode()) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_token_counts_know_the_same_letters_as_the_tokenizer():
    """Newer Unicode versions turn some marks and unassigned characters into letters, which no longer split words."""
    with open(tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    library, counter = Tokenizer.from_str(definition), tokencount.TokenCounter(definition)
    for code in (*range(1, 0x3000), *range(0xA000, 0xABFF), *range(0x10000, 0x12000)):
        text = f"a{chr(code)}b"
        assert counter.count(text.encode()) == len(library.encode(text, add_special_tokens=False).ids), hex(code)


def test_token_records_round_trip(spark, docs, texts, tmp_path):
    library = Tokenizer.from_file(tokenizer_path())
    expected = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    folder = str(tmp_path / "records")
    records.write_records(docs, folder, tokenizer_path(), end_id=2, bytes_per_file=20_000)
    assert by_id(records.read_records(spark, folder), "tokens") == expected
    index = records.index_records(spark, folder, str(tmp_path / "index"))
    start = 0
    for row in index.orderBy("doc_id").collect():
        ids = expected[row["doc_id"]]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    some = records.read_at(index.where("doc_id % 7 = 3"), folder)
    assert by_id(some, "tokens") == {i: t for i, t in expected.items() if i % 7 == 3}


def test_damaged_token_records_are_noticed():
    record = bytearray(records.pack_record(5, np.array([7, 8, 9], "<u4")) + b"\n")  # as a line of a file
    assert records.unpack_record(memoryview(bytes(record)), 0)[0] == 5
    record[len(record) // 2] ^= 1  # corrupted on purpose
    with pytest.raises(ValueError):
        records.unpack_record(memoryview(bytes(record)), 0)


def test_repeated_passages_stay_in_their_first_document(docs, texts):
    words = [SPACE.findall(t or "") for t in texts]
    first = {}
    for doc, ws in enumerate(words):
        for i in range(len(ws) - 12):
            first.setdefault(tuple(ws[i:i + 13]), doc)
    got = by_id(substrings.remove_repeats(docs), "unrepeated")
    removed = 0
    for doc, ws in enumerate(words):
        gone = {j for i in range(len(ws) - 12) if first[tuple(ws[i:i + 13])] < doc for j in range(i, i + 13)}
        removed += len(gone)
        assert tuple(got[doc]) == (len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone))
    assert removed > 30


def test_near_vectors_are_linked_and_odd_vectors_are_not(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * 0.12).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = list(enumerate([*vectors, vectors[0], vectors[0], *odd]))
    unit = np.array([*vectors, vectors[0], vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(unit))
    for _ in component:
        component = np.where(linked, component, len(unit)).min(axis=1)
    got = embeddings.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_rows=60).collect()
    assert len(got) == len(rows)
    links = {r["vec_id"]: r["n_links"] for r in got}
    exact = linked.sum(axis=1) - 1
    assert all(links[i] <= n for i, n in enumerate(exact)) and sum(links[i] for i in range(len(unit))) >= 0.9 * exact.sum()
    for r in got:
        if r["vec_id"] >= len(unit):
            assert (r["n_links"], r["component_id"], r["kept"]) == (0, r["vec_id"], True)
        else:
            assert r["component_id"] >= component[r["vec_id"]] and r["kept"] == (r["vec_id"] == r["component_id"])


def test_no_link_is_missed_between_many_cells(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 5))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(unit))
    while (component != (lower := np.where(linked, component, len(unit)).min(axis=1))).any():
        component = lower
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = embeddings.link_near_vectors(rows, cell_rows=15, block_rows=40).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {
        i: (n - 1, component[i]) for i, n in enumerate(linked.sum(axis=1).tolist())}


def test_vectors_are_sent_to_half_of_the_blocks_at_most():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(4000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centroids = embeddings.spherical_kmeans(x, 40)
    home, visited = embeddings.cells_to_visit(x, centroids, embeddings.distances(centroids), 0.9)
    layout = embeddings.Layout(centroids, np.bincount(home, minlength=40), 400)
    block = layout.block(np.arange(4000), home)
    assert layout.blocks == 10 and np.bincount(block).max() < 600
    sent = layout.sent_to(block, visited)
    assert sent.sum(axis=1).max() <= 5
    met = {(int(block[v]), int(to)) for v, to in zip(*np.nonzero(sent))}
    assert not any((b, a) in met for a, b in met)


def test_bins_take_the_largest_pieces_first_where_they_fit_tightest():
    sizes = [(6, "a"), (5, "b"), (4, "c"), (3, "d"), (2, "e"), (12, "f")]
    assert sharding.best_fit_decreasing(sizes, 10) == {"f": 0, "a": 1, "b": 2, "c": 1, "d": 2, "e": 2}
    rnd = random.Random(1)
    sizes = [(rnd.randint(1, 50), i) for i in range(400)]
    bins: list[int] = []
    plain = {}
    for size, piece in sorted(sizes, key=lambda x: (-x[0], str(x[1]))):
        fits = [(room, n) for n, room in enumerate(bins) if room >= size]
        number = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append(60)
        bins[number] -= size
        plain[piece] = number
    assert sharding.best_fit_decreasing(sizes, 60) == plain


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(docs, texts):
    placed = sharding.assign_shards(docs.where("length(text) < 5000 or text is null"), shards=4)
    rows = sharding.number_slots(placed, rows_per_block=9).collect()
    shard_of, slots, size = {}, defaultdict(list), Counter()
    for r in rows:
        assert shard_of.setdefault(r["text"], r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += len((r["text"] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == [0, 1, 2, 3]
    assert max(size.values()) - min(size.values()) <= 100


def test_no_shard_exceeds_the_capacity_if_its_texts_fit_apart(spark):
    texts = spark.range(8000).select(F.format_string("%09d", "id").alias("text"))  # of size 10 each
    crowded = texts.where(F.pmod(F.xxhash64("text"), F.lit(12)) == 0).orderBy("text").limit(12)  # all in one of 12 bundles
    for docs, options, shards in ((texts, {"capacity": 25}, 4000), (crowded, {"capacity": 80, "bundles": 1}, 2)):
        sizes = [r["count"] * 10 for r in sharding.assign_shards(docs, **options).groupBy("shard").count().collect()]
        assert max(sizes) <= options["capacity"] and len(sizes) == shards


def made_up_labels(spark):
    """Invented texts: insults make a text toxic; shouting and repeats make it poor; groups of people are only mentioned."""
    rnd = random.Random(8)
    plain = "the harbour opens early and women muslims old people sell bread fish tea near stone walls".split()
    rows = []
    for i in range(1200):
        words = rnd.choices(plain, k=rnd.randint(8, 40))
        toxic, good = int(i % 5 == 0), int(i % 4 != 0)
        if toxic:
            words.insert(rnd.randrange(len(words)), rnd.choice(["gronk", "gronks", "vilefool"]))
        text = " ".join(words).capitalize() + "." if good else " ".join(f"{w} {w}!!" for w in words).upper()
        rows.append((i, text, rnd.choice("ab"), "en", toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxic int, quality int")


def test_toxicity_is_learned_without_blaming_groups(spark):
    rows = made_up_labels(spark)
    model = toxicity.train(rows, rows.select("doc_id", "toxic").where("doc_id % 3 > 0"))
    scores = by_id(toxicity.score(rows.where("doc_id % 3 = 0"), model), "toxicity")
    assert all((s >= 0.7) == (i % 5 == 0) for i, s in scores.items())
    odd = spark.createDataFrame([(1, "muslims and women sell tea"), (2, None), (3, ""), (4, "you gronk")], "doc_id long, text string")
    assert {r["doc_id"] for r in toxicity.drop_toxic(odd, model).collect()} == {1, 2, 3}


def test_quality_is_learned_from_both_views(spark):
    rows = made_up_labels(spark)
    model = quality.train(rows, rows.select("doc_id", "quality").where("doc_id % 3 = 1"))
    scores = by_id(quality.score(rows.where("doc_id % 3 = 0"), model), "quality")
    assert sum((s >= 0.5) == (i % 4 != 0) for i, s in scores.items()) >= 0.95 * len(scores)
    odd = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en")], "doc_id long, text string, source string, lang string")
    assert all(0 <= s <= 1 for s in by_id(quality.score(odd, model), "quality").values())


def test_calibration_tempers_a_classifier_that_is_sure_but_wrong():
    """Scores must say less than the classifier does, not a thousand times more."""
    labels = np.array([1] * 300 + [0] * 100)
    logits = np.where(labels == 1, 12.0, -12.0)
    logits[:3] = -12.0
    factor, offset = quality._calibrate(logits, labels)
    assert 0 < factor < 1 and ((factor * logits + offset > 0) == (labels == 1)).sum() == 397


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    weights = spark.createDataFrame([], "source string, weight double")
    records.write_records(none, str(tmp_path / "r"), tokenizer_path())
    results = [contamination.find_benchmark_text(none, benchmark), mixing.mix_sources(none, weights), simhash.near_copy_groups(none),
               simhash.drop_near_copies(none), none.select(tokencount.token_count(spark, F.col("text"), tokenizer_path())),
               quality.score(none, quality.train(none, labels)), toxicity.score(none, toxicity.train(none, labels)),
               substrings.remove_repeats(none), records.index_records(spark, str(tmp_path / "r"), str(tmp_path / "i")),
               embeddings.link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")),
               sharding.number_slots(sharding.assign_shards(none))]
    assert [df.count() for df in results] == [0] * len(results)


def test_python_gets_wide_rows_in_small_batches(spark):
    wide = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("made up "), 10_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with storage.small_batches(spark, 1 << 20):
        written = storage.store(wide.mapInArrow(sizes, "size long"), "sizes").collect()
    assert len(written) > 10 and max(r["size"] for r in written) < 1.2 * (1 << 20)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_record_files_follow_each_other_by_number(spark, tmp_path):
    """Spark writes part-99999 before part-100000, which sorts first as a name."""
    for number, doc_id, ids in ((99_999, 1, [5, 6, 7]), (100_000, 2, [8])):
        (tmp_path / "r").mkdir(exist_ok=True)
        (tmp_path / "r" / f"part-{number:05}-made-up.txt").write_bytes(records.pack_record(doc_id, np.array(ids, "<u4")) + b"\n")
    index = records.index_records(spark, str(tmp_path / "r"), str(tmp_path / "i"))
    assert by_id(index, "start") == {1: 0, 2: 3}
