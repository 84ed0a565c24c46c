"""SentencePiece coding, token alignment and phrase mining against the libraries and plain-Python versions of their rules.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldsales.llm import alignment, collocations, jobs, sentencepieces
from fieldsales.llm.tokencount import byte_symbols

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES_FILE, PIECES_FILE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
ODD = [None, "", " ", "  ", "a ", " a", "x  y", "x   y", "▁a ▁ b", "a▁ b", "a\n b \n", "\x00 \x00", "<s> </s>", "<|endoftext|> x", "a" * 700,
       "日本 語 テスト", "é é  é", "don't it's", "a   b", "one two three " * 3000]


def texts(seed, n=150, letters=" \t\n  ▁aeinthéß日<0x>s😀 　.,'1"):
    rnd = random.Random(seed)
    made = ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 60))) for _ in range(n)]
    return ODD + made + made[:5]


def documents(spark, values):
    """Repeated ids, and columns named like those the operators use inside."""
    return spark.createDataFrame([(i // 2, t, "x", i) for i, t in enumerate(values)], "doc_id long, text string, ids string, slab long")


def test_pieces_equal_the_library_and_decode_back(spark):
    values = texts(1)
    library = SentencePieceProcessor(model_file=PIECES_FILE)
    coded = documents(spark, values).select("slab", sentencepieces.encode(spark, F.col("text"), PIECES_FILE).alias("packed"))
    rows = coded.withColumn("decoded", sentencepieces.decode(spark, F.col("packed"), PIECES_FILE)).collect()
    assert len(rows) == len(values)
    for row in rows:
        ids = library.encode(values[row.slab] or "", add_bos=True, add_eos=True)
        assert list(struct.unpack(f"<{len(row.packed) // 4}I", row.packed)) == ids
        assert row.decoded == library.decode(ids)
    assert documents(spark, []).select(sentencepieces.encode(spark, F.col("text"), PIECES_FILE)).count() == 0


def plain_alignment(value, a_side, b_side, symbols):
    """Groups of ids by comparing the ends of all tokens."""
    if not value:
        return []
    a = [(n, bytes(symbols[c] for c in a_side.id_to_token(n))) for n in a_side.encode(" " + value, add_special_tokens=False).ids]
    b = [(n, bytes([int(b_side.id_to_piece(n)[3:-1], 16)]) if b_side.is_byte(n) else b_side.id_to_piece(n).replace("▁", " ").encode())
         for n in b_side.encode(value)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + value).encode():
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    while a or b:
        if at_a <= at_b:
            left.append(a[0][0])
            at_a += len(a.pop(0)[1])
        else:
            right.append(b[0][0])
            at_b += len(b.pop(0)[1])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("range_bytes", [16, 1 << 16])
def test_alignment_and_links_equal_a_plain_version(spark, range_bytes):
    """With short ranges nearly all texts are put together from fragments."""
    values = texts(2, 80)
    a_side, b_side = Tokenizer.from_file(BYTES_FILE), SentencePieceProcessor(model_file=PIECES_FILE)
    a_side.encode_special_tokens = True
    symbols = {s: n for n, s in enumerate(byte_symbols())}
    # A text of 3,000 equal sentences in ranges of 16 bytes would only be slow.
    values = [v and v[:2000] for v in values]
    groups = [plain_alignment(v, a_side, b_side, symbols) for v in values]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for g in groups]
    counts, best = Counter(pair for found in links for pair in found), defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    docs = documents(spark, values)
    for row in alignment.align(docs, BYTES_FILE, PIECES_FILE, range_bytes=range_bytes).collect():
        left, right = iter(row.alignment.a), iter(row.alignment.b)
        assert [([next(left) for _ in range(n)], [next(right) for _ in range(m)])
                for n, m in zip(row.alignment.a_sizes, row.alignment.b_sizes)] == groups[row.slab]
    rated = alignment.rate_alignment(docs, BYTES_FILE, PIECES_FILE, range_bytes=range_bytes).collect()
    assert sorted(r.slab for r in rated) == list(range(len(values)))
    for row in rated:
        mine, written = links[row.slab], ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups[row.slab])
        assert tuple(row.alignment) == (
            sum(len(x) for x, _ in groups[row.slab]), sum(len(y) for _, y in groups[row.slab]), len(groups[row.slab]),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
            sum(mine.values()), sum(n for p, n in mine.items() if counts[p] == best[p[0]]),
                                    sum(n * counts[p] for p, n in mine.items()))


def test_alignment_of_no_texts(spark):
    assert alignment.align(documents(spark, []), BYTES_FILE, PIECES_FILE).count() == 0
    assert alignment.rate_alignment(documents(spark, []), BYTES_FILE, PIECES_FILE).count() == 0


def plain_collocations(rows, threshold, most):
    found = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in found.items():
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= threshold}
        absorbed = {inner for p, a in frequent.items() if len(p) == 3 for inner in (p[:2], p[1:]) if 100 * a >= 50 * count[inner]}
        scored = []
        for p, a in frequent.items():
            score, cut = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        result += [(lang, rank, p.decode(), -a, left, right, total, -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("shards, bits", [(2, 27), (3, 7)])
def test_collocations_equal_a_plain_version(spark, shards, bits):
    """A bitmap of 128 bits is full of phrases that share a bit, which must not change a count."""
    rnd = random.Random(5)
    words = ["Tea", "green", "tea", "cup", "of", "é", "日本", "\x00", "the"]
    rows = [(rnd.choice(["en", "fr", None]), "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rnd.randint(0, 40))))
            for _ in range(120)]
    rows += [("en", None), ("fr", ""), ("en", "hot cup of tea " * 2000), ("de", " .,")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    frequent, _ = collocations.frequent_phrases(docs, 4, shards=shards, bits=bits)
    plain = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            plain[lang or "und"].update(" ".join(found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    counted = frequent.collect()
    assert len(counted) == len({(r.lang, r.phrase) for r in counted})
    assert {(r.lang, r.phrase): r.n for r in counted} == {(g, p): n for g, c in plain.items() for p, n in c.items() if n >= 4}
    if bits == 27:
        assert sorted(map(tuple, collocations.collocations(docs, 4, most=30).collect())) == plain_collocations(rows, 4, 30)


def test_collocation_scores_pass_64_bits(spark):
    counts = spark.createDataFrame([(3 * 10**12, 4 * 10**12, 5 * 10**12)], "a long, l long, r long")
    assert counts.select(collocations._score("a", "l", "r")).first()[0] == 450_000


def test_jobs_on_tables_with_nulls(spark, tmp_path):
    values = texts(3, 20)
    spark.createDataFrame([(i, t, None) for i, t in enumerate(values)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_file=PIECES_FILE)
    for row in jobs.piece_round_trip(spark, str(tmp_path)).collect():
        ids = library.encode(values[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    aligned = {r.doc_id: r for r in jobs.token_alignment(spark, str(tmp_path)).collect()}
    assert len(aligned) == len(values) and tuple(aligned[0])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert {r.lang for r in jobs.phrase_collocations(spark, str(tmp_path)).collect()} == {"und"}
