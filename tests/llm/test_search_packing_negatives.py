import os
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from slabline.llm import hard_negatives, packing, queries, ranked_search
from tests.llm.conftest import made_up_text


def table(data_root, name, folder="sf0.001"):
    return f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{folder}/{name}.parquet')"


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_equals_sql(spark, data_root, folder):
    db = duckdb.connect()
    for name in ("documents", "benchmark"):
        db.execute(table(data_root, name, folder))
    want = sorted(db.execute(ranked_search.RANKING_SQL).fetchall())
    assert want and rows(queries.ranked_documents(spark, f"{data_root}/{folder}")) == want


def ranked_by_hand(docs, items, k):
    split = lambda t: "".join(c.lower() if c.isascii() and c.isalnum() else c if not c.isascii() else " " for c in t or "").split(" ")
    bags = [(i, Counter(x for x in split(t) if x)) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, all_terms = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        found = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // all_terms
            score = sum(int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df[t] + 1)))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in split(text) if t in bag)
            found += [(-score, doc)] * (score > 0)
        out += [(item, r, doc, -score) for r, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_ranking_of_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "the3 stone5 day16 the3 cut-7"), (2, None), (3, ""), (4, "unheard of"), (5, "石3 ÜBER1 über1"), (6, "one"), (6, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(900 + i, "one two") for i in range(30)], "doc_id long, text string"))
    want = ranked_by_hand(docs.collect(), items[:-1], 10)
    assert {item for item, *_ in want} == {1, 5, 6}
    assert rows(ranked_search.search(docs, benchmark)) == want
    assert rows(ranked_search.search(docs, benchmark, block_terms=3)) == want  # items in several blocks
    assert ranked_search.search(no_docs, benchmark).count() == 0
    assert ranked_search.search(docs, benchmark.where("item_id < 0")).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_packing(found, texts, tokenizer_file, longest):
    """Every id lies in exactly one piece, and sequences are full."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= longest and at == own[0].context and at & (at - 1) == 0
        assert len({r.step_id for r in own}) == 1
    return sequences


def test_packing_round_trip(spark, odd_docs, no_docs, tokenizer_file):
    # made-up texts with white space of many kinds and a special token's name
    odd = {500: "a   b  c \n\n d　 e", 501: "x<|endoftext|> y", 502: "  ", 503: "é è  ê\t\tz" * 50, 504: "9" * 5000}
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    check_packing(packing.pack(docs, tokenizer_file, 1).collect(), texts, tokenizer_file, 2048)
    check_packing(packing.pack(docs, tokenizer_file, 1, (64, 128), 256).collect(), texts, tokenizer_file, 128)
    assert packing.pack(no_docs, tokenizer_file, 1).count() == 0


def test_steps_are_balanced():
    packer = packing.Packer((64, 128), step_tokens=1024)
    for i in range(4000):
        packer.add(i, np.arange(1 + i * 37 % 150, dtype="<u4"))
        if packer.waiting > 20000:
            packer.pack(10000)
    packer.finish()
    found = packer.batch().to_pandas()
    steps = found.groupby(["context", "step_id"])["length"].agg(["sum", lambda x: (x**2).sum()])
    full = steps[steps["sum"] == 1024]
    assert full["sum"].sum() > 0.97 * found["length"].sum()
    assert found.groupby("doc_id").size().mean() < 1.5  # most documents stay whole
    assert set(found.groupby("sequence_id")["length"].sum()) <= {1 << i for i in range(8)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_negatives_equal_sql(spark, data_root, folder):
    db = duckdb.connect()
    db.execute(table(data_root, "embeddings", folder))
    want = sorted(db.execute(hard_negatives.NEGATIVES_SQL).fetchall())
    assert want and rows(queries.mined_negatives(spark, f"{data_root}/{folder}")) == want


def negatives_by_hand(vectors, anchors):
    out = []
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a in anchors:
        label, v = vectors[a]
        ranked = sorted((-dot(v, w), i, other) for i, (other, w) in vectors.items() if i != a)
        for score, p, _ in [x for x in ranked if x[2] == label][:5]:
            near = [(s, i) for s, i, other in ranked if other != label and -50 * score <= -100 * s <= -95 * score][:3]
            out += [(a, p, r, i, -score, -s) for r, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_of_odd_rows(spark):
    """Made-up vectors with ties, zeros, repeated rows and wide components."""
    rng = np.random.default_rng(3)
    made = [(i, int(rng.integers(3)), rng.integers(-4, 5, 6).tolist()) for i in range(400)]
    made += [(400, 1, [0] * 6), (401, 2, [10**7] * 6), (402, 2, [1, 1]), (403, 0, [])]
    frame = spark.createDataFrame([(i, k, [float(x) for x in v]) for i, k, v in [*made, made[5]]], "vec_id long, label int, embedding array<double>")
    broken = spark.createDataFrame(
        [(500, None, [1.0]), (501, 1, None), (502, 1, [1.0, None]), (503, 1, [float("nan")]), (504, 1, [float("inf")])], frame.schema)
    whole = hard_negatives.whole_vectors(frame.union(broken), scale=1)
    want = negatives_by_hand({i: (k, v) for i, k, v in made}, [i for i, _, _ in made if i % 20 == 0])
    assert len(want) > 100
    assert rows(hard_negatives.hard_negatives(whole, "id % 20 = 0")) == want
    assert rows(hard_negatives.hard_negatives(whole, "id % 20 = 0", block_anchors=7)) == want
    assert hard_negatives.hard_negatives(whole, "id < 0").count() == 0


def test_sorted_lists_stop_early():
    """A row far above the rest is found without reading the others."""
    rng = np.random.default_rng(4)
    vectors = rng.integers(-10, 11, (4000, 2))
    vectors[77] = 1000, -1000
    lists = hard_negatives.SortedLists(np.arange(4000), np.zeros(4000), vectors)
    (at,), scores = lists.best(np.array([5, -5]), [(0, 1 << 40)], 1, np.zeros(4000, bool))
    assert at.tolist() == [77] and scores[77] == 10000 and np.count_nonzero(scores) < 1000


def test_long_text_is_ranked(spark):
    docs = [(1, made_up_text(5, 60000)), (2, "stone3")]
    items = [(1, "stone3 day4")]
    found = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == ranked_by_hand(docs, items, 10)
