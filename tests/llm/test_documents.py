"""Operators on documents against brute force, over odd rows."""

import collections
import hashlib
import math
import re

from pyspark.sql import functions as F

from slabline.llm.decontamination import drop_leaks, find_leaks
from slabline.llm.fingerprints import edited_fingerprints, fingerprint, likeness, merged, paragraph_sums
from slabline.llm.line_dedup import LineIndex, drop_repeated_lines
from slabline.llm.mixing import mix, mixture, source_targets
from slabline.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from slabline.llm.ngram_scoring import score_texts
from slabline.llm.substring_dedup import without_repeated_passages
from tests.llm.conftest import made_up_text

SPACE = " \t\n\r\x0b\x0c"
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates_equal_all_pairs(odd_docs):
    texts = texts_of(odd_docs)
    sets = {}
    for d, t in texts.items():
        w = words((t or "").translate(LOWER))
        sets[d] = {tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()
    least = {d: d for d in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    # small blocks, so that groups are compared in several tasks
    got = by_id(near_duplicate_groups(odd_docs, words_per_shingle=4, block_shingles=150))
    assert {d: (r["n_shingles"], r["component_id"], r["kept"]) for d, r in got.items()} == {
        d: (len(sets[d]), least[d], least[d] == d) for d in texts}


def test_near_duplicate_stage_keeps_columns(odd_docs, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema and 0 < kept.count() < odd_docs.count()
    assert drop_near_duplicates(no_docs).count() == 0


def repeated_lines(texts, least=5):
    holders = collections.defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for d, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(d)
    out = {}
    for d, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < least or max(holders[key(x)]) == d]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_follow_additions_and_removals(spark, odd_docs, no_docs):
    texts = texts_of(odd_docs)
    index = LineIndex(spark)
    late = F.col("doc_id") % 3 == 0
    index.add(odd_docs.where(~late))
    index.add(odd_docs.where(late))

    def cleaned(docs):
        return {r["doc"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in index.clean(docs).collect()}

    assert cleaned(odd_docs) == repeated_lines(texts)
    assert sum(x[1] for x in repeated_lines(texts).values()) > 0
    index.remove(odd_docs.where(late))
    rest = odd_docs.where(~late)
    assert cleaned(rest) == repeated_lines(texts_of(rest))
    assert drop_repeated_lines(no_docs).schema == odd_docs.schema


def test_documents_emptied_by_the_line_stage_go(spark):
    line = "This made-up line is long enough to be counted."
    texts = [f"{line}\n \n{line}"] * 6 + [line + "\nown", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert texts_of(drop_repeated_lines(docs)) == {6: line + "\nown", 7: "", 8: None}


def test_passages_equal_a_table_of_windows(odd_docs, no_docs):
    texts, first, expected = texts_of(odd_docs), {}, {}
    for d in sorted(texts):
        w = words(texts[d])
        keep = [True] * len(w)
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i : i + 50]), d) < d:
                keep[i : i + 50] = [False] * 50
        expected[d] = (len(w), len(w) - sum(keep), " ".join(x for x, k in zip(w, keep) if k))
    # one shard, several shards, and sequences too wide for a shard
    for shard_words in (1_000_000, 500, 100):
        got = by_id(without_repeated_passages(odd_docs, shard_words=shard_words))
        assert {d: (r["n_words"], r["n_removed"], r["kept"]) for d, r in got.items()} == expected
    assert sum(x[1] for x in expected.values()) > 200
    assert without_repeated_passages(no_docs).count() == 0


def test_targets_share_what_small_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 1000)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # a, b and c stop at twice their size; null, with weight 5 again, takes the rest
    assert targets == {"a": 20, "b": 200, "c": 200, None: 1.5 * 1210 - 420}


def test_mixture_is_whole_and_repeatable(spark, odd_docs, no_docs):
    rows = [(i, " ".join("w" * (i % 50 + 1)), "ab"[i % 3 > 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixture(docs).groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("t")).collect()
    assert all(abs(r["n"] / r["t"] - 1) < 0.02 for r in taken)
    got = by_id(mixture(odd_docs))
    assert {d: r["size"] for d, r in got.items()} == {d: len(words(t)) for d, t in texts_of(odd_docs).items()}
    assert got == by_id(mixture(odd_docs.repartition(5)))
    assert mix(odd_docs).count() == sum(r["copies"] for r in got.values())
    assert mix(no_docs).count() == 0


def test_leaks_are_found_with_edits(spark, odd_docs, no_docs):
    item = made_up_text(500, 40)
    edited = item.replace("1", "7", 2).upper().replace(" ", "\n ", 3)
    docs = spark.createDataFrame(
        [(1, "before " + item + " after"), (2, made_up_text(7, 300) + edited), (3, made_up_text(8, 300)), (4, None), (5, "")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, "short"), (None, item), (7, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == {(1, 9), (2, 9)}
    assert sorted(texts_of(drop_leaks(docs, benchmark))) == [3, 4, 5]
    assert drop_leaks(odd_docs, benchmark.where("item_id < 0")).count() == odd_docs.count()
    assert drop_leaks(no_docs, benchmark).count() == 0


def test_leaks_of_any_window_and_of_short_items(spark):
    item = made_up_text(501, 60)[:300].encode("ascii", "replace").decode()
    quotes = [item[i : i + 96] for i in range(0, 200, 9)]
    edited = [q[:20] + "#" + q[21:40] + "##" + q[40:60] + q[62:] for q in quotes]  # five edits
    others = ["It is Blue  Granite, she said", "blue granites", "x" * 200, "blue", "granite"]
    texts = [f"{made_up_text(i, 9)} @@@@@@@@ {q} @@@@@@@@" for i, q in enumerate(quotes + edited)] + others
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, item), (2, " blue granite"), (3, " ")], "item_id long, text string")
    n = len(quotes)
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_leaks(docs, benchmark).collect()}
    assert set(got) == {*((i, 1) for i in range(2 * n)), (2 * n, 2)}
    assert all(got[i, 1] == 0 for i in range(n)) and all(0 < got[i, 1] <= 5 for i in range(n, 2 * n))


def test_base_scores_equal_word_frequencies(odd_docs, no_docs):
    texts = {d: words((t or "").translate(LOWER)) + [None] for d, t in texts_of(odd_docs).items()}
    counts = collections.Counter(w for d, t in texts.items() if d % 2 for w in t)
    total = sum(counts.values())
    got = by_id(score_texts(odd_docs, F.col("doc_id") % 2 == 1))
    for d, t in texts.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert math.isclose(got[d]["base_score"], base, abs_tol=1e-6)
        assert (got[d]["n_tokens"], got[d]["n_known"], got[d]["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert got[d]["score"] < 0
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert score_texts(odd_docs, F.lit(False)).where("n_known = 0").count() == len(texts)


def test_bigrams_of_rare_words_are_learned(spark):
    # 6,000 made-up words with one ending, each always before the same other one
    pairs = [f"{i}xx {i * 7 % 6000}yy" for i in range(6000)]
    rows = [(i, " ".join(pairs[i::60])) for i in range(60)]
    rows += [(100, " ".join(pairs[:50])), (101, " ".join(f"{i}xx {i * 7 % 6000 + 1}yy" for i in range(50)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = by_id(score_texts(docs, F.col("doc_id") < 100))
    assert whole[100]["n_known"] == whole[101]["n_known"] == 101
    assert whole[100]["score"] > whole[101]["score"] + 50
    in_passes = by_id(score_texts(docs, F.col("doc_id") < 100, pass_bytes=10_000))
    for d, row in whole.items():
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(row, in_passes[d]))


def likeness_of_strings(a, b):
    """Likeness worked out from two fingerprints alone."""
    if a == b:
        return 1.0
    vectors = []
    for text in (a, b):
        n = int(text[32:40], 16)
        counts = [int(text[i : i + 4], 16) for i in range(40, len(text), 4)]
        vectors.append([(2 * c - n + 65536) % 131072 - 65536 for c in counts])
    dot = lambda x, y: sum(p * q for p, q in zip(x, y))
    x, y = vectors
    norm = math.sqrt(dot(x, x) * dot(y, y))
    return min(max(dot(x, y) / norm, 0), 1) if norm else 0.0


def test_fingerprints_add_up_and_follow_edits(spark, odd_docs, no_docs):
    texts = sorted((d, t or "") for d, t in texts_of(odd_docs).items())
    got = by_id(edited_fingerprints(odd_docs))
    for i, (d, t) in enumerate(texts):
        quarter = len(t) // 4
        edited = t[: len(t) - quarter] + texts[(i + 1) % len(texts)][1][:quarter]
        assert (got[d]["n_chars"], got[d]["edited_sha256"]) == (len(t), sha(edited))
        assert 0 <= got[d]["near_edited"] <= 1 and 0 <= got[d]["near_next"] <= 1
        assert (got[d]["fingerprint"] == got[d]["edited_fingerprint"]) == (t == edited)
        own, following = got[d]["fingerprint"], got[texts[(i + 1) % len(texts)][0]]["fingerprint"]
        assert math.isclose(got[d]["near_edited"], likeness_of_strings(own, got[d]["edited_fingerprint"]), abs_tol=1e-9)
        assert math.isclose(got[d]["near_next"], likeness_of_strings(own, following), abs_tol=1e-9)
    assert edited_fingerprints(no_docs).count() == 0

    parts = spark.createDataFrame([(0, "a\nb"), (1, "c"), (2, "c\nb\na"), (3, "x\ny\nz")], "i int, text string")
    sums = {r["i"]: r["sums"] for r in paragraph_sums(parts, ["i"]).collect()}
    row = spark.createDataFrame([tuple(sums[i] for i in range(4))], "a array<long>, b array<long>, c array<long>, d array<long>")
    a, b, c, d = map(F.col, "abcd")
    assert row.select(
        fingerprint(merged(a, b)) == fingerprint(c), fingerprint(merged(c, b, -1)) == fingerprint(a),
        likeness(c, merged(b, a)) == 1, likeness(c, d) < 0.5).first() == (True,) * 4


def test_mixing_keeps_a_column_of_its_name(odd_docs):
    mixed = mix(odd_docs.withColumn("Copy", F.lit("own")))
    assert mixed.columns == [*odd_docs.columns, "Copy", "copy_"] and mixed.where("Copy <> 'own' or copy_ < 1").count() == 0
