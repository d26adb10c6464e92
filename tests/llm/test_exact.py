import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesfeed.llm import knn_join, simhash
from seriesfeed.llm.bpe import decode_ids, default_folder, encode_texts
from seriesfeed.llm.components import connected_components
from seriesfeed.llm.knn_join import top_k_join
from seriesfeed.llm.packing import END_OF_DOCUMENT, pack_documents
from seriesfeed.llm.samples import drawn
from seriesfeed.llm.sharding import cut_evenly, shard_documents
from seriesfeed.llm.simhash import deal_shards, keep_one_of_each, link_prints, similar_documents


def test_ids_and_decoded_texts_equal_the_library(odd):
    file = os.path.join(default_folder(), "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = decode_ids(encode_texts(odd, file), file).collect()
    ids = {x.text: library.encode(x.text or "", add_special_tokens=False).ids for x in odd.collect()}
    assert Counter(tuple(x.ids) for x in found) == Counter(tuple(ids[x.text]) for x in odd.collect())
    assert all(x.decoded == library.decode(x.ids, skip_special_tokens=False) for x in found)


def test_packed_pieces_make_up_every_document(odd, none):
    file = os.path.join(default_folder(), "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    pieces = pack_documents(odd.where("doc_id <> 4"), file, capacity=64).toPandas().sort_values(["doc_id", "start"])
    texts = {x.doc_id: x.text for x in odd.collect()}
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
        assert own.doc_tokens.eq(len(ids)).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own.length.sum()
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and total <= 64 and total & (total - 1) == 0
    assert pack_documents(none, file).count() == 0


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(knn_join, "GROUP_QUERIES", 8)
    monkeypatch.setattr(knn_join, "BLOCK_ROWS", 64)
    random = np.random.default_rng(1)
    vectors = random.integers(-9, 9, (400, 6)).astype(float)
    vectors[:150] = vectors[0]  # a common vector, and with it many ties
    rows = [(i, x.tolist(), "mine") for i, x in enumerate(vectors)] + [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 6, ""), (None, [1.0] * 6, "")]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>, score string")
    found = {(x.query_id, x.rank): (x.vec_id, x.score) for x in top_k_join(data.where("vec_id % 10 = 0 OR vec_id > 800"), data, 5).collect()}
    expected = {}
    for query in range(0, 400, 10):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        expected |= {(query, k + 1): (i, scores[i]) for k, i in enumerate(best)}
    assert found == expected
    assert top_k_join(data, data.where("false"), 5).count() == 0 and top_k_join(data.where("false"), data, 5).count() == 0


def test_linked_prints_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 300)
    monkeypatch.setattr(simhash, "_LEAF", 50)
    random = np.random.default_rng(2)
    base = random.integers(0, 1 << 63, 2000, dtype=np.uint64)
    near = base[:500] ^ (np.uint64(1) << random.integers(0, 60, 500, dtype=np.uint64))
    crowd = base[7] ^ (np.uint64(3) << random.integers(0, 20, 200, dtype=np.uint64))
    prints = random.permutation(np.unique(np.concatenate([base, near, crowd])))
    linked = np.bitwise_count(prints[:, None] ^ prints) <= 3
    root = np.arange(len(prints))
    while (new := np.where(linked, root, len(root)).min(axis=1)).tolist() != root.tolist():
        root = new
    assert link_prints(prints, 3).tolist() == root.tolist()
    groups = _groups(spark, prints)
    assert all(groups[i] & groups[k] for i, k in zip(*np.nonzero(linked)))
    assert {len(x) for x in groups.values()} == {4}


def _groups(spark, prints, distance=3):
    table = spark.createDataFrame([(i, x) for i, x in enumerate(prints.view(np.int64).tolist())], "first long, fingerprint long")
    held = {}
    for x in deal_shards(table, len(prints), distance).collect():
        held.setdefault(x["first"], set()).add((x.shard, x.one, x.other))
    return held


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_fingerprints_close_to_a_common_one_are_spread_over_groups(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 100)
    random = np.random.default_rng(4)
    flips = np.uint64(1) << random.integers(0, 64, (1500, 4), dtype=np.uint64)
    prints = np.unique(np.uint64(0xF0F0_1234_5678_9ABC) ^ np.bitwise_xor.reduce(flips, axis=1))
    groups = _groups(spark, prints, distance)
    sizes = Counter(x for own in groups.values() for x in own)
    assert len(sizes) > 4 and max(sizes.values()) < 300
    linked = np.bitwise_count(prints[:, None] ^ prints) <= distance
    assert all(groups[i] & groups[k] for i, k in zip(*np.nonzero(linked)))


def test_components_of_a_long_chain_and_a_star(spark):
    links = spark.range(1, 40).selectExpr("id AS node", "id - 1 AS other").union(spark.range(101, 400).selectExpr("id", "100L")).union(spark.range(5, 6).selectExpr("id", "id"))
    found = {x.node: x.root for x in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 40)} | {i: 100 for i in range(101, 400)}


def test_near_duplicates_of_odd_rows(odd, none):
    found = {(x.doc_id, x.component_id) for x in similar_documents(odd).collect()}
    assert {(2, 2), (3, 2), (4, 2), (10, 10), (11, 10)} <= found
    assert similar_documents(odd).count() == odd.count()
    kept = keep_one_of_each(odd)
    ids = [x.doc_id for x in kept.collect()]
    assert kept.columns == odd.columns and len(ids) == len(set(ids)) and {2, 10, None} <= set(ids) and not {3, 4, 11} & set(ids)
    assert keep_one_of_each(none).count() == 0


@pytest.mark.parametrize("sizes", [[5], [], [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9], [1] * 30 + [100] + [1] * 30])
def test_cuts_reach_the_least_capacity(sizes):
    from functools import cache

    @cache
    def least(start, shards):
        if shards == 1:
            return sum(sizes[start:])
        return min(max(sum(sizes[start:stop]), least(stop, shards - 1)) for stop in range(start, len(sizes) + 1))

    cuts = [0, *cut_evenly(sizes, 4), len(sizes)]
    assert cuts == sorted(cuts)
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == least(0, 4)


def test_shards_keep_equal_texts_and_number_rows(odd, none):
    more = odd.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5))))
    found = shard_documents(more, shards=4).toPandas()
    assert len(found) == more.count() and found.groupby("text_crc32").shard.nunique().max() == 1
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert found[found.doc_id == 2]["size"].eq(16).all()
    assert shard_documents(none).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf_small):
    import corpus_pipeline

    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept = corpus_pipeline.apply_quality_rules(spark, documents, sf_small)
    assert kept.columns == documents.columns and 0.6 * documents.count() < kept.count() < documents.count()
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.select("doc_id").distinct().count() > 0.6 * documents.count()
    assert hashlib.sha256(bytes(packed.first().ids)).digest()


def test_repeated_rows_of_a_query_leave_its_neighbours_whole(spark):
    # Forty copies of the query's own row lie nearer than all others.
    rows = [(0, [10.0, 0.0])] * 40 + [(i, [float(-i), 10.0]) for i in range(1, 31)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_k_join(data.where("vec_id = 0"), data, 5).orderBy("rank").collect()
    assert [(x.query_id, x.rank, x.vec_id, x.score) for x in found] == [(0, i, i, -10.0 * i) for i in range(1, 6)]


def test_long_runs_and_words_have_the_library_s_ids(spark):
    packed = os.path.join(default_folder(), "byte_bpe_50k.json")
    texts = [" " * 10**6, "a" + "\n" * 10**6 + "b", "x" * 20_000 + " " * 1200 + "y<|endoftext|>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(rows, packed).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*Tokenizer.from_file(packed).encode(texts[doc_id], add_special_tokens=False).ids, END_OF_DOCUMENT]
    words = os.path.join(default_folder(), "word_bpe_49k.json")
    text = "".join(np.random.default_rng(4).choice(list("etaoinshr"), 100_000)) + " end"
    found = encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), words).first()
    assert found.ids == Tokenizer.from_file(words).encode(text, add_special_tokens=False).ids


def test_samples_keep_their_size_however_many_rows_there_are(spark):
    ids = spark.range(200_000)
    for rows in (10**6, 10**9, 10**13):
        # A table of so many rows would have this many of the ids below in its sample.
        found = ids.where(drawn(F.col("id"), rows // 100, rows)).count()
        assert 1700 < found < 2300
    assert ids.where(drawn(F.col("id"), 10, 5)).count() == 200_000
