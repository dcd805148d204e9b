import hashlib

import numpy as np

from surveyspark.llm import embedding_duplicates as ed
from surveyspark.llm import near_duplicates as nd
from surveyspark.llm.embedding_duplicates import embedding_duplicates
from surveyspark.llm.exact_duplicates import bucket_directory, directory_bits, exact_duplicates
from surveyspark.llm.graph import connected_components
from surveyspark.llm.near_duplicates import near_duplicates
from tests.llm import brute


def _rows(df, key="doc_id"):
    rows = [r.asDict() for r in df.collect()]
    assert len(rows) == len({r[key] for r in rows})
    return {r[key]: r for r in rows}


def _check_near(docs, words, percent):
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    sets = {k: brute.shingles(t, words) for k, t in texts.items()}
    component = brute.smallest_reachable(sets, brute.similar_pairs(sets, percent))
    found = _rows(near_duplicates(docs, words=words, percent=percent))
    assert {k: r["component_id"] for k, r in found.items()} == component
    assert {k: r["n_shingles"] for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r["kept"] == (component[k] == k) for k, r in found.items())


def test_components_of_chains_stars_and_loose_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 7), (None, 3)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = brute.smallest_reachable({x for l in links for x in l if x}, [l for l in links if l[0]])
    assert found == {k: v for k, v in expected.items() if k != v}


def test_near_duplicates_of_documents(documents):
    _check_near(documents, 3, 85)
    _check_near(documents, 5, 80)


def test_near_duplicates_of_odd_rows(odd_texts, no_texts):
    _check_near(odd_texts, 3, 85)
    assert near_duplicates(no_texts).count() == 0


def test_large_group_of_near_copies_is_split_and_still_joined(spark, monkeypatch):
    """Made-up texts: many variants of one text, a chain whose ends differ, and strangers."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for key in range(600):
        words = list(base)
        words[rng.integers(80)] = f"x{key}"
        rows.append((key, " ".join(words)))
    chain = [f"c{i}" for i in range(200)]
    for key in range(600, 640):
        chain[5 * (key - 600) : 5 * (key - 600) + 3] = [f"d{key}"] * 3
        rows.append((key, " ".join(chain)))
    rows += [(key, " ".join(f"s{key}-{i}" for i in range(50))) for key in range(700, 760)]
    monkeypatch.setattr(nd, "NODE_ROWS", 40)
    monkeypatch.setattr(nd, "BLOCK_ROWS", 50)
    monkeypatch.setattr(nd, "HUBS", 5)
    _check_near(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85)


def test_exact_duplicates(documents, odd_texts, no_texts):
    for docs in (documents, odd_texts):
        groups = {}
        for r in docs.select("doc_id", "text").collect():
            groups.setdefault(r["text"] or "", []).append(r["doc_id"])
        found = _rows(exact_duplicates(docs))
        assert len(found) == sum(map(len, groups.values()))
        for text, ids in groups.items():
            digest = hashlib.sha256(text.encode()).hexdigest()
            for i in ids:
                row = {"doc_id": i, "keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids)}
                assert found[i] == row | {"text_sha256": digest}
    assert exact_duplicates(no_texts).count() == 0


def test_directory_doubles_until_buckets_fit(spark):
    cells = [0] * 5 + [1] * 5 + [40_000] * 3
    keys = spark.createDataFrame([((c << 48) + i - (c >> 15 << 64),) for i, c in enumerate(cells)], "key bigint")
    places = {r["cell"]: (r["depth"], r["bucket"]) for r in bucket_directory(keys, 16, capacity=6).collect()}
    assert places == {0: (16, 0), 1: (16, 1), 40_000: (1, 32_768)}
    assert {r["depth"] for r in bucket_directory(keys, 16, capacity=13).collect()} == {0}
    assert directory_bits(0) == directory_bits(65_536) == 2 and directory_bits(10**12) == 26


def _brute_embeddings(rows, cosine):
    usable = [(i, np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v]
    usable = [(i, v, label) for i, v, label in usable if np.isfinite(v).all() and v.any()]
    links = []
    for n, (i, v, label) in enumerate(usable):
        for j, w, other in usable[:n]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links.append((i, j))
    component = brute.smallest_reachable([r[0] for r in rows], links)
    return {i: (sum(i in l for l in links), component[i]) for i, _, _ in rows}


def test_embedding_duplicates(spark, sf001):
    given = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(16)
    # Made-up vectors around one centre, copies of it, and every kind of unusable vector.
    odd = [(i, (centre + 0.12 * rng.standard_normal(16)).tolist(), i % 2) for i in range(120)]
    odd += [(i, centre.tolist(), 1) for i in range(200, 230)] + [(300, (3 * centre).tolist(), 1)]
    odd += [(400, None, 1), (401, [], 1), (402, [0.0] * 16, 1), (403, [None, 1.0], 1), (404, [float("nan")] * 16, 1)]
    odd += [(405, [float("inf")] * 16, 1), (406, centre.tolist(), None), (407, centre.tolist()[:15], 1)]
    # Chains: the first two of each three are linked with the third, but not with each other.
    for label in range(10, 110):
        middle, aside = np.linalg.qr(rng.standard_normal((16, 2)))[0].T
        ends = [(middle + way * 0.15 * aside).tolist() for way in (1, -1)]
        odd += [(10_000 + 10 * label + i, v, label) for i, v in enumerate([*ends, middle.tolist()])]
    made = spark.createDataFrame(odd, "vec_id bigint, embedding array<float>, label int")
    for vectors in (given, made):
        rows = [tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()]
        found = _rows(embedding_duplicates(vectors), "vec_id")
        assert {k: (r["n_links"], r["component_id"]) for k, r in found.items()} == _brute_embeddings(rows, 0.98)
    assert embedding_duplicates(made.limit(0)).count() == 0


def test_links_in_crowded_labels(spark, monkeypatch):
    """Made-up vectors around many centres, with buckets and blocks so small that every table and block counts."""
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((40, 24))
    rows = [(i, (centres[i % 40] + 0.1 * rng.standard_normal(24)).tolist(), 1) for i in range(1200)]
    monkeypatch.setattr(ed, "BUCKET_ROWS", 20)
    monkeypatch.setattr(ed, "BLOCK_ROWS", 16)
    found = _rows(embedding_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")), "vec_id")
    expected = _brute_embeddings(rows, 0.98)
    links = [sum(e[0] for e in expected.values()), sum(r["n_links"] for r in found.values())]
    assert links[0] > 5000 and 0.999 * links[0] <= links[1] <= links[0]
    assert ed.hash_shape(10**9, 0.98)[0] < 60
