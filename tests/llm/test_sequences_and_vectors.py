"""Best-fit packing, whitening and the manifest on small made-up tables, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from linksearch.llm import best_fit_packing, merkle_manifest, token_ids, whitening

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id bigint, text string, length string"  # length: a clashing extra column


# --- packing -----------------------------------------------------------------

def plain_best_fit(lengths, capacity):
    """Number of sequences when the longest piece goes to the fullest sequence that holds it."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_best_fit_piece_by_piece(seed):
    draw = random.Random(seed)
    capacity = draw.choice([5, 16, 100])
    lengths = [draw.randint(1, capacity) for _ in range(draw.randint(1, 400))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    taken, used = {}, {n: 0 for n in counts}
    for length, first, last, each, sequence, place in best_fit_packing.plan_slots(counts, capacity):
        assert first == used[length] + 1
        used[length] = last
        for k in range(last - first + 1):
            at = place + k % each * length
            taken.setdefault(sequence + k // each, []).append((at, at + length))
    assert used == counts
    assert sorted(taken) == list(range(plain_best_fit(lengths, capacity)))
    for spans in taken.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])] and spans[-1][1] <= capacity


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_equal_the_library(file):
    from tokenizers import Tokenizer

    content = open(os.path.join(os.path.dirname(TOKENIZER), file), encoding="utf-8").read()
    library, encode = Tokenizer.from_str(content), token_ids.id_encoder(content)
    odd = ["", " \n\t", "<|endoftext|> a<|endoftext|>b.", "İstanbul ŉa don't it's DON'T.", "½² ß ſt ǅ x. a..! .a (b) c)",
           "é ́a ΑΣ. 中文。 a\tb\x1cc\x0bd\x85e　f", "\r\nword,word word?! word'", "\U0001F600x \U00010400", "a" * 9000]
    for text in [*odd, " ".join(odd)]:
        assert encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_packed_pieces_give_the_texts_back(spark):
    from tokenizers import Tokenizer

    draw = random.Random(1)
    texts = [None, "", " \n", "word " * 5000, "same", "same"] + [" ".join(draw.choices(["tree", "sun", "é.", "of"], k=draw.randint(1, 90))) for _ in range(200)]
    rows = [(i // 2 if i < 4 else i, t, "x") for i, t in enumerate(texts)]  # two ids stand on two rows each
    got = best_fit_packing.pack_best_fit(spark.createDataFrame(rows, DOCS), TOKENIZER, capacity=64).collect()
    library = Tokenizer.from_file(TOKENIZER)
    want = sorted((i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t, _ in rows)
    texts_back, whole = [], {}
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert len(r["ids"]) == 4 * r["length"] and r["start"] == 64 * r["piece"]
        whole.setdefault(r["doc_id"], []).append(bytes(r["ids"]))
    for i, _, _ in rows:
        texts_back.append((i, b"".join(whole[i])))
    one_row = {i for i, _ in want if sum(j == i for j, _ in want) == 1}
    assert [x for x in sorted(texts_back) if x[0] in one_row] == [x for x in want if x[0] in one_row]
    assert sum(r["length"] for r in got) == sum(len(ids) // 4 for _, ids in want)
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(n for _, n in spans) <= 64
    assert len(sequences) <= ceil(1.02 * sum(r["length"] for r in got) / 64)
    assert best_fit_packing.pack_best_fit(spark.createDataFrame([], DOCS), TOKENIZER).collect() == []


# --- whitening ---------------------------------------------------------------

def write_embeddings(spark, rows, path):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n string").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_whitening_equals_numpy(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype("float32").tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0], None) for i in range(200)]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    short = (3000, [1.0, 2.0], "x")
    folder = write_embeddings(spark, rows + [short] + [(2000 + i, v, "x") for i, v in enumerate(odd)], tmp_path)
    got = whitening.whitened_embeddings(spark, folder).toPandas()
    x = {i: tuple(np.floor(256 * np.array(v + [0.0] * (6 - len(v)), float)).astype(int).tolist()) for i, v, _ in [*rows, short]}
    fit = np.array(sorted(set(x.values())))
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert sorted(got["vec_id"].unique()) == sorted(x) and len(got) == 4 * len(x)
    assert (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    for c in range(1, 5):
        part = got[got["component"] == c].set_index("vec_id")
        want = np.array([(np.array(x[i]) - sums / n) @ axes[:, -c] / np.sqrt(values[-c]) for i in part.index])
        sign = np.sign(part["whitened"].iloc[0] * want[0])
        assert np.allclose(part["whitened"], sign * want, atol=1e-9)
        assert np.allclose(part["explained"], values[-c] / values.sum())
        assert part["deviation"].tolist() == [sum((n * a - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in part.index]


def test_whitening_by_panels_is_the_same(spark):
    rng = np.random.default_rng(1)
    table = spark.createDataFrame([(v,) for v in rng.integers(-500, 500, size=(200, 5)).tolist()], "x array<bigint>")
    whole, cut = (whitening.fit_whitening(table, 5, panel_rows=size) for size in (1000, 64))
    assert np.allclose(whole.explained, cut.explained) and cut.identity_error < 1e-9
    for a, b in zip(*(sorted(fit.rows.collect()) for fit in (whole, cut))):
        assert np.allclose(np.abs(a["whitened"]), np.abs(b["whitened"]))


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [], "x")], [(1, [0.5, 0.5], "x"), (2, [0.5, 0.5], "x")]])
def test_whitening_without_variance(spark, tmp_path, rows):
    got = whitening.whitened_embeddings(spark, write_embeddings(spark, rows, tmp_path)).collect()
    assert all(r["whitened"] is None and r["deviation"] == 0 and r["identity_error"] is None for r in got)
    assert len(got) == 2 * len([r for r in rows if r[1]])


# --- manifest ----------------------------------------------------------------

def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves, fanout=3):
    """The root and, for each leaf, the digests of the other nodes of its runs."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            proof += [x for j, x in enumerate(nodes) if j // fanout == i // fanout and j != i]
        at = [i // fanout for i in at]
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2])
def test_manifest_equals_a_plain_tree(spark, levels, monkeypatch):
    monkeypatch.setattr(merkle_manifest.prove, "__defaults__", (3, levels))
    sizes = {None: 1, "a": 2, "b": 10, "é": 28, "c": 82, "B": 3, "": 54}
    draw = random.Random(3)
    ids = draw.sample(range(10_000), sum(sizes.values()))
    rows = [(ids.pop(), source, draw.choice([None, "", "x: y", "né\n"]), "x") for source, n in sizes.items() for _ in range(n)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, root string")
    leaf = merkle_manifest.row_digest(*map(F.col, ("doc_id", "source", "text")))
    got = {r["doc_id"]: r for r in merkle_manifest.manifest(docs.withColumn("leaf", leaf)).select(
        "*", merkle_manifest.proof_digest("proof").alias("siblings"), merkle_manifest.fold("leaf", "proof").alias("folded")).collect()}
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in groups:
        own = sorted(r for r in rows if r[1] == source)
        trees[source] = [r[0] for r in own], *plain_tree([digest("".join(map(part, r[:3]))) for r in own])
    root, above = plain_tree([trees[s][1] for s in groups])
    assert len(got) == len(rows)
    for source, upper in zip(groups, above):
        members, subroot, proofs = trees[source]
        for doc_id, proof in zip(members, proofs):
            r = got[doc_id]
            assert (r["subroot"], r["root"], r["folded"]) == (subroot, root, root)
            assert r["siblings"] == digest("".join(proof + upper))


def test_manifest_keeps_repeated_rows_and_notices_changes(spark):
    rows = spark.createDataFrame([(None, "a", "t")] * 3 + [(1, "a", "t")] * 20, "doc_id bigint, source string, text string")
    proved = merkle_manifest.manifest(rows.withColumn("leaf", merkle_manifest.row_digest(F.col("doc_id"), F.col("text"))))
    changed = merkle_manifest.row_digest(F.col("doc_id"), F.concat("text", F.lit(" ")))
    held = proved.select((merkle_manifest.fold("leaf", "proof") == F.col("root")).alias("same"),
                         (merkle_manifest.fold(changed, "proof") == F.col("root")).alias("changed")).collect()
    assert len(held) == 23 and all(r["same"] and not r["changed"] for r in held)
    assert merkle_manifest.manifest(rows.limit(0).withColumn("leaf", F.lit("x"))).collect() == []
