"""The Merkle manifest against a plain version that builds the whole tree in memory."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from votestar.llm import manifests

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root of ``nodes``, and for each of them its place and siblings by level."""
    ways: list[list] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at, node in enumerate(run):
                for i in under[node]:
                    ways[i].append((at, [nodes[j] for j in run if j != node]))
        under = [[i for node in run for i in under[node]] for run in runs]
        nodes = [digest(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], ways


def expected(rows) -> list[tuple]:
    """The manifest's result columns by document, worked out plainly."""
    groups: dict = {}
    for doc_id, text, lang, source, n_chars, _ in rows:
        own = leaf(doc_id, source, lang, n_chars, text)
        chosen = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0
        lower = text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        groups.setdefault(lang, []).append((doc_id, own, leaf(doc_id, source, lang, n_chars, lower) if chosen else own))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = {}
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        parts[lang] = tree([own for _, own, _ in groups[lang]])
    root, above = tree([parts[lang][0] for lang in langs])
    out = []
    for lang, upper in zip(langs, above):
        subroot, ways = parts[lang]
        for (doc_id, own, changed), way in zip(groups[lang], ways):
            node = changed
            for at, siblings in way + upper:
                node = digest(*siblings[:at], node, *siblings[at:])
            proof = digest(*(s for _, siblings in way + upper for s in siblings))
            out.append((doc_id, own, subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def found(spark, rows, folder, levels=manifests.LEVELS) -> list[tuple]:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, manifests.document_manifest(spark, folder, levels).collect()), key=str)


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_plain_tree(spark, scratch_dir, levels):
    rows = [(i, f"Text {i} É", ("en", "fr", None, "", "é")[0 if i % 3 else i % 5], "web", i, "x") for i in range(700)]
    rows += [(7, "again", "en", None, None, None), (7, "again", "en", None, None, None), (None, None, "en", "web", 0, "x"),
             (800, "", "zz", "", None, "x"), (801, "A" * 5000, "yy", "web", 1, "x")]
    assert found(spark, rows, scratch_dir, levels) == expected(rows)


@pytest.mark.parametrize("count", [0, 1, 8, 9])
def test_small_tables(spark, scratch_dir, count):
    rows = [(i, "A", "en", "web", 1, None) for i in range(count)]
    assert found(spark, rows, scratch_dir) == (expected(rows) if rows else [])


def test_some_leaves_alone(spark):
    rows = spark.range(100).select("id", manifests.digest_of(manifests.F.col("id")).alias("leaf"), manifests.F.lit("a").alias("lang"))
    manifest = manifests.build_manifest(rows, key="id")
    some = manifests.prove(manifest, manifest.leaves.where("row.id IN (3, 99)"))
    ends = some.select("row.id", manifests.root_from(manifests.F.col("row.leaf"), manifests.F.col("proof")).alias("root")).collect()
    assert sorted(ends) == [(3, manifest.root), (99, manifest.root)]
