"""Operators on embeddings against dense linear algebra and a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenline.llm import vector_duplicates
from ovenline.llm.vector_duplicates import fit_index, joined_roots, linked_nodes, near_duplicate_vectors, unit
from ovenline.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, component int, packed string, n_links string"
UNUSABLE = [None, [], [0.5] * 3, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "p", "n") for i, v in enumerate(vectors)], SCHEMA)


def groups(rng, size, copies, noise):
    """Random vectors, of which each of the first few has ``copies`` near copies."""
    base = rng.standard_normal((size, 12))
    near = np.repeat(base[:3], copies, 0)
    return np.concatenate([base, near + noise * rng.standard_normal(near.shape)]).astype(np.float32)


@pytest.mark.parametrize("rank", [12, 3])
def test_whitening_equals_the_eigenvectors_of_the_covariance(spark, rank):
    rng = np.random.default_rng(rank)
    vectors = np.zeros((400, 12), np.float32)
    vectors[:, :rank] = rng.integers(-9, 10, (400, rank)) * np.arange(1, rank + 1)
    found = whiten_vectors(frame(spark, [*vectors.tolist(), vectors[0].tolist(), *UNUSABLE])).toPandas()
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(whole, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    count = min(4, rank)
    values, axes = values[::-1], axes[:, ::-1][:, :count]
    assert len(found) == 401 * count and set(found["n"]) == {len(fit)}
    wide = found.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(-1, count)[:400]
    wanted = (whole - fit.mean(0)) @ axes / np.sqrt(values[:count])
    assert np.allclose(np.abs(wide), np.abs(wanted), atol=1e-8)
    exact = ((len(fit) * whole - fit.sum(0)) ** 2).sum(1)
    assert found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].astype(int).tolist()[:400] == exact.tolist()
    assert np.allclose(sorted(set(found["explained"]), reverse=True), values[:count] / values.sum())
    assert found["identity_error"].max() < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    for vectors in ([], UNUSABLE, [[1.0] * 12] * 5):
        rows = frame(spark, vectors)
        assert whiten_vectors(rows).count() == 0


def all_pairs(vectors, least):
    rows = unit(vectors.astype(float))
    a, b = np.nonzero(np.triu(rows @ rows.T >= least, 1))
    return np.bincount(np.concatenate([a, b]), minlength=len(rows)), joined_roots(len(rows), a, b)


@pytest.mark.parametrize("core_rows, block_rows", [(256, 2048), (20, 16)])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, core_rows, block_rows):
    """Also where cores are counted and lists are cut into blocks."""
    monkeypatch.setattr(vector_duplicates, "CORE_ROWS", core_rows)
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block_rows)
    vectors = groups(np.random.default_rng(4), 600, 60, 0.12)
    vectors = np.concatenate([vectors, vectors[:40], 2 * vectors[:5], np.zeros((2, 12), np.float32)])
    found = near_duplicate_vectors(frame(spark, [*vectors.tolist(), *UNUSABLE])).orderBy("vec_id").toPandas()
    links, roots = all_pairs(vectors[:-2], 0.9)
    usable = found.iloc[: len(vectors) - 2]
    assert usable["n_links"].sum() >= 0.99 * links.sum() and (usable["n_links"] <= links).all()
    assert (usable["component_id"] == roots).mean() > 0.99
    rest = found.iloc[len(vectors) - 2 :]
    assert (rest["n_links"] == 0).all() and (rest["component_id"] == rest["vec_id"]).all()


def test_lists_named_by_several_centroids_find_the_links(spark):
    """As in tables with more vectors than one centroid a list could part."""
    vectors = unit(groups(np.random.default_rng(8), 900, 30, 0.05).astype(float))
    index = fit_index(vectors, total=200_000, least_cosine=0.9)
    assert index.named > 1
    rows = [(i, 1, bytearray(v.tobytes())) for i, v in enumerate(vectors)]
    found = linked_nodes(spark.createDataFrame(rows, "node long, copies long, packed binary"), index)
    links = found.groupBy("node").agg(F.sum("links").alias("links")).toPandas().set_index("node")["links"]
    wanted, _ = all_pairs(vectors, 0.9)
    assert links.sum() >= 0.99 * wanted.sum() and (links <= wanted[links.index]).all()


def test_empty_tables_of_vectors(spark):
    assert near_duplicate_vectors(frame(spark, [])).count() == 0
    assert near_duplicate_vectors(frame(spark, UNUSABLE)).where("n_links = 0").count() == len(UNUSABLE)
