import math
import os
from collections import deque

import numpy as np
import pytest
from sortfloor.operators import image as I
from sortfloor.plans import maps as P

JOBS = ["wafer_extent", "wafer_map", "failure_mask", "grid_density", "disc_fail_share", "radial_density",
        "sector_density"]


def _bfs_sizes(mask, eight):
    R, C = mask.shape
    seen = np.zeros_like(mask, dtype=bool)
    sizes = []
    steps = [(0, 1), (1, 0), (0, -1), (-1, 0)] + ([(1, 1), (1, -1), (-1, 1), (-1, -1)] if eight else [])
    for r in range(R):
        for c in range(C):
            if mask[r, c] and not seen[r, c]:
                q, n = deque([(r, c)]), 0
                seen[r, c] = True
                while q:
                    a, b = q.popleft()
                    n += 1
                    for dr, dc in steps:
                        x, y = a + dr, b + dc
                        if 0 <= x < R and 0 <= y < C and mask[x, y] and not seen[x, y]:
                            seen[x, y] = True
                            q.append((x, y))
                sizes.append(n)
    return sizes


def test_clusters_match_breadth_first_search():
    rng = np.random.default_rng(7)
    for p in (0.05, 0.3, 0.55, 0.9):
        for _ in range(5):
            m = rng.random((17, 23)) < p
            f, n4, c4, c8 = I.cluster_summary(m)
            s4, s8 = _bfs_sizes(m, False), _bfs_sizes(m, True)
            assert (f, n4, c4, c8) == (int(m.sum()), len(s4), max(s4, default=0), max(s8, default=0))


def test_largest_cluster_job(spark, sf001):
    rows = P.largest_cluster(spark, sf001).collect()
    assert rows and all(r.cluster_4 <= r.cluster_8 <= r.failing for r in rows)


def test_shape_measures_of_a_block():
    m = np.zeros((6, 8), dtype=bool)
    m[2:4, 2:6] = True
    got = I.shape_measures(m)
    assert np.allclose(got, [8, 8, 4.47214, 2, 0.89443, 1], atol=1e-5)


def test_corner_touching_cells():
    m = np.zeros((5, 5), dtype=bool)
    m[1, 1] = m[2, 2] = True
    assert I.largest_region(m, False).sum() == 1
    assert I.largest_region(m, True).sum() == 2
    assert I.polar_geometry(np.zeros((5, 5), dtype=bool)) == [0.0] * 6


def test_ties_go_to_first_cluster_in_raster_order():
    m = np.zeros((5, 5), dtype=bool)
    m[0, 3:5] = True
    m[3, 0:2] = True
    region = I.largest_region(m, True)
    assert region[0, 3] and not region[3, 0]


def test_diagonal_projection_at_zero_degrees():
    n = 12
    feats = I.polar_radon(np.eye(n)[None], n)
    assert math.isclose(feats[0, 0], 1.0, abs_tol=1e-12) and abs(feats[0, 20]) < 1e-12


def test_spline_reproduces_cubics():
    n = 9
    x = np.arange(n)
    S = I.spline_matrix(n, 31)
    xn = np.linspace(0, n - 1, 31)
    assert np.allclose(S @ (x ** 3 - x), xn ** 3 - xn)


def test_grid_density_of_top_left_cell():
    m = np.zeros((1, 5, 5))
    m[0, 0, 0] = 1
    d = I.grid_densities(m, 5, 5)[0]
    assert d[0] == 20 and d[3] == 20 and all(v == 0 for i, v in enumerate(d) if i not in (0, 3))


def test_sectors_follow_atan2_on_odd_and_even_sides():
    for n in (7, 8, 26):
        dy, dx, c = I.polar_offsets(n, n)
        secs = I.sector_masks(n, n)
        ang = np.arctan2(dy, dx)
        for k in range(8):
            lo, hi = -math.pi + k * math.pi / 4, -math.pi + (k + 1) * math.pi / 4
            expect = (ang >= lo) & (ang < hi)
            # Points exactly on a boundary can differ by rounding in atan2;
            # the exact rule decides those, so compare elsewhere.
            off = ~np.isclose(np.abs(dx), np.abs(dy)) & (dx != 0) & (dy != 0)
            assert np.array_equal(secs[k][off], expect[off])


def test_feature_tables_have_named_columns(spark, sf0001):
    from sortfloor.schemas import FEATURE_NAMES
    polar = P.polar_features(spark, sf0001)
    assert polar.columns == ["map_id", "label", *FEATURE_NAMES] and len(FEATURE_NAMES) == 59
    grid = P.grid_features(spark, sf0001)
    assert grid.columns == ["lot", "wafer", "sbin", *FEATURE_NAMES]
    assert polar.count() == P.labelled_maps(spark, sf0001).count()


def test_small_maps_get_null_grid_features(spark):
    from sortfloor.operators import maps as M
    from sortfloor.plans.maps import grid_feature_vectors
    rows = [("L", "1", 5, 4, 4, [1] * 16), ("L", "2", 5, 5, 6, [0, 1] * 15)]
    masks = spark.createDataFrame(rows, "lot string, wafer string, sbin int, n_rows int, n_cols int, "
                                        "cells array<tinyint>")
    got = {r.wafer: r.features for r in grid_feature_vectors(masks).collect()}
    assert got["1"] is None and len(got["2"]) == 59
    dens = {r.wafer: r.density for r in M.grid_density(masks).collect()}
    assert dens["1"] is None and len(dens["2"]) == 13


def test_projections_of_simple_shapes():
    bar = np.zeros((1, 20, 24))
    bar[0, 5:9, 6] = 1
    # The central square starts at column 2.  The bar of four cells stands
    # upright at 0 degrees and lies flat at 90.
    upright, *_ = found = I.grid_sinogram(bar)[0]
    assert len(found) == 24 and upright.tolist() == [4.0 if c == 4 else 0.0 for c in range(20)]
    flat = np.round(found[12], 9)
    assert sorted(flat)[-5:] == [0, 1, 1, 1, 1] and np.ptp(np.flatnonzero(flat)) == 3


def test_projections_of_a_large_map():
    assert np.isfinite(I.grid_radon(np.ones((2, 200, 200)), 200, 200)).all()


def test_hull_works_on_plain_numbers():
    grid = np.argwhere(np.ones((5, 7))) * 1.0
    assert sorted(map(tuple, I._hull(grid).tolist())) == [(0.0, 0.0), (0.0, 6.0), (4.0, 0.0), (4.0, 6.0)]


def test_large_batches_are_measured_in_small_stacks():
    import pandas as pd
    from sortfloor.operators import image as I
    rng = np.random.default_rng(4)
    sides = pd.Series([40] * 900 + [7] * 5)
    cells = pd.Series([rng.integers(0, 2, n * n) for n in sides])
    seen = []
    for pos, rows, cols, stack in I._by_shape(sides, sides, cells):
        assert stack.size <= 1_000_000 and stack.shape == (len(pos), rows, cols)
        assert all((m.ravel() == cells[p]).all() for p, m in zip(pos, stack))
        seen += pos.tolist()
    assert sorted(seen) == list(range(905))
