"""Per-map image features: connected clusters, shape measures and Radon
projection statistics.

These run inside Spark tasks on Arrow batches of map rows.  The projection
and spline resampling are linear maps, so they are built once per map shape
and applied to all maps of that shape in a batch with one matrix product.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQRT2 = math.sqrt(2.0)


# ------------------------------------------------------------- clusters ---

def label_clusters(mask: np.ndarray, eight: bool) -> np.ndarray:
    """Component label of every cell (-1 off the mask).  A component's label
    is the raster index of its first cell.  Union by minimum label with
    pointer jumping, vectorised over all edges of the map at once."""
    R, C = mask.shape
    flat = mask.ravel().astype(bool)
    idx = np.flatnonzero(flat)
    out = np.full(R * C, -1, dtype=np.int64)
    if idx.size == 0:
        return out
    pos = np.full(R * C, -1, dtype=np.int64)
    pos[idx] = np.arange(idx.size)
    r, c = np.divmod(idx, C)
    offsets = [(0, 1), (1, 0)] + ([(1, 1), (1, -1)] if eight else [])
    us, vs = [], []
    for dr, dc in offsets:
        rr, cc = r + dr, c + dc
        ok = (rr >= 0) & (rr < R) & (cc >= 0) & (cc < C)
        nb = np.where(ok, rr * C + cc, 0)
        ok &= flat[nb]
        us.append(np.flatnonzero(ok))
        vs.append(pos[nb[ok]])
    u, v = np.concatenate(us), np.concatenate(vs)
    lab = np.arange(idx.size)
    while u.size:
        lu, lv = lab[u], lab[v]
        if np.array_equal(lu, lv):
            break
        m = np.minimum(lu, lv)
        np.minimum.at(lab, lu, m)
        np.minimum.at(lab, lv, m)
        while True:
            nxt = lab[lab]
            if np.array_equal(nxt, lab):
                break
            lab = nxt
    out[idx] = idx[lab]
    return out


def largest_region(mask: np.ndarray, eight: bool) -> np.ndarray:
    """Boolean mask of the largest cluster; on equal size the one whose first
    cell comes first in raster order."""
    labels = label_clusters(mask, eight)
    live = labels[labels >= 0]
    if live.size == 0:
        return np.zeros(mask.shape, dtype=bool)
    ids, counts = np.unique(live, return_counts=True)
    best = ids[counts == counts.max()].min()
    return (labels == best).reshape(mask.shape)


def cluster_summary(mask: np.ndarray) -> tuple[int, int, int, int]:
    """(failing cells, edge-connected clusters, largest edge cluster,
    largest edge-or-corner cluster)."""
    failing = int(mask.sum())
    if failing == 0:
        return 0, 0, 0, 0
    l4 = label_clusters(mask, False)
    l8 = label_clusters(mask, True)
    _, c4 = np.unique(l4[l4 >= 0], return_counts=True)
    _, c8 = np.unique(l8[l8 >= 0], return_counts=True)
    return failing, int(c4.size), int(c4.max()), int(c8.max())


# ------------------------------------------------------ shape measures ---

# Perimeter contribution of each border-cell neighbourhood code.
_PERIMETER_WEIGHT = np.zeros(64)
_PERIMETER_WEIGHT[[5, 7, 15, 17, 25, 27]] = 1.0
_PERIMETER_WEIGHT[[21, 33]] = SQRT2
_PERIMETER_WEIGHT[[13, 23]] = (1 + SQRT2) / 2


def perimeter(region: np.ndarray) -> float:
    """Perimeter from the border cells' neighbourhood codes: a border cell
    has an edge neighbour outside the region (or off the map), and its code
    is 1 + 2 * border edge neighbours + 10 * border corner neighbours."""
    p = np.pad(region, 1)
    inner = p[1:-1, 1:-1] & p[:-2, 1:-1] & p[2:, 1:-1] & p[1:-1, :-2] & p[1:-1, 2:]
    border = region & ~inner
    b = np.pad(border, 1).astype(np.int64)
    code = (b[1:-1, 1:-1] + 2 * (b[:-2, 1:-1] + b[2:, 1:-1] + b[1:-1, :-2] + b[1:-1, 2:])
            + 10 * (b[:-2, :-2] + b[:-2, 2:] + b[2:, :-2] + b[2:, 2:]))
    return float(_PERIMETER_WEIGHT[code[border]].sum())


def _hull(points: np.ndarray) -> np.ndarray:
    """Convex hull, counter-clockwise (monotone chain)."""
    pts = np.unique(points, axis=0)
    if len(pts) < 3:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    # Plain numbers: the chain looks at one point after the other.
    plain = pts.tolist()
    lower, upper = [], []
    for p in plain:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in plain[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1])


def solidity(region: np.ndarray) -> float:
    """Area over the grid cell centres inside or on the convex hull of the
    region's cell-edge midpoints."""
    rs, cs = np.nonzero(region)
    area = rs.size
    # Only the first and last cell of each row and of each column can
    # contribute hull vertices, so the hull is built from O(R + C) points.
    keep = np.zeros(region.shape, dtype=bool)
    rows = np.unique(rs)
    keep[rows, region[rows].argmax(axis=1)] = True
    keep[rows, region.shape[1] - 1 - region[rows, ::-1].argmax(axis=1)] = True
    cols = np.unique(cs)
    keep[region[:, cols].argmax(axis=0), cols] = True
    keep[region.shape[0] - 1 - region[::-1, cols].argmax(axis=0), cols] = True
    er, ec = np.nonzero(keep)
    pts = np.concatenate([
        np.stack([er - 0.5, ec], 1), np.stack([er + 0.5, ec], 1),
        np.stack([er, ec - 0.5], 1), np.stack([er, ec + 0.5], 1)]).astype(float)
    hull = _hull(pts)
    gr, gc = np.mgrid[rs.min():rs.max() + 1, cs.min():cs.max() + 1]
    q = np.stack([gr.ravel(), gc.ravel()], 1).astype(float)
    inside = np.ones(len(q), dtype=bool)
    for a, b in zip(hull, np.roll(hull, -1, axis=0)):
        cr = (b[0] - a[0]) * (q[:, 1] - a[1]) - (b[1] - a[1]) * (q[:, 0] - a[0])
        inside &= cr >= -1e-9
    return area / max(int(inside.sum()), 1)


def shape_measures(region: np.ndarray) -> list[float]:
    """[area, perimeter, major axis, minor axis, eccentricity, solidity]."""
    rs, cs = np.nonzero(region)
    if rs.size == 0:
        return [0.0] * 6
    coords = np.stack([rs, cs], 1).astype(float)
    cov = np.cov(coords.T, bias=True) if rs.size > 1 else np.zeros((2, 2))
    l2, l1 = np.clip(np.linalg.eigvalsh(cov), 0.0, None)
    ecc = math.sqrt(max(0.0, 1.0 - l2 / l1)) if l1 > 0 else 0.0
    return [float(rs.size), perimeter(region), 4 * math.sqrt(l1), 4 * math.sqrt(l2), ecc, solidity(region)]


def polar_geometry(mask: np.ndarray) -> list[float]:
    """Raw shape measures of the largest corner-connected cluster."""
    return shape_measures(largest_region(mask, eight=True))


def grid_geometry(mask: np.ndarray) -> list[float]:
    """Shape measures of the largest edge-connected cluster, area over the
    map's cells and lengths over its diagonal; a map without failing cells
    is measured as one full region."""
    R, C = mask.shape
    region = largest_region(mask, eight=False)
    if not region.any():
        region = np.ones_like(region, dtype=bool)
    a, p, ma, mi, e, s = shape_measures(region)
    diag = math.sqrt(R * R + C * C)
    return [a / (R * C), p / diag, ma / diag, mi / diag, e, s]


# --------------------------------------------------- linear operators ---

@lru_cache(maxsize=64)
def spline_matrix(n: int, m: int) -> np.ndarray:
    """(m, n) matrix taking samples at 0..n-1 to a not-a-knot cubic spline's
    values at m evenly spaced points over the same range (n >= 4)."""
    A = np.zeros((n, n))
    D = np.zeros((n, n))
    A[0, :3] = [1.0, -2.0, 1.0]
    A[-1, -3:] = [1.0, -2.0, 1.0]
    for i in range(1, n - 1):
        A[i, i - 1:i + 2] = [1.0, 4.0, 1.0]
        D[i, i - 1:i + 2] = [6.0, -12.0, 6.0]
    second = np.linalg.solve(A, D)
    xn = np.linspace(0.0, n - 1.0, m)
    k = np.minimum(np.floor(xn).astype(int), n - 2)
    b = xn - k
    a = 1.0 - b
    S = np.zeros((m, n))
    rows = np.arange(m)
    S[rows, k] += a
    S[rows, k + 1] += b
    S += ((a ** 3 - a) / 6.0)[:, None] * second[k] + ((b ** 3 - b) / 6.0)[:, None] * second[k + 1]
    return S


def rotation_taps(R: int, C: int, degrees: float, centre: tuple[float, float]):
    """The four source cells of every cell of the image rotated by ``degrees``
    about ``centre``, with their bilinear weights (0 outside the image)."""
    th = math.radians(degrees)
    cos, sin = math.cos(th), math.sin(th)
    i, j = np.mgrid[0:R, 0:C]
    di, dj = i - centre[0], j - centre[1]
    si = cos * di - sin * dj + centre[0]
    sj = sin * di + cos * dj + centre[1]
    i0, j0 = np.floor(si).astype(int), np.floor(sj).astype(int)
    fi, fj = si - i0, sj - j0
    for oi, oj, w in ((0, 0, (1 - fi) * (1 - fj)), (1, 0, fi * (1 - fj)), (0, 1, (1 - fi) * fj), (1, 1, fi * fj)):
        ii, jj = i0 + oi, j0 + oj
        inside = (ii >= 0) & (ii < R) & (jj >= 0) & (jj < C)
        yield np.where(inside, ii * C + jj, 0).ravel(), np.where(inside, w, 0.0).ravel()


def rotation_projection(R: int, C: int, degrees: float, centre: tuple[float, float]) -> np.ndarray:
    """(C, R*C) matrix: column sums of the image rotated by ``degrees`` about
    ``centre`` with bilinear sampling and zeros outside."""
    P = np.zeros(C * R * C)
    start = np.tile(np.arange(C) * (R * C), R)
    for source, weight in rotation_taps(R, C, degrees, centre):
        np.add.at(P, start + source, weight)
    return P.reshape(C, R * C)


POLAR_ANGLES = [9.0 * k for k in range(20)]
POLAR_SAMPLES = 50


@lru_cache(maxsize=16)
def polar_radon_operator(R: int, C: int) -> np.ndarray:
    """(20 * 50, R * C): each angle's column-sum profile, rotated about the
    map centre at the same size, resampled to 50 points."""
    S = spline_matrix(C, POLAR_SAMPLES)
    ctr = ((R - 1) / 2.0, (C - 1) / 2.0)
    return np.concatenate([S @ rotation_projection(R, C, a, ctr) for a in POLAR_ANGLES])


def polar_radon(maps: np.ndarray, R: int, C: int | None = None) -> np.ndarray:
    """(k, 40): mean then population std of each angle's resampled profile
    for k maps of R x C cells; maps 3 or fewer cells wide give zeros."""
    C = R if C is None else C
    if C <= 3:
        return np.zeros((maps.shape[0], 40))
    prof = (maps.reshape(maps.shape[0], -1).astype(float) @ polar_radon_operator(R, C).T).reshape(
        maps.shape[0], len(POLAR_ANGLES), POLAR_SAMPLES)
    return np.concatenate([prof.mean(axis=2), prof.std(axis=2)], axis=1)


def grid_sinogram(maps: np.ndarray) -> np.ndarray:
    """(k, A, s): projections over A = max(R, C) angles evenly covering
    [0, 180) of the central s x s square, s = min(R, C).  One angle's matrix
    exists at a time, which keeps large maps within some hundred MB."""
    k, R, C = maps.shape
    s, A = min(R, C), max(R, C)
    r0, c0 = (R - s) // 2, (C - s) // 2
    cells = maps[:, r0:r0 + s, c0:c0 + s].reshape(k, s * s).astype(float)
    out = np.empty((k, A, s))
    for angle in range(A):
        out[:, angle] = cells @ rotation_projection(s, s, 180.0 * angle / A, (s // 2, s // 2)).T
    return out


def grid_radon(maps: np.ndarray, R: int, C: int) -> np.ndarray:
    """(k, 40): per detector position the mean and population std over angles,
    each curve resampled to 20 points and divided by 100."""
    s = min(R, C)
    if s < 4:
        return np.full((maps.shape[0], 40), np.nan)
    sino = grid_sinogram(maps.reshape(-1, R, C))
    S = spline_matrix(s, 20)
    mean = sino.mean(axis=1) @ S.T / 100.0
    std = sino.std(axis=1) @ S.T / 100.0
    return np.concatenate([mean, std], axis=1)


# ------------------------------------------------------ region densities ---

RADIAL_FRACTIONS = (0.2, 0.4, 0.6, 0.8, 1.0)


def polar_offsets(R: int, C: int):
    """Row and column offsets of every cell from the map centre (R/2, C/2),
    and the disc radius scale c (half the shorter side)."""
    r, q = np.divmod(np.arange(R * C), C)
    return r - R / 2.0, q - C / 2.0, min(R, C) / 2.0


def in_disc(R: int, C: int) -> np.ndarray:
    dy, dx, c = polar_offsets(R, C)
    return dx * dx + dy * dy <= (c - 1) * (c - 1)


def sector_masks(R: int, C: int) -> np.ndarray:
    """(8, R*C) membership of the 45-degree sectors counted from -pi, decided
    by signs and magnitudes so axis and diagonal cells fall on the side
    ``atan2`` puts them; the negative column axis belongs to no sector."""
    dy, dx, _ = polar_offsets(R, C)
    ax, ay = np.abs(dx), np.abs(dy)
    return np.stack([
        (dy < 0) & (dx < 0) & (ay < ax),
        (dy < 0) & (dx < 0) & (ay >= ax),
        (dy < 0) & (dx >= 0) & (ay > ax),
        (dy < 0) & (dx > 0) & (ay <= ax),
        (dy >= 0) & ((dx > dy) | ((dx == 0) & (dy == 0))),
        (dy > 0) & (dx > 0) & (dy >= dx),
        (dy > 0) & (dx <= 0) & (dy > ax),
        (dy > 0) & (dx < 0) & (dy <= ax),
    ])


@lru_cache(maxsize=32)
def polar_regions(R: int, C: int) -> np.ndarray:
    """(14, R*C): the disc, then 5 nested discs, then 8 sectors (all within the disc)."""
    dy, dx, c = polar_offsets(R, C)
    disc = in_disc(R, C)
    dist = np.sqrt(dx * dx + dy * dy)
    radial = np.stack([disc & (dist < c * f) for f in RADIAL_FRACTIONS])
    return np.concatenate([disc[None], radial, sector_masks(R, C) & disc[None]]).astype(np.float64)


def polar_densities(maps: np.ndarray, R: int, C: int) -> np.ndarray:
    """(k, 14): disc share, 5 nested-disc shares and 8 sector shares of
    failing cells; an empty region gives 0."""
    regs = polar_regions(R, C)
    fail = (maps.reshape(maps.shape[0], -1) == 1).astype(np.float64) @ regs.T
    size = regs.sum(axis=1)
    return np.where(size > 0, fail / np.where(size > 0, size, 1.0), 0.0)


@lru_cache(maxsize=32)
def grid_regions(R: int, C: int) -> np.ndarray:
    """(13, R*C): top, right, bottom and left bands, then the 3 x 3 inner
    blocks row by row; cuts at multiples of R div 5 and C div 5."""
    r, q = np.divmod(np.arange(R * C), C)
    rr, cc = R // 5, C // 5

    def box(r0, r1, c0, c1):
        return (r >= r0) & (r < r1) & (q >= c0) & (q < c1)

    regs = [box(0, rr, 0, C), box(0, R, 4 * cc, C), box(4 * rr, R, 0, C), box(0, R, 0, cc)]
    for i in (1, 2, 3):
        for j in (1, 2, 3):
            regs.append(box(i * rr, (i + 1) * rr, j * cc, (j + 1) * cc))
    return np.stack(regs).astype(np.float64)


def grid_densities(maps: np.ndarray, R: int, C: int) -> np.ndarray:
    """(k, 13): percent of failing cells per region, off-wafer cells included."""
    regs = grid_regions(R, C)
    fail = (maps.reshape(maps.shape[0], -1) == 1).astype(np.float64) @ regs.T
    return 100.0 * fail / regs.sum(axis=1)


# ------------------------------------------------------- Arrow batches ---

# Cells that are measured at once: a batch of rows may hold many large maps.
STACK_CELLS = 1_000_000


def _by_shape(rows: pd.Series, cols: pd.Series, cells: pd.Series):
    """Yield (row positions, R, C, stacked maps) per distinct shape of a batch,
    in stacks of at most ``STACK_CELLS`` cells (or one map)."""
    shapes = pd.DataFrame({"r": rows.to_numpy(), "c": cols.to_numpy()})
    for (R, C), grp in shapes.groupby(["r", "c"]).groups.items():
        size = max(1, STACK_CELLS // max(1, int(R) * int(C)))
        for start in range(0, len(grp), size):
            pos = np.asarray(grp[start:start + size])
            stack = np.stack([np.asarray(cells.iloc[p], dtype=np.float64) for p in pos]).reshape(len(pos), R, C)
            yield pos, int(R), int(C), stack


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def polar_radon_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.Series:
    out = [None] * len(cells)
    for pos, R, C, stack in _by_shape(n_rows, n_cols, cells):
        feats = polar_radon(stack, R, C)
        for k, p in enumerate(pos):
            out[p] = feats[k].tolist()
    return pd.Series(out)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def grid_radon_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.Series:
    out = [None] * len(cells)
    for pos, R, C, stack in _by_shape(n_rows, n_cols, cells):
        if min(R, C) < 5:
            continue
        feats = grid_radon(stack, R, C)
        for k, p in enumerate(pos):
            out[p] = feats[k].tolist()
    return pd.Series(out)


def _per_map(fn, n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series):
    return [fn(np.asarray(c).reshape(int(r), int(k)) == 1) for r, k, c in zip(n_rows, n_cols, cells)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def polar_geometry_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.Series:
    return pd.Series(_per_map(polar_geometry, n_rows, n_cols, cells))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def grid_geometry_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.Series:
    def fn(m):
        return grid_geometry(m) if min(m.shape) >= 5 else None
    return pd.Series(_per_map(fn, n_rows, n_cols, cells))


CLUSTER_TYPE = T.StructType([T.StructField(n, T.IntegerType()) for n in
                             ("failing", "clusters", "cluster_4", "cluster_8")])


@F.pandas_udf(CLUSTER_TYPE)
def cluster_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.DataFrame:
    vals = _per_map(cluster_summary, n_rows, n_cols, cells)
    return pd.DataFrame(vals, columns=["failing", "clusters", "cluster_4", "cluster_8"]).astype("int32")


def _batch(fn, width: int | None, n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series, min_side: int = 1):
    """Apply ``fn(stack, R, C) -> (k, width)`` to each shape group of a batch;
    maps below ``min_side`` get null."""
    out = [None] * len(cells)
    for pos, R, C, stack in _by_shape(n_rows, n_cols, cells):
        if min(R, C) < min_side:
            continue
        feats = fn(stack, R, C)
        for k, p in enumerate(pos):
            out[p] = feats[k].tolist()
    return pd.Series(out)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def polar_density_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.Series:
    """[disc share, 5 nested-disc shares, 8 sector shares]."""
    return _batch(polar_densities, 14, n_rows, n_cols, cells)


DISC_TYPE = T.StructType([T.StructField("disc_cells", T.IntegerType()), T.StructField("failing", T.IntegerType())])


@F.pandas_udf(DISC_TYPE)
def disc_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.DataFrame:
    """Cells inside the wafer disc and failing cells among them."""
    out = np.zeros((len(cells), 2), dtype=np.int32)
    for pos, R, C, stack in _by_shape(n_rows, n_cols, cells):
        disc = in_disc(R, C)
        out[pos, 0] = int(disc.sum())
        out[pos, 1] = ((stack.reshape(len(pos), -1) == 1) & disc[None]).sum(axis=1)
    return pd.DataFrame(out, columns=["disc_cells", "failing"])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def grid_density_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.Series:
    return _batch(grid_densities, 13, n_rows, n_cols, cells, min_side=5)


def polar_vector(stack: np.ndarray, R: int, C: int) -> np.ndarray:
    """The 59 polar features of a stack of maps of one shape."""
    geo = np.array([polar_geometry(m == 1) for m in stack]).reshape(len(stack), 6)
    return np.concatenate([polar_densities(stack, R, C)[:, 1:], polar_radon(stack, R, C), geo], axis=1)


def grid_vector(stack: np.ndarray, R: int, C: int) -> np.ndarray:
    """The 59 grid features of a stack of maps of one shape."""
    geo = np.array([grid_geometry(m == 1) for m in stack]).reshape(len(stack), 6)
    return np.concatenate([grid_densities(stack, R, C), grid_radon(stack, R, C), geo], axis=1)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def polar_features_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.Series:
    return _batch(polar_vector, 59, n_rows, n_cols, cells)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def grid_features_udf(n_rows: pd.Series, n_cols: pd.Series, cells: pd.Series) -> pd.Series:
    return _batch(grid_vector, 59, n_rows, n_cols, cells, min_side=5)


def map_args() -> list[Column]:
    return [F.col("n_rows"), F.col("n_cols"), F.col("cells")]
