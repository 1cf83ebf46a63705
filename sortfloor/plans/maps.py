"""Wafer-map jobs: maps of die-data bins and features of labelled maps.

Die-data maps (keyed by lot, wafer and sbin) carry the *grid* features;
labelled square maps (keyed by map_id) carry the *polar* features.  Both
feature sets have 59 values named as in :data:`sortfloor.schemas.FEATURE_NAMES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators import image as I
from sortfloor.operators import maps as M
from sortfloor.schemas import FEATURE_NAMES
from sortfloor.sources.tables import read_die_export, read_table

GEOMETRY = FEATURE_NAMES[-6:]


def _explode_names(vec: str, names: list[str]) -> list:
    return [F.col(vec)[i].alias(n) for i, n in enumerate(names)]


# -------------------------------------------------------- die-data maps ---

def wafer_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box of the tested die positions of each lot and wafer."""
    return M.wafer_extent(read_die_export(spark, base_dir))


def wafer_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ternary map of each lot, wafer and sbin (1 pass bin, 2 failing bin)."""
    return M.wafer_map(read_die_export(spark, base_dir))


def failure_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary failure maps of each lot, wafer and failing sbin."""
    return M.failure_mask(read_die_export(spark, base_dir))


def grid_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent failing in 4 border bands and 9 inner blocks of each failure map."""
    return M.grid_density(M.failure_mask(read_die_export(spark, base_dir)))


def grid_feature_vectors(masks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Failure maps with their 59 grid features as one array (null for maps
    under 5 rows or columns); ``keys`` name a map (lot, wafer, sbin by default)."""
    keys = keys or M.MAP_KEY
    return M.spread(masks, *keys).select(*keys, "n_rows", "n_cols",
                                         I.grid_features_udf(*I.map_args()).alias("features"))


def grid_radon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread over angles of each failure map's projection per
    detector position, each resampled to 20 points."""
    masks = M.failure_mask(read_die_export(spark, base_dir))
    r = M.spread(masks, *M.MAP_KEY).select(*M.MAP_KEY, I.grid_radon_udf(*I.map_args()).alias("_r"))
    return r.select(*M.MAP_KEY, F.slice("_r", 1, 20).alias("radon_mean"), F.slice("_r", 21, 20).alias("radon_std"))


def grid_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size-normalised shape measures of each failure map's largest edge-connected cluster."""
    masks = M.failure_mask(read_die_export(spark, base_dir))
    g = M.spread(masks, *M.MAP_KEY).select(*M.MAP_KEY, I.grid_geometry_udf(*I.map_args()).alias("_g"))
    return g.select(*M.MAP_KEY, *_explode_names("_g", GEOMETRY))


def grid_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 59 grid features of every die-data failure map, one column each."""
    v = grid_feature_vectors(M.failure_mask(read_die_export(spark, base_dir)))
    return v.select(*M.MAP_KEY, *_explode_names("features", FEATURE_NAMES))


# -------------------------------------------------------- labelled maps ---

def labelled_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.valid_maps(read_table(spark, base_dir, "wafer_maps"))


def disc_fail_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells in the wafer disc and the share failing, per labelled map."""
    return M.disc_fail_share(M.square_maps(read_table(spark, base_dir, "wafer_maps")))


def radial_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing share in five nested discs, per labelled map."""
    return M.radial_density(M.square_maps(read_table(spark, base_dir, "wafer_maps")))


def sector_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing share in eight 45-degree sectors, per labelled map."""
    return M.sector_density(M.square_maps(read_table(spark, base_dir, "wafer_maps")))


def largest_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing cells, edge-connected clusters and the largest cluster under
    edge and under edge-or-corner adjacency, per labelled map."""
    c = labelled_maps(spark, base_dir).select("map_id", I.cluster_udf(*I.map_args()).alias("c"))
    return c.select("map_id", "c.failing", "c.clusters", "c.cluster_4", "c.cluster_8")


def polar_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw shape measures of each labelled map's largest corner-connected cluster."""
    g = labelled_maps(spark, base_dir).select("map_id", I.polar_geometry_udf(*I.map_args()).alias("_g"))
    return g.select("map_id", *_explode_names("_g", GEOMETRY))


def polar_radon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of each labelled map's column-sum projection at 20 angles."""
    r = labelled_maps(spark, base_dir).select("map_id", I.polar_radon_udf(*I.map_args()).alias("_r"))
    return r.select("map_id", F.slice("_r", 1, 20).alias("radon_mean"), F.slice("_r", 21, 20).alias("radon_std"))


def polar_feature_vectors(maps: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Maps with their 59 polar features as one array, computed in a single
    Arrow-batched pass over the map rows (no shuffle); ``keys`` are carried
    along (map_id and label by default)."""
    keys = keys or ["map_id", "label"]
    return maps.select(*keys, I.polar_features_udf(*I.map_args()).alias("features"))


def polar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 59 polar features of every labelled map, one column each."""
    v = polar_feature_vectors(labelled_maps(spark, base_dir))
    return v.select("map_id", "label", *_explode_names("features", FEATURE_NAMES))
