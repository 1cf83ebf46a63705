"""Names and types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 parametric measurement columns of a die export, in export order.
MEASUREMENTS = [
    "idd_static", "iddq_delta", "idd_dyn", "vth_n", "vth_p", "leak_io", "leak_gate", "ro_freq",
    "ro_freq_hv", "vmin", "vmax_fail", "tdiode", "vref_trim", "bg_trim", "osc_trim", "res_poly",
    "res_metal", "cap_mim", "ioh_drive", "iol_drive", "pll_lock_us", "adc_inl", "adc_dnl", "sram_vmin",
]

# Metadata columns of a die export, in export order, ahead of the measurements.
EXPORT_KEYS = [
    ("lot", T.StringType()), ("wafer", T.StringType()), ("producttype", T.StringType()),
    ("measstep", T.StringType()), ("submeasstep", T.StringType()), ("meascategory", T.StringType()),
    ("testprgname", T.StringType()), ("testprgrev", T.StringType()),
    ("begintimestamp", T.StringType()), ("endtimestamp", T.StringType()),
    ("tester", T.StringType()), ("probecard", T.StringType()), ("temp", T.StringType()),
    ("lbin_p", T.StringType()), ("lbin_p_name", T.StringType()),
    ("hbin", T.IntegerType()), ("sbin", T.IntegerType()), ("site_no", T.IntegerType()),
    ("x", T.IntegerType()), ("y", T.IntegerType()), ("aux_meas", T.StringType()),
]

DIE_EXPORT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EXPORT_KEYS]
    + [T.StructField(m, T.StringType(), True) for m in MEASUREMENTS]
)

LOT_INFO_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("lot", T.StringType()),
    T.StructField("package", T.StringType()),
    T.StructField("test_mode", T.StringType()),
    T.StructField("test_program", T.StringType()),
    T.StructField("begin_timestamp", T.TimestampNTZType()),
    T.StructField("end_timestamp", T.TimestampNTZType()),
])


def _fields(names: str, kind: T.DataType) -> list[T.StructField]:
    return [T.StructField(name, kind) for name in names.split()]


LOT_STATS_SCHEMA = T.StructType([
    *_fields("family product_type scope insertion", T.StringType()), *_fields("sbin", T.IntegerType()), *_fields("mean std", T.DoubleType()),
    *_fields("default_ub_formula", T.StringType()), *_fields("default_ub min_ub custom_ub", T.DoubleType()),
])

LOT_ANALYSIS_SCHEMA = T.StructType([
    *_fields("task_id", T.LongType()), *_fields("product_type lot wafer", T.StringType()), *_fields("sbin", T.IntegerType()),
    *_fields("insertion", T.StringType()), *_fields("yield offset", T.DoubleType()), *_fields("pf root_cause", T.StringType()),
    *_fields("retest retest_observed", T.LongType()), *_fields("wafer_signature", T.StringType()),
])

LOT_INFO_COLUMNS = [f.name for f in LOT_INFO_SCHEMA.fields]

# Defect pattern labels, in the class order of the pattern classifier
# trained on labelled maps (index 0 is "none").
PATTERN_LABELS = ["none", "Center", "Donut", "Edge-Local", "Edge-Ring", "Local", "Random", "Scratch", "Near-full"]

# Class order of the grid pattern model used on die-data failure maps.
GRID_PATTERN_LABELS = ["Center", "Donut", "Edge-Local", "Edge-Ring", "Local", "Random", "Scratch", "Near-full", "none"]

# Names of the 59 spatial features, in vector order.
FEATURE_NAMES = (
    [f"density_{i}" for i in range(13)]
    + [f"radon_mean_{i}" for i in range(20)]
    + [f"radon_std_{i}" for i in range(20)]
    + ["area", "perimeter", "major_axis", "minor_axis", "eccentricity", "solidity"]
)

RETEST_FEATURES = 28
