import os

import pytest
from sortfloor.plans import disposition as P

JOBS = ["failing_site_list", "root_cause", "observed_recovery", "projected_good_dies", "failing_dies",
        "batch_zscore", "resolve_model", "align_features", "latest_models", "model_history", "model_key_parts"]


def test_recovery_laws(spark, sf001):
    rows = P.observed_recovery(spark, sf001).collect()
    assert all(r.recovered <= r.retested <= r.failed for r in rows)
