"""Cross-validation harness, models, autoencoder and blend search on the small tables."""

from __future__ import annotations

import numpy as np
import pytest
from riskfold.plans import predictions


def test_greedy_blend_never_loses_auc(spark, sf001):
    out = predictions.blend_greedy_search(spark, sf001).orderBy("round").collect()
    aucs = [r["auc"] for r in out]
    assert all(b > a for a, b in zip(aucs, aucs[1:]))
    assert (out[0]["w_net"], out[0]["w_trees"], out[0]["w_activations"]) == (0.1, 1.0, 0.1)
