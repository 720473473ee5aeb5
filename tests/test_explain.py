import itertools
import math

import numpy as np
import pytest

from loanlens.operators import decide
from loanlens.plans import explain, features, scoring
from loanlens.plans.explain import leaf_tables, tree_shap
from loanlens.sources.tables import read_table


def _tree():
    # node 0 splits f0 <= 0.5; node 1 splits f1 <= 1.0; node 2 splits f0 <= 2.0 (feature reused on a path)
    left = np.array([1, 3, 5, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, -1, -1])
    feature = np.array([0, 1, 0, -1, -1, -1, -1])
    threshold = np.array([0.5, 1.0, 2.0, 0, 0, 0, 0])
    value = np.array([0, 0, 0, 1.0, -2.0, 3.0, 0.5])
    cover = np.array([100.0, 40, 60, 10, 30, 45, 15])
    return {"left": left, "right": right, "feature": feature, "threshold": threshold, "value": value,
            "cover": cover, "weight": 0.7, "root": 0}


def _expect(tree, x, s, node=0):
    if tree["left"][node] < 0:
        return tree["value"][node]
    f, thr = tree["feature"][node], tree["threshold"][node]
    l, r = tree["left"][node], tree["right"][node]
    if f in s:
        return _expect(tree, x, s, l if x[f] <= thr else r)
    c = tree["cover"]
    return (c[l] * _expect(tree, x, s, l) + c[r] * _expect(tree, x, s, r)) / c[node]


def _brute(trees, x, p):
    phi = np.zeros(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                gain = sum(t["weight"] * (_expect(t, x, set(s) | {i}) - _expect(t, x, set(s))) for t in trees)
                phi[i] += w * gain
    return phi


def test_tree_shap_matches_brute_force_shapley():
    rng = np.random.default_rng(3)
    trees = [_tree()]
    t2 = _tree()
    t2["feature"] = np.array([2, 0, 1, -1, -1, -1, -1])
    t2["weight"] = 0.3
    trees.append(t2)
    x = rng.uniform(-1, 3, size=(25, 3))
    leaves, base = leaf_tables(trees)
    phi = tree_shap(x, leaves)
    for r in range(len(x)):
        assert phi[r] == pytest.approx(_brute(trees, x[r], 3), abs=1e-12)
        full = sum(t["weight"] * _expect(t, x[r], {0, 1, 2}) for t in trees)
        assert base + phi[r].sum() == pytest.approx(full, abs=1e-12)
    empty = sum(t["weight"] * _expect(t, x[0], set()) for t in trees)
    assert base == pytest.approx(empty)


def test_explanations_agree_with_scores_attributions_and_reasons(spark, data_dir, quick_model, monkeypatch, tmp_path):
    path = str(tmp_path / "model")
    quick_model.save(spark, path)
    monkeypatch.setattr(explain.mdl, "saved_model", lambda *_: quick_model)
    monkeypatch.setattr(explain.mdl, "model_dir", lambda *_: path)
    app, tables = read_table(spark, data_dir, "application_test"), features.stored_rollups(spark, data_dir)
    scores = {r.SK_ID_CURR: r for r in scoring.score_applications(spark, quick_model, app, tables).collect()}
    contributions, codes = {}, {}
    for r in explain.feature_attributions(spark, data_dir, "application_test").collect():
        contributions.setdefault(r.SK_ID_CURR, {})[r.feature] = r.contribution
    for r in decide.reason_codes(explain.reason_inputs(spark, app, tables)).collect():
        codes.setdefault((r.SK_ID_CURR, r.direction), set()).add(r.code)
    got = explain.applicant_explanation(spark, data_dir).collect()
    assert len(got) == len(scores)
    for r in got:
        assert (r.probability, r.risk_band) == (scores[r.SK_ID_CURR].probability, scores[r.SK_ID_CURR].risk_band)
        largest = sorted(contributions[r.SK_ID_CURR].items(), key=lambda c: (-abs(c[1]), c[0]))[:3]
        assert [(f.feature, f.contribution) for f in r.top_features] == largest
        assert all(f.impact == ("raises risk" if f.contribution > 0 else "lowers risk") for f in r.top_features)
        assert set(r.positive_reasons or []) == codes.get((r.SK_ID_CURR, "positive"), set())
        assert set(r.negative_reasons or []) == codes.get((r.SK_ID_CURR, "negative"), set())
