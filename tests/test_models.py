import numpy as np
import pytest

from aislekit.plans import models
from tests.oracle import assert_matches, duck


def test_split_matches_sql(spark, sf_small):
    assert_matches(models.cart_split(spark, sf_small), sf_small, models.CART_SPLIT_SQL)


def _numpy_ols(root):
    _, rows = duck(root, "SELECT cart_id, family_size, discount_flag, store_location, holiday, cart_size FROM carts")
    _, split = duck(root, models.CART_SPLIT_SQL)
    test = {cid for cid, t in split if t}
    locs = sorted({r[3] for r in rows})[1:]
    hols = sorted({r[4] for r in rows})[1:]
    names = ["family_size", "discount_flag"] + [f"store_location_{x}" for x in locs] + [f"holiday_{x}" for x in hols]
    X = np.array([[r[1], r[2]] + [float(r[3] == x) for x in locs] + [float(r[4] == x) for x in hols] for r in rows])
    y = np.array([float(r[5]) for r in rows])
    is_test = np.array([r[0] in test for r in rows])
    mu = X[~is_test].mean(axis=0)
    sd = X[~is_test].std(axis=0)
    Z = np.where(sd > 0, (X - mu) / np.where(sd > 0, sd, 1), 0.0)
    A = np.column_stack([np.ones(len(Z)), Z])
    beta, *_ = np.linalg.lstsq(A[~is_test], y[~is_test], rcond=None)
    pred = A @ beta
    err = y[is_test] - pred[is_test]
    return names, beta, (int((~is_test).sum()), int(is_test.sum()), np.abs(err).mean(), (err ** 2).mean()), \
        {r[0]: p for r, p, t in zip(rows, pred, is_test) if t}


@pytest.mark.parametrize("which", ["sf_small", "sf_mid"])
def test_linear_model_matches_numpy(spark, request, which):
    root = request.getfixturevalue(which)
    names, beta, (ntr, nte, mae, mse), preds = _numpy_ols(root)
    r = models.cart_linear_model(spark, root).first()
    assert (r.train_rows, r.test_rows) == (ntr, nte)
    assert abs(r.mae - mae) < 1e-6 and abs(r.mse - mse) < 1e-6 and abs(r.rmse - mse ** 0.5) < 1e-6
    res = {x.cart_id: x for x in models.cart_residuals(spark, root).collect()}
    assert set(res) == set(preds)
    for cid, p in preds.items():
        assert abs(res[cid].predicted - p) < 1e-6
        assert abs(res[cid].residual - (res[cid].actual - p)) < 1e-9
    rank = {x.feature: x for x in models.cart_feature_ranking(spark, root).collect()}
    coefs = dict(zip(names, beta[1:]))
    for n in names:
        assert abs(rank[n].coefficient - coefs[n]) < 1e-6
    order = sorted(names, key=lambda n: (-abs(rank[n].coefficient), n))
    assert [rank[n].rank for n in order] == list(range(1, len(names) + 1))


def test_trees_beat_mean_predictor(spark, sf_mid):
    _, rows = duck(sf_mid, "SELECT cart_id, cart_size FROM carts")
    _, split = duck(sf_mid, models.CART_SPLIT_SQL)
    test = {cid for cid, t in split if t}
    train_mean = np.mean([s for c, s in rows if c not in test])
    base = np.mean([(s - train_mean) ** 2 for c, s in rows if c in test])
    for fn in (models.cart_forest_model, models.cart_boosted_model, models.cart_linear_model):
        r = fn(spark, sf_mid).first()
        assert r.test_rows == len(test)
        assert r.mse < base
        assert abs(r.rmse - r.mse ** 0.5) < 1e-9


def test_features_shape(spark, sf_small):
    rows = models.cart_features(spark, sf_small).collect()
    names = rows[0].feature_names
    assert names[:2] == ["family_size", "discount_flag"]
    assert all(len(r.features) == len(names) for r in rows)
    assert all(set(r.features[2:]) <= {0.0, 1.0} for r in rows)
