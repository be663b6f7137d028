"""Plain NumPy versions of the model rules, for checking the Spark jobs on
small inputs."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

FEATURES = ["wind_speed_3_avg", "reactive_power_27_avg", "sensor_2_avg", "sensor_5_avg", "sensor_18_avg"]


def model_rows(df: pd.DataFrame) -> pd.DataFrame:
    x = df[FEATURES].to_numpy(dtype="float64")
    return df[np.isfinite(x).all(axis=1)].reset_index(drop=True)


def scale(x: np.ndarray) -> np.ndarray:
    if len(x) < 2:
        return np.zeros_like(x)
    sd = x.std(axis=0, ddof=1)
    out = np.zeros_like(x)
    ok = np.isfinite(sd) & (sd > 0)
    out[:, ok] = x[:, ok] / sd[ok]
    return out


def md5(purpose: str, seed: int, i: int) -> str:
    return hashlib.md5(f"{purpose}:{seed}:{i}".encode()).hexdigest()


def kmeans(z: np.ndarray, ids: np.ndarray, k=3, max_iter=20, tol=1e-4, seed=42):
    order = sorted(range(len(ids)), key=lambda r: (md5("init", seed, int(ids[r])), int(ids[r])))
    cents: list = []
    for r in order:
        v = tuple(z[r])
        if v not in cents:
            cents.append(v)
        if len(cents) == k:
            break
    c = np.array(cents, dtype="float64")
    for _ in range(max_iter):
        d = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        moved = False
        new = c.copy()
        for j in range(len(c)):
            m = a == j
            if m.any():
                new[j] = z[m].mean(axis=0)
                if ((new[j] - c[j]) ** 2).sum() > tol * tol:
                    moved = True
        c = new
        if not moved:
            break
    d = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    a = d.argmin(axis=1)
    return c, a, np.sqrt(d[np.arange(len(z)), a])


def silhouette(z: np.ndarray, a: np.ndarray):
    labels = np.unique(a)
    if len(labels) < 2:
        return None
    d = ((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2)
    s = np.zeros(len(z))
    for i in range(len(z)):
        own = a == a[i]
        n_own = own.sum()
        if n_own <= 1:
            continue
        ai = d[i, own].sum() / (n_own - 1)
        bi = min(d[i, a == j].mean() for j in labels if j != a[i])
        top = max(ai, bi)
        s[i] = 0.0 if top == 0 else (bi - ai) / top
    return float(s.mean())


def logistic(x: np.ndarray, y: np.ndarray, iters=100):
    xx = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(xx.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xx @ b))
        g = xx.T @ (y - p)
        h = (xx * (p * (1 - p))[:, None]).T @ xx
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            return None
        b = b + step
        if np.abs(step).max() < 1e-10 * (1 + np.abs(b).max()):
            return b
    return None


def auc(scores: np.ndarray, labels: np.ndarray):
    pos, neg = scores[labels == 1], scores[labels == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))
