"""Small deterministic numerics for the per-series models: a Nelder-Mead
minimiser and a few helpers.  They run inside Spark tasks on one series at a
time (a few hundred values), so plain NumPy is enough."""

from __future__ import annotations

import numpy as np


def nelder_mead(f, x0, step=0.5, max_iter=400, tol=1e-9, xtol=1e-5):
    """Minimise ``f`` from ``x0``; returns (x, f(x), converged).

    Converged means the simplex values agree to ``tol`` (relative) and its
    points to ``xtol`` in the (transformed) parameter space."""
    x0 = np.asarray(x0, dtype=float)
    k = len(x0)
    pts = [x0] + [x0 + step * np.eye(k)[i] for i in range(k)]
    vals = [f(p) for p in pts]
    converged = False
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol) and \
                max(np.max(np.abs(p - pts[0])) for p in pts[1:]) < xtol:
            converged = True
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = f(xe)
            if fe < fr:
                pts[-1], vals[-1] = xe, fe
            else:
                pts[-1], vals[-1] = xr, fr
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            if fr < vals[-1]:
                xc = centroid + 0.5 * (xr - centroid)
            else:
                xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < min(fr, vals[-1]):
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, k + 1):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = f(pts[i])
    best = int(np.argmin(vals))
    return pts[best], float(vals[best]), converged


def nelder_mead_many(f, x0, step=0.5, max_iter=400, tol=1e-9, xtol=1e-5):
    """:func:`nelder_mead` for many problems side by side: ``x0`` has one row for each.

    ``f(which, points)`` returns the values of problem ``which[i]`` at ``points[i]``;
    ``which`` never decreases.  Returns arrays of (x, f(x), converged)."""
    s, k = x0.shape
    found, lowest, converged = x0.astype(float), np.full(s, np.inf), np.zeros(s, bool)
    pts = np.repeat(found[:, None, :], k + 1, axis=1)
    pts[:, np.arange(k) + 1, np.arange(k)] += step
    live = np.arange(s)
    vals = f(np.repeat(live, k + 1), pts.reshape(-1, k)).reshape(s, k + 1)

    def keep(rows):
        best = np.argmin(vals[rows], axis=1)
        found[live[rows]], lowest[live[rows]] = pts[rows, best], vals[rows, best]

    for _ in range(max_iter):
        order = np.argsort(vals, axis=1)
        vals = np.take_along_axis(vals, order, axis=1)
        pts = np.take_along_axis(pts, order[:, :, None], axis=1)
        done = np.abs(vals[:, -1] - vals[:, 0]) <= tol * (np.abs(vals[:, 0]) + tol)
        done[done] = np.abs(pts[done, 1:] - pts[done, :1]).max(axis=(1, 2)) < xtol
        if done.any():
            keep(np.flatnonzero(done))
            converged[live[done]] = True
            live, pts, vals = live[~done], pts[~done], vals[~done]
        if not len(live):
            return found, lowest, converged
        worst = pts[:, -1]
        centroid = pts[:, :-1].mean(axis=1)
        new = centroid + (centroid - worst)
        value = f(live, new)
        better, middle = value < vals[:, 0], value < vals[:, -2]
        again = np.flatnonzero(better | ~middle)  # these try a second point: further out or nearer
        out, c = better[again, None], centroid[again]
        near = np.where((value < vals[:, -1])[again, None], new[again], worst[again])
        second = np.where(out, c + 2.0 * (c - worst[again]), c + 0.5 * (near - c))
        second_value = f(live[again], second) if len(again) else value[:0]
        limit = np.where(better[again], value[again], np.fmin(value, vals[:, -1])[again])
        taken = second_value < limit
        new[again[taken]], value[again[taken]] = second[taken], second_value[taken]
        shrunk = again[~taken & ~better[again]]
        rest = np.ones(len(live), bool)
        rest[shrunk] = False
        pts[rest, -1], vals[rest, -1] = new[rest], value[rest]
        if len(shrunk):
            pts[shrunk, 1:] = pts[shrunk, :1] + 0.5 * (pts[shrunk, 1:] - pts[shrunk, :1])
            vals[shrunk, 1:] = f(np.repeat(live[shrunk], k), pts[shrunk, 1:].reshape(-1, k)).reshape(-1, k)
    keep(np.arange(len(live)))
    return found, lowest, converged


def bfgs_many(f, x0, H, max_iter=100, tol=1e-8, longest=3.0):
    """Minimise many smooth problems side by side with BFGS: ``x0`` has one row for each,
    and ``H`` a first guess of the inverse of its second derivatives.

    ``f(which, points)`` returns the values and the gradients of problem ``which[i]`` at
    ``points[i]``; ``which`` always increases.  No coordinate moves more than ``longest`` at once.
    Converged means that a further step promises to lower the value by less than ``tol``.
    Returns arrays of (x, f(x), converged)."""
    s, k = x0.shape
    found, live, converged = x0.astype(float), np.arange(s), np.zeros(s, bool)
    H = H.copy()
    lowest, slope = f(live, found)
    x, value = found.copy(), lowest.copy()
    share = np.ones(s)  # of the full step, made less until it lowers the value enough
    for _ in range(max_iter):
        d = -np.einsum("sij,sj->si", H, slope)
        down = np.einsum("si,si->s", d, slope)
        done = ~(down < -2 * tol) | (share < 1e-10)
        if done.any():
            ended = live[done]
            found[ended], lowest[ended], converged[ended] = x[done], value[done], True
            live, x, value, slope, H, share, d, down = (v[~done] for v in (live, x, value, slope, H, share, d, down))
        if not len(live):
            break
        reach = share * np.minimum(1.0, longest / np.abs(d).max(axis=1))
        move = reach[:, None] * d
        new_value, new_slope = f(live, x + move)
        better = (new_value <= value + 1e-4 * reach * down) & np.isfinite(new_slope).all(axis=1)
        # a quadratic through both values tells how far to go instead
        bend = new_value - value - reach * down
        shorter = np.where(bend > 0, -0.5 * reach * down / np.where(bend > 0, bend, 1.0), 0.5)
        share = np.where(better, 1.0, share * np.clip(np.nan_to_num(shorter, nan=0.1), 0.1, 0.5))
        change = new_slope - slope
        curve = np.einsum("si,si->s", change, move)
        use = np.flatnonzero(better & (curve > 1e-12 * np.einsum("si,si->s", move, move)))
        m, c, r = move[use], change[use], 1.0 / curve[use]
        Hc = np.einsum("sij,sj->si", H[use], c)
        both = r[:, None, None] * Hc[:, :, None] * m[:, None, :]
        H[use] += ((r + r * r * np.einsum("si,si->s", c, Hc))[:, None, None] * m[:, :, None] * m[:, None, :]
                   - both - both.transpose(0, 2, 1))
        x[better], value[better], slope[better] = (x + move)[better], new_value[better], new_slope[better]
    found[live], lowest[live] = x, value
    return found, lowest, converged


def logistic(x):
    return 1.0 / (1.0 + np.exp(-x))


def acf(y: np.ndarray, lag: int) -> float | None:
    """r(lag) with the full-sample denominator; None for a constant series."""
    c = y - y.mean()
    den = float(c @ c)
    if den <= 0 or lag >= len(y):
        return None
    return float(c[lag:] @ c[:-lag]) / den if lag > 0 else 1.0


def seasonal_test(y: np.ndarray, period: int = 12, z: float = 1.644854) -> bool:
    """|r(period)| above the one-sided 90% Bartlett bound, given two full seasons."""
    n = len(y)
    if n < 2 * period:
        return False
    rs = [acf(y, k) for k in range(1, period + 1)]
    if any(r is None for r in rs):
        return False
    bound = z * np.sqrt((1.0 + 2.0 * sum(r * r for r in rs[:-1])) / n)
    return abs(rs[-1]) > bound


def classical_seasonal_indices(y: np.ndarray, period: int = 12,
                               multiplicative: bool = True) -> np.ndarray:
    """Seasonal indices by position mod ``period`` from a centred 2x12 moving
    average (classical decomposition), normalised to mean 1 (or 0)."""
    n = len(y)
    w = np.r_[0.5, np.ones(period - 1), 0.5] / period
    trend = np.full(n, np.nan)
    half = period // 2
    for t in range(half, n - half):
        trend[t] = w @ y[t - half:t + half + 1]
    ratio = y / trend if multiplicative else y - trend
    idx = np.array([np.nanmean(ratio[p::period]) if np.any(~np.isnan(ratio[p::period])) else
                    (1.0 if multiplicative else 0.0) for p in range(period)])
    if multiplicative:
        idx = idx / idx.mean()
    else:
        idx = idx - idx.mean()
    return idx
