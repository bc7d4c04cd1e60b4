"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

# ASCII characters are themselves; other letters and other characters are one class each.
CLASSES = 130


def classes(text: str) -> np.ndarray:
    """The input class of every character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(codes < 128, codes, np.where(codes < 0x2000, 128, 129)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def new_weights(tags: int, hidden: int, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    out = {"emit": rng.normal(0, 0.3, (2 * hidden, tags)), "emit0": np.zeros(tags), "pairs": np.zeros((tags, tags))}
    for way in ("fore", "back"):
        out[f"{way}_in"] = rng.normal(0, 0.3, (CLASSES, 4 * hidden))
        out[f"{way}_in"][:, hidden : 2 * hidden] += 1  # remember at first
        out[f"{way}_hid"] = rng.normal(0, 0.3, (hidden, 4 * hidden))
    return {k: v.astype(np.float32) for k, v in out.items()}


def run_lstm(x: np.ndarray, into: np.ndarray, across: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (steps, batch, hidden) for classes (steps, batch); ``keep`` gathers what training needs."""
    n = across.shape[0]
    h = c = np.zeros((x.shape[1], n), dtype=into.dtype)
    out = np.empty((*x.shape, n), dtype=into.dtype)
    for t in range(len(x)):
        z = into[x[t]] + h @ across
        gates, new = sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
        i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        before, c = c, f * c + i * new
        if keep is not None:
            keep.append((h, before, c, i, f, o, new))
        h = out[t] = o * np.tanh(c)
    return out


def lstm_gradient(x: np.ndarray, across: np.ndarray, kept: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the hidden weights, from those of the hidden states."""
    n = across.shape[0]
    g_into, g_across = np.zeros((CLASSES, 4 * n), dtype=across.dtype), np.zeros_like(across)
    gh = gc = np.zeros_like(grad[0])
    for t in reversed(range(len(x))):
        h, before, c, i, f, o, new = kept[t]
        gh, shown = gh + grad[t], np.tanh(c)
        gc = gc + gh * o * (1 - shown**2)
        gz = np.concatenate([
            gc * new * i * (1 - i), gc * before * f * (1 - f), gh * shown * o * (1 - o), gc * i * (1 - new**2)], axis=1)
        np.add.at(g_into, x[t], gz)
        g_across += h.T @ gz
        gh, gc = gz @ across.T, gc * f
    return g_into, g_across


def emissions(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """A score for every step, text and tag."""
    fore = run_lstm(x, w["fore_in"], w["fore_hid"])
    back = run_lstm(x[::-1], w["back_in"], w["back_hid"])[::-1]
    return np.concatenate([fore, back], axis=2) @ w["emit"] + w["emit0"]


def loss_and_gradient(x: np.ndarray, tags: np.ndarray, w: dict[str, np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log likelihood of the tags (steps, batch), and its gradient."""
    steps, batch = x.shape
    kept_f, kept_b = [], []
    states = np.concatenate([
        run_lstm(x, w["fore_in"], w["fore_hid"], kept_f),
        run_lstm(x[::-1], w["back_in"], w["back_hid"], kept_b)[::-1]], axis=2)
    emit, pairs = states @ w["emit"] + w["emit0"], w["pairs"]
    ahead, behind = [emit[0]], [np.zeros_like(emit[0])]
    for t in range(1, steps):
        ahead.append(emit[t] + log_sum(ahead[-1][:, :, None] + pairs, axis=1))
        behind.append(log_sum((behind[-1] + emit[steps - t])[:, None, :] + pairs, axis=2))
    behind.reverse()
    total = log_sum(ahead[-1], axis=1)
    own = np.eye(pairs.shape[0], dtype=emit.dtype)[tags]
    g_emit = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None]) - own
    g_pairs = -np.einsum("tbi,tbj->ij", own[:-1], own[1:])
    for t in range(1, steps):
        joint = ahead[t - 1][:, :, None] + pairs + (emit[t] + behind[t])[:, None, :] - total[:, None, None]
        g_pairs = g_pairs + np.exp(joint).sum(axis=0)
    score = (emit * own).sum() + pairs[tags[:-1], tags[1:]].sum()
    g_states = g_emit @ w["emit"].T
    n = w["fore_hid"].shape[0]
    out = {"emit": np.einsum("tbh,tbk->hk", states, g_emit), "emit0": g_emit.sum(axis=(0, 1)), "pairs": g_pairs}
    out["fore_in"], out["fore_hid"] = lstm_gradient(x, w["fore_hid"], kept_f, g_states[:, :, :n])
    out["back_in"], out["back_hid"] = lstm_gradient(x[::-1], w["back_hid"], kept_b, g_states[::-1, :, n:])
    return float(total.sum() - score) / batch, {k: v / batch for k, v in out.items()}


def train(x: np.ndarray, tags: np.ndarray, kinds: int, hidden: int = 12, rounds: int = 300, batch: int = 128,
          seed: int = 0) -> dict[str, np.ndarray]:
    """Fit weights to classes and tags (texts, steps) with Adam, in random batches."""
    rng, w = np.random.default_rng(seed), new_weights(kinds, hidden, seed)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for turn in range(1, rounds + 1):
        rows = rng.integers(0, len(x), batch)
        grad = loss_and_gradient(x[rows].T, tags[rows].T, w)[1]
        rate = 0.03 * (1 - turn / (rounds + 1))
        for k, g in grad.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            step = mean[k] / (1 - 0.9**turn) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-6)
            w[k] = (w[k] - rate * step).astype(np.float32)
    return w


def decode(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """The best row of tags for each text: classes (steps, batch) to tags (steps, batch)."""
    emit, back = emissions(x, w), []
    best = emit[0]
    for t in range(1, len(x)):
        ways = best[:, :, None] + w["pairs"]
        back.append(ways.argmax(axis=1))
        best = emit[t] + ways.max(axis=1)
    out = [best.argmax(axis=1)]
    for step in reversed(back):
        out.append(np.take_along_axis(step, out[-1][:, None], axis=1)[:, 0])
    return np.stack(out[::-1])
