"""A small bidirectional LSTM that tells a page's main text from the rest, in numpy.

It reads a page's blocks in order. Each is a vector of hashed path labels, hashed
words and a few shares and lengths; the two directions give every decision the
context of the whole page.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from tally.llm.html_blocks import Block

PATH_BINS = 192
WORD_BINS = 32
INPUTS = PATH_BINS + WORD_BINS + 4
HIDDEN = 20
# Pages are labelled together up to so many blocks, padding included; a longer page is labelled alone.
BATCH_BLOCKS = 8192

# What pages put around and into an article, as the labels such elements carry.
SURROUNDINGS = (
    ("header", ".site", ".header"),
    ("nav", ".menu"),
    ("div", ".nav", ".menu"),
    ("aside", ".sidebar"),
    ("div", ".sidebar", ".widget"),
    ("div", ".cookie", ".notice"),
    ("div", ".cookie", ".banner", ".consent"),
    ("div", ".notice"),
    ("div", ".ad"),
    ("div", ".advert"),
    ("div", ".ads", ".sponsored", ".promo"),
    ("form", ".newsletter", ".subscribe"),
    ("form",),
    ("section", ".comments", "div", ".comment"),
    ("div", ".comments", "p"),
    ("div", ".comment", ".user"),
    ("ol", ".comment", ".list", "li"),
    ("div", ".related", ".posts", "ul", "li"),
    ("div", ".share", ".social"),
    ("div", ".breadcrumb"),
    ("footer", ".site", ".footer"),
    ("div", ".footer"),
)
ARTICLES = (("article",), ("main",), ("main", "article"), ("div", ".content"), ("div", ".article", ".body"), ("div", ".post"),
            ("div", ".entry", ".content"), ("section", ".story"), ("div", ".main", ".text"))
BESIDE_ARTICLE = {"nav", "aside", "footer", "header", "form", ".ad"}


@lru_cache(maxsize=100_000)
def _bin(token: str, bins: int) -> int:
    return zlib.crc32(token.encode()) % bins


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block."""
    result = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(result, page, strict=True):
        for label in block.path:
            row[_bin(label, PATH_BINS)] = 1
        words = block.text.split()
        found = np.bincount([_bin(word, WORD_BINS) for word in words], minlength=WORD_BINS)
        row[PATH_BINS : PATH_BINS + WORD_BINS] = found / max(found.sum(), 1)
        row[-4:] = (block.link_share, np.log1p(len(words)) / 6, block.text[-1] in ".!?", 1)
    return result


def labelled_variants(page: list[Block], others: list[str], random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page whose mark-up says what its article is, dressed up as pages with other mark-up.

    The article gets another container, and invented surroundings with text of
    other pages are put before, into and after it.
    """
    is_main = [("article" in block.path or "main" in block.path) and not BESIDE_ARTICLE & {*block.path} for block in page]
    container = ARTICLES[random.integers(len(ARTICLES))] if random.random() < 0.6 else None
    rows: list[tuple[Block, bool]] = []
    for block, main in zip(page, is_main, strict=True):
        path = block.path
        if main and container:
            at = path.index("article") if "article" in path else path.index("main")
            path = (*path[:at], *container, *path[at + 1 :])
        rows.append((block._replace(path=path), main))
    for _ in range(random.integers(0, 7)):
        labels = SURROUNDINGS[random.integers(len(SURROUNDINGS))]
        at = int(random.integers(0, len(rows) + 1))
        inside = 0 < at < len(rows) and rows[at - 1][1] and rows[at][1]
        around = tuple(label for label in rows[at - 1][0].path if label != "p") if inside else ("html", "body")
        for _ in range(random.integers(1, 5)):
            text = others[random.integers(len(others))]
            if random.random() < 0.5:
                text = " ".join(text.split()[: random.integers(1, 12)])
            leaf = ("p",) if random.random() < 0.5 else ()
            rows.insert(at, (Block((*around, *labels, *leaf), text, float(random.random() < 0.3)), False))
    return [block for block, _ in rows], np.array([main for _, main in rows], np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Weights and the passes through them. Pages of a batch are padded to the longest."""

    def __init__(self, seed: int = 1):
        self.trained = False
        random = np.random.default_rng(seed)
        scale = 1 / np.sqrt(INPUTS / 8)
        self.weights = {"out": random.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32)}
        for side in ("forward", "backward"):
            self.weights[f"{side}_in"] = random.normal(0, scale, (INPUTS, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{side}_state"] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The steps of one direction; padding leaves the state as it is."""
        inputs, state = x @ self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if side == "forward" else range(len(x) - 1, -1, -1):
            z = inputs[t] + h @ state
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            new_c = f * c + i * g
            squashed = np.tanh(new_c)
            m = mask[t][:, None]
            yield t, h, c, i, f, o, g, squashed
            h, c = m * o * squashed + (1 - m) * h, m * new_c + (1 - m) * c

    @staticmethod
    def _outputs(steps: Iterable[tuple[np.ndarray, ...]], shape: tuple[int, int]) -> np.ndarray:
        result = np.zeros((*shape, HIDDEN), np.float32)
        for t, _, _, _, _, o, _, squashed in steps:
            result[t] = o * squashed
        return result

    def scores(self, x: np.ndarray, mask: np.ndarray, keep_steps: bool = False):
        """Of every block, with what led to them; only training needs the single steps, which take much memory."""
        sides = {side: self._run(side, x, mask) for side in ("forward", "backward")}
        if keep_steps:
            sides = {side: list(steps) for side, steps in sides.items()}
        h = np.concatenate([self._outputs(steps, mask.shape) for steps in sides.values()], axis=2)
        return _sigmoid(h @ self.weights["out"][:-1] + self.weights["out"][-1]), h, sides

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all blocks, by back-propagation through time."""
        p, h, sides = self.scores(x, mask, keep_steps=True)
        error = (p - y) * mask / mask.sum()
        result = {"out": np.r_[np.tensordot(error, h, 2), error.sum()]}
        for number, (side, steps) in enumerate(sides.items()):
            direct = error[:, :, None] * self.weights["out"][number * HIDDEN : (number + 1) * HIDDEN]
            state = self.weights[f"{side}_state"]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            dz_all = np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            d_state = np.zeros_like(state)
            for t, h_before, c_before, i, f, o, g, squashed in reversed(steps):
                m = mask[t][:, None]
                d = m * (dh + direct[t])
                d_c = m * dc + d * o * (1 - squashed**2)
                dz = np.concatenate(
                    [d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1
                )
                dz_all[t] = dz
                d_state += h_before.T @ dz
                dh, dc = dz @ state.T + (1 - m) * dh, d_c * f + (1 - m) * dc
            result[f"{side}_state"] = d_state
            result[f"{side}_in"] = np.tensordot(x, dz_all, ([0, 1], [0, 1]))
        return result

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((n for n, page in enumerate(pages) if page), key=lambda n: len(pages[n]))
        if order and not self.trained:
            raise ValueError("cannot tell main text: there was no page with an article or main element to learn from")
        while order:
            longest = len(pages[order[-1]])
            chosen = order[-max(1, BATCH_BLOCKS // longest) :]
            del order[-len(chosen) :]
            x, mask = padded([vectors(pages[n]) for n in chosen])
            p = self.scores(x, mask)[0]
            for k, n in enumerate(chosen):
                result[n] = p[: len(pages[n]), k] > 0.5
        return result


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, block by block, and a mask of the real ones."""
    length = max(map(len, pages))
    x, mask = np.zeros((length, len(pages), INPUTS), np.float32), np.zeros((length, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def train(pages: list[list[Block]], steps: int = 150, batch: int = 24, rate: float = 0.01, seed: int = 1) -> BlockLabeller:
    """Fit by Adam on fresh variants of the pages at every step. The same pages give the same weights."""
    random, model = np.random.default_rng(seed), BlockLabeller(seed)
    pages = [page for page in pages if page]
    others = [block.text for page in pages for block in page]
    if not pages:
        return model
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in model.weights.items()}
    for step in range(1, steps + 1):
        drawn = [labelled_variants(pages[n], others, random) for n in random.integers(0, len(pages), batch)]
        x, mask = padded([vectors(page) for page, _ in drawn])
        y = np.zeros(mask.shape, np.float32)
        for k, (_, labels) in enumerate(drawn):
            y[: len(labels), k] = labels
        for name, gradient in model.gradients(x, mask, y).items():
            first, second = moments[name]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            step_size = rate * min(1.0, 3 * (1 - step / (steps + 1)))
            model.weights[name] -= step_size * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    model.trained = True
    return model
